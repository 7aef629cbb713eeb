"""Bounded, repeatable text samples for fitting classifiers and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, text_col: str, class_col: str | None = None,
                 per_class: int = 128, max_chars: int = 4096) -> dict[str | None, list[str]]:
    """Up to ``per_class`` different texts of each class, cut to ``max_chars``, by class.

    Texts are spread over ``per_class`` hash buckets, and the smallest hash of
    each bucket is taken. The same rows give the same sample in any order or
    partitioning, and only hashes are shuffled. Rows without a class or without
    any letter are left out. The driver receives at most classes * per_class *
    max_chars characters.
    """
    group = F.col(class_col).cast("string") if class_col else F.lit("")
    rows = (docs.select(group.alias("class"), F.col(text_col).alias("text"))
            .where("class is not null").where(F.col("text").rlike(r"\p{L}"))
            .withColumn("hash", F.xxhash64("text")))
    chosen = (rows.groupBy("class", F.pmod("hash", F.lit(per_class)).alias("bucket"))
              .agg(F.min("hash").alias("hash")).collect())
    if not chosen:
        return {}
    taken = (rows.where(F.col("hash").isin([r["hash"] for r in chosen]))
             .select("class", "hash", F.substring("text", 1, max_chars).alias("text"))
             .groupBy("class", "hash").agg(F.min("text").alias("text")).collect())
    by_class: dict[str | None, list[str]] = {}
    wanted = {(r["class"], r["hash"]) for r in chosen}
    for r in sorted(taken, key=lambda r: (r["class"], r["hash"])):
        if (r["class"], r["hash"]) in wanted:
            by_class.setdefault(r["class"], []).append(r["text"])
    return by_class

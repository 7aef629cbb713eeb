"""Simple quality tests of whole texts, and the first of each set of identical texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.llm.joins import join_grouped

_BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A few words, B repetitive, C capitals, D markup characters.

    A null text is like an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, _BLANKS), "")
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(whole, F.lit("[A-Z]")) > 5 * F.length(whole),
            "D": whole.rlike(r"[#$%&*|]")}


def mark_later_copies(rows: DataFrame, digest_col: str, id_col: str, out: str) -> DataFrame:
    """Add ``out``: whether a row with a smaller id has the same digest.

    A row with a null id is no copy and makes no other row one, and rows that
    share the smallest id are all first.
    """
    first = rows.groupBy(digest_col).agg(F.min(id_col).alias("_first"))
    return (join_grouped(rows, first, [digest_col])
            .withColumn(out, F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False))).drop("_first"))

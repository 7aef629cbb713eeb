"""One-hot encoding with a saved vocabulary.

The vocabulary of each category column is its distinct values sorted by code
point, with the first left out (so the encoded columns are not collinear with
the intercept). It is learned once, stored with the model and reused at
scoring, where an unseen value gives all of its column's indicators 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A category column with more distinct values than this is not a category.
MAX_VOCABULARY = 10_000


def fit_vocabulary(df: DataFrame, cols: Sequence[str], drop_first: bool = True,
                   max_size: int = MAX_VOCABULARY) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values per column (first dropped), as a small dict.

    One aggregation with map-side partial distinct; only the vocabularies,
    whose size is checked, reach the driver.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                         for c in cols])).alias("kv")).select("kv.c", "kv.v")
    distinct = long.where(F.col("v").isNotNull()).distinct()
    sizes = {r["c"]: r["n"] for r in distinct.groupBy("c").agg(F.count("*").alias("n")).collect()}
    too_big = {c: n for c, n in sizes.items() if n > max_size}
    if too_big:
        raise ValueError(f"category columns with too many values: {too_big}")
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in distinct.collect():
        vocab[r["c"]].append(r["v"])
    out = {}
    for c in cols:
        vals = sorted(vocab[c], key=lambda s: s.encode("utf-32-be"))
        out[c] = vals[1:] if drop_first else vals
    return out


def indicator_names(vocab: Mapping[str, Sequence[str]]) -> list[str]:
    return [f"{c}_{v}" for c, vals in vocab.items() for v in vals]


def indicator_exprs(vocab: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """``{col}_{value}`` = 1 when the row has that value, else 0 (bigint)."""
    return {f"{c}_{v}": F.col(c).eqNullSafe(F.lit(v)).cast("bigint")
            for c, vals in vocab.items() for v in vals}


def one_hot(df: DataFrame, vocab: Mapping[str, Sequence[str]], drop_source: bool = True) -> DataFrame:
    """Replace each category column by its indicators, in one projection."""
    exprs = indicator_exprs(vocab)
    keep = [F.col(f"`{c}`") for c in df.columns if not (drop_source and c in vocab)]
    return df.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def one_hot_long(df: DataFrame, vocab: Mapping[str, Sequence[str]], key: str) -> DataFrame:
    """Long form: one row per (key, indicator) with value 0/1."""
    exprs = indicator_exprs(vocab)
    pairs = F.array(*[F.struct(F.lit(n).alias("indicator"), e.alias("value")) for n, e in exprs.items()])
    return df.select(key, F.explode(pairs).alias("kv")).select(key, "kv.indicator", "kv.value")

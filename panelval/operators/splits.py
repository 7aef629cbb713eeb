"""Repeatable, exactly sized splits and folds.

Shuffled order is the order of a seeded 64-bit hash of each row's content, so
an assignment depends only on the seed and the rows, never on partitioning or
file order. Positions come from the distributed rank in ``ordering``; fold
sizes follow the usual rule (the first ``n mod k`` folds get one extra row).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.operators.ordering import fold_of, rank_rows


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    """A seeded hash of the row content in ``cols``."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(f"`{c}`") for c in cols])


def _count_col(df: DataFrame) -> Column:
    return F.lit(df.count())


def shuffled_positions(df: DataFrame, content: Sequence[str], seed: int, key: str = "row_id",
                       out: str = "_shuffled", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``out``: the row's 0-based position in seeded-hash order (``key`` breaks ties).

    ``keep`` names the columns to return, ``key`` among them (all when None). Only these are sorted and stored.
    """
    hashed = df.select(*(df.columns if keep is None else keep), seeded_hash(content, seed).alias("_h"))
    return rank_rows(hashed, ["_h", key], id_col=out).drop("_h")


def train_test_split(df: DataFrame, content: Sequence[str], test_size: float = 0.2,
                     seed: int = 42, key: str = "row_id", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_size * n)`` rows, chosen by seeded hash; ``keep`` as in ``shuffled_positions``."""
    n = df.count()
    n_test = math.ceil(Fraction(str(test_size)) * n)
    pos = shuffled_positions(df, content, seed, key, keep=keep)
    return pos.withColumn("is_test", F.col("_shuffled") < F.lit(n_test)).drop("_shuffled")


def kfold_contiguous(df: DataFrame, k: int, key: str = "row_id", out: str = "fold") -> DataFrame:
    """Consecutive folds in ``key`` order (``key`` is a 0-based position)."""
    return df.withColumn(out, fold_of(F.col(key), _count_col(df), k))


def kfold_shuffled(df: DataFrame, content: Sequence[str], k: int, seed: int = 42,
                   key: str = "row_id", out: str = "fold") -> DataFrame:
    """The same fold sizes as ``kfold_contiguous`` after a seeded shuffle."""
    pos = shuffled_positions(df, content, seed, key)
    return pos.withColumn(out, fold_of(F.col("_shuffled"), _count_col(df), k)).drop("_shuffled")


def kfold_shuffled_many(df: DataFrame, content: Sequence[str], ks: Sequence[int], seed: int = 42,
                        key: str = "row_id", keep: Sequence[str] | None = None) -> DataFrame:
    """Shuffled folds for several ``k`` from one seeded order: columns ``fold_{k}``; ``keep`` as in ``shuffled_positions``."""
    n = _count_col(df)
    pos = shuffled_positions(df, content, seed, key, keep=keep)
    return pos.select("*", *[fold_of(F.col("_shuffled"), n, k).alias(f"fold_{k}") for k in ks]
                      ).drop("_shuffled")

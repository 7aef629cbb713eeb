"""Sorting, limits and a distributed row rank.

``rank_rows`` gives every row its 0-based position in a total order without
sending the table through one task: a range-partitioned sort, a per-partition
row count, and a small table of running offsets. Rows that tie on every order
column are interchangeable; an input-order tiebreak spreads such copies across
range partitions so a hot group of identical rows cannot land in one task.
The ranked table is written as Parquet and read back, so every later use sees the
same ranks even if an executor is lost, and reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelval.config import run_folder

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _sort_cols(order: Sequence, ascending: bool | Sequence[bool] = True) -> list[Column]:
    if isinstance(ascending, bool):
        ascending = [ascending] * len(order)
    out = []
    for c, asc in zip(order, ascending):
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return out


def sort_rows(df: DataFrame, by: Sequence, ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Global sort on one or several keys, NULLs last in either direction."""
    return df.orderBy(*_sort_cols(by, ascending))


def head_rows(df: DataFrame, order_by: Sequence, n: int = 5,
              ascending: bool | Sequence[bool] = True) -> DataFrame:
    """First ``n`` rows in the given order (a top-k: each task keeps only n rows)."""
    return df.orderBy(*_sort_cols(order_by, ascending)).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence, n: int = 1,
              ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Last ``n`` rows in the given order, returned in that order."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(order_by)
    rev = [not a for a in ascending]
    last = df.orderBy(*_sort_cols(order_by, rev)).limit(n)
    return last.orderBy(*_sort_cols(order_by, ascending))


def top_k(df: DataFrame, score: str, k: int, tie_break: Sequence[str] = (),
          rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``score``; ties by ``tie_break`` ascending."""
    order = [F.col(score).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    out = df.orderBy(*order).limit(k)
    if rank_col:
        w = Window.orderBy(*order)
        out = out.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return out


def _in_order(df: DataFrame, order: Sequence, ascending: bool | Sequence[bool], num_partitions: int | None,
              id_col: str) -> DataFrame:
    """Rows range-partitioned and sorted, with ``id_col``: partition index in the high bits, position in the low bits."""
    spark = df.sparkSession
    n = num_partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = _sort_cols(order, ascending) + [F.col("_tb").asc()]
    return (df.withColumn("_tb", F.monotonically_increasing_id())
            .repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tb")
            .withColumn(id_col, F.monotonically_increasing_id()))


def rank_rows(df: DataFrame, order: Sequence, id_col: str = "row_id",
              ascending: bool | Sequence[bool] = True, num_partitions: int | None = None,
              checkpoint: bool = True) -> DataFrame:
    """Add ``id_col``: the row's 0-based position in ``order`` (a distributed rank).

    Plan: range-partition and sort on ``order`` plus an input-order tiebreak,
    tag rows with ``monotonically_increasing_id`` (partition index in the high
    bits, local index in the low bits), count rows per partition, turn the
    counts into running offsets (one row per partition), and add the offset to
    the local index. Only the per-partition counts are aggregated; no task sees
    more than its own range.
    """
    spark = df.sparkSession
    tagged = _in_order(df, order, ascending, num_partitions, "_mid")
    if checkpoint:
        path = run_folder(spark, "ranked_rows") + "/rows"
        tagged.write.parquet(path)
        tagged = spark.read.schema(tagged.schema).parquet(path)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = (tagged.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"),
                                                   F.min("_mid").alias("_first")))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per partition: bounded by the partition count, not by the data.
    ranked = (tagged.join(F.broadcast(offsets.select("_p", "_off", "_first")),
                          part == F.col("_p"))
              .withColumn(id_col, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
              .drop("_mid", "_p", "_off", "_first"))
    return ranked


def write_ranked(df: DataFrame, order: Sequence, path: str, id_col: str = "row_id") -> None:
    """Store the rows in ``order`` for ``read_ranked``, which gives them the positions of ``rank_rows``.

    The rows are written once. Their positions are not known before that, so
    ``id_col`` is stored as partition and position within it.
    """
    _in_order(df, order, True, None, id_col).select(id_col, *df.columns).write.parquet(path)


def read_ranked(spark: SparkSession, path: str, id_col: str = "row_id") -> DataFrame:
    """The rows that ``write_ranked`` stored, with ``id_col`` as their 0-based position."""
    stored = spark.read.parquet(path)
    part = F.shiftright(F.col(id_col), _ROW_BITS).cast("int")
    # One row per partition: bounded by the partition count, not by the data.
    counts = stored.groupBy(part.alias("p")).agg(F.count("*").alias("n"), F.min(id_col).alias("first")).orderBy("p").collect()
    moves, before = [0] * (counts[-1]["p"] + 1 if counts else 1), 0
    for r in counts:
        moves[r["p"]] = before - r["first"]
        before += r["n"]
    return stored.withColumn(id_col, F.col(id_col) + F.get(F.lit(moves).cast("array<bigint>"), part))


def fold_of(position: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based position when ``n`` rows are cut into ``k`` consecutive folds.

    The first ``n mod k`` folds hold ``floor(n/k) + 1`` rows, the rest ``floor(n/k)``.
    """
    q = F.floor(n / k)
    rem = n - q * k
    boundary = rem * (q + 1)
    big = F.floor(position / (q + 1))
    small = rem + F.floor((position - boundary) / F.greatest(q, F.lit(1)))
    return F.when(position < boundary, big).otherwise(small).cast("int")

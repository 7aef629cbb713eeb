"""Comparing how the values of many columns are distributed in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelval.config import work_root


def running_totals(df: DataFrame, by: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Add ``{c}_so_far``: the sum of each column over the rows of the same ``by`` up to this one.

    (by, order) must be unique. Rows are cut into ranges, summed within their range
    and raised by the totals of the ranges before, so no group lands in one task.
    The cut is checkpointed, because a range computed again could fall differently.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = df.repartitionByRange(parts, by, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(by, "_range").agg(*[F.sum(c).alias(c) for c in cols])
              .select(by, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in cols]))
    within = Window.partitionBy(by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(c).over(within).alias(f"_within_{c}") for c in cols])
    return summed.join(before, [by, "_range"]).select(
        *df.columns, *[(F.col(f"_before_{c}") + F.col(f"_within_{c}")).alias(f"{c}_so_far") for c in cols])


def compare_distributions(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: both means, the greatest gap between the cumulative shares, and the share of new values out of range.

    ``ks`` is the two-sample Kolmogorov-Smirnov distance. ``outside_share`` counts new values below
    the least or above the greatest known one. NULLs are skipped; a side without values gives
    NULL for its mean and for both comparisons.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        cells = F.posexplode(F.array(*[F.col(f"`{c}`").cast("double") for c in cols])).alias("place", "value")
        return df.select(cells).where("value is not null").select("place", "value", F.lit(side == "new").alias("is_new"))

    # Both sides are counted in one aggregation, so each different value is shuffled once per task.
    counts = (values(known, "known").unionByName(values(new, "new")).groupBy("place", "value")
              .agg(F.count_if(~F.col("is_new")).alias("known"), F.count_if("is_new").alias("new")))
    table = running_totals(counts, "place", "value", ["known", "new"])
    totals = table.groupBy("place").agg(
        F.sum("known").alias("all_known"), F.sum("new").alias("all_new"),
        F.sum(F.col("value") * F.col("known")).alias("sum_known"), F.sum(F.col("value") * F.col("new")).alias("sum_new"))
    gap = F.abs(F.try_divide("known_so_far", "all_known") - F.try_divide("new_so_far", "all_new"))
    outside = (F.col("known_so_far") == 0) | ((F.col("known_so_far") == F.col("all_known")) & (F.col("known") == 0))
    found = table.join(totals, "place").groupBy("place").agg(
        F.try_divide(F.first("sum_known"), F.first("all_known")).alias("known_mean"),
        F.try_divide(F.first("sum_new"), F.first("all_new")).alias("new_mean"),
        F.max(gap).alias("ks"),
        F.when(F.first("all_known") > 0, F.try_divide(F.sum(F.when(outside, F.col("new")).otherwise(0)), F.first("all_new")))
        .alias("outside_share"))
    asked = known.sparkSession.createDataFrame(list(enumerate(cols)), "place int, feature string")
    return asked.join(found, "place", "left").drop("place")

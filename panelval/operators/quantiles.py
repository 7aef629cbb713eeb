"""Exact and approximate quantiles of many columns, optionally per group.

Exact quantiles use linear interpolation between order statistics at position
``p * (count - 1)``, as the usual "linear" definition does. Without groups, a
one-pass approximate quantile first brackets each order statistic; values below
the bracket are only counted, and the few inside are ranked. With groups, they
are computed with the distributed rank of ``ordering.rank_rows`` applied per
(group, column): a range sort of the long (group, column, value) table,
per-partition counts and offsets, then a join that picks only the order
statistics needed. No group is ever gathered in one task, however many rows or
distinct values it has.

When a column has few distinct values (checked first with
``approx_count_distinct``), Spark's exact ``percentile`` aggregate is used
instead: it keeps a value -> count map per task, whose size is bounded by the
distinct count, and merges those maps, so one pass suffices.

Approximate quantiles use ``percentile_approx`` in a single aggregation pass
with bounded memory per group, for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.operators.distributions import running_totals

_ROW_BITS = 33
# Largest distinct-value count for which the frequency-map percentile is used.
FREQUENCY_MAP_MAX_DISTINCT = 5_000
# Approximate quantiles are off by at most 1/BRACKET_ACCURACY of the count in rank.
BRACKET_ACCURACY = 1_000


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., ci, v): one row per non-NULL, non-NaN value, ``ci`` the column's index."""
    return _long_form(df, cols, by)


def _long_form(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("ci"), F.col(f"`{c}`").cast("double").alias("v"))
                      for i, c in enumerate(cols)])
    return (df.select(*by, F.explode(pairs).alias("kv"))
            .select(*by, "kv.ci", "kv.v")
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles: one row per (by..., column, p) with ``value``.

    NULL and NaN values are skipped. Groups with no values give no rows.
    """
    by = list(by)
    if by:
        return _ranked_quantiles(df, cols, probs, by)
    few = _few_distinct(df, cols)
    many = [c for c in cols if c not in few]
    parts = []
    if few:
        parts.append(_frequency_quantiles(df, few, probs))
    if many:
        parts.append(_bracketed_quantiles(df, many, probs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _few_distinct(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns whose (approximate) distinct count is small enough for a frequency map."""
    counts = (_long_form(df, cols, []).groupBy("ci")
              .agg(F.approx_count_distinct("v").alias("d")).collect())
    small = {r["ci"] for r in counts if r["d"] <= FREQUENCY_MAP_MAX_DISTINCT}
    return [c for i, c in enumerate(cols) if i in small]


def _frequency_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles from (column, value) counts.

    A hash aggregate counts each distinct value per column; a running sum of
    those counts (a window per column over at most FREQUENCY_MAP_MAX_DISTINCT
    rows) gives each value's rank range, and a join picks the values at the
    two order statistics around ``p * (count - 1)``.
    """
    freq = _long_form(df, cols, []).groupBy("ci", "v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("ci").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (freq.withColumn("_end", F.sum("_c").over(w))
           .withColumn("_start", F.col("_end") - F.col("_c")))
    totals = freq.groupBy("ci").agg(F.sum("_c").alias("count"))
    plist = F.array(*[F.lit(float(p)) for p in probs])
    targets = (totals.select("ci", "count", F.explode(plist).alias("p"))
               .withColumn("_pos", F.col("p") * (F.col("count") - 1))
               .withColumn("_lo", F.floor("_pos").cast("bigint"))
               .withColumn("_hi", F.ceil("_pos").cast("bigint")))
    ends = targets.select("ci", "p", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("_lo").alias("_r")),
        F.struct(F.lit("hi").alias("end"), F.col("_hi").alias("_r")))).alias("e")).select(
        "ci", "p", "e.end", "e._r")
    picked = (ends.join(cum, (ends.ci == cum.ci) & (ends._r >= cum._start) & (ends._r < cum._end))
              .select(ends.ci, "p", "end", "v")
              .groupBy("ci", "p").agg(F.max(F.when(F.col("end") == "lo", F.col("v"))).alias("_vlo"),
                                      F.max(F.when(F.col("end") == "hi", F.col("v"))).alias("_vhi")))
    out = (targets.join(picked, ["ci", "p"])
           .withColumn("value", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    names = F.array(*[F.lit(c) for c in cols])
    return out.select(F.element_at(names, F.col("ci") + 1).alias("column"), "p", "value", "count")


def _bracketed_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of columns with many distinct values, without sorting all values.

    Approximate quantiles a little below and above each ``p`` enclose its order
    statistics. One pass counts the values below the lower one together and those in
    between one by one; their running totals give exact ranks. A column whose ranks
    fall outside its brackets is ranked as a whole.
    """
    margin = 3.0 / BRACKET_ACCURACY
    ends = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    near = (_long_form(df, cols, []).groupBy("ci")
            .agg(F.percentile_approx("v", F.array(*[F.lit(e) for e in ends]), BRACKET_ACCURACY).alias("q"),
                 F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")).collect())
    brackets = []
    for r in near:
        for i, p in enumerate(probs):
            low = r["least"] if ends[2 * i] == 0.0 else r["q"][2 * i]
            high = r["most"] if ends[2 * i + 1] == 1.0 else r["q"][2 * i + 1]
            pos = p * (r["n"] - 1)
            brackets.append((r["ci"] * len(probs) + i, r["ci"], float(p), r["n"], pos, int(pos // 1), int(-(-pos // 1)), low, high))
    known = df.sparkSession.createDataFrame(
        brackets, "k int, ci int, p double, count long, pos double, lo long, hi long, low double, high double")
    inside = (_long_form(df, cols, []).join(F.broadcast(known.select("ci", "k", "low", "high")), "ci")
              .where(F.col("v") <= F.col("high"))
              .groupBy("k", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("c")))
    ranked = running_totals(inside, "k", "v", ["c"]).join(F.broadcast(known), "k").where(F.col("v").isNotNull())
    at = lambda rank: F.max(F.when((F.col(rank) < F.col("c_so_far")) & (F.col(rank) >= F.col("c_so_far") - F.col("c")), F.col("v")))
    found = ranked.groupBy("k", "ci", "p", "count", "pos", "lo").agg(at("lo").alias("vlo"), at("hi").alias("vhi")).collect()
    missed = {k for k, *_ in brackets} - {r["k"] for r in found if r["vlo"] is not None and r["vhi"] is not None}
    again = sorted({k // len(probs) for k in missed})
    rows = [(cols[r["ci"]], r["p"], r["vlo"] + (r["pos"] - r["lo"]) * (r["vhi"] - r["vlo"]), r["count"])
            for r in found if r["ci"] not in again]
    out = df.sparkSession.createDataFrame(rows, "column string, p double, value double, count long")
    return out.unionByName(_ranked_quantiles(df, [cols[i] for i in again], probs, [])) if again else out


def _ranked_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                      by: list[str]) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    nparts = max(spark.sparkContext.defaultParallelism,
                 int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c) for c in by] + [F.col("ci"), F.col("v"), F.col("_tb")]
    tagged = (_long_form(df, cols, by)
              .withColumn("_tb", F.monotonically_increasing_id())
              .repartitionByRange(nparts, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    gkeys = by + ["ci"]
    part = F.shiftright("_mid", _ROW_BITS).alias("_p")
    # One row per (partition, group): at most partitions + groups rows.
    stats = tagged.groupBy(part, *gkeys).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*gkeys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    totals = stats.groupBy(*gkeys).agg(F.sum("_n").alias("_count"))
    # Ranks needed: floor and ceil of p * (count - 1) for every p.
    plist = F.array(*[F.lit(float(p)) for p in probs])
    targets = (totals.select(*gkeys, "_count", F.explode(plist).alias("p"))
               .withColumn("_pos", F.col("p") * (F.col("_count") - 1))
               .withColumn("_lo", F.floor("_pos").cast("bigint"))
               .withColumn("_hi", F.ceil("_pos").cast("bigint")))
    wanted = (targets.select(*gkeys, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
              .distinct())
    ranked = (tagged.withColumn("_p", F.shiftright("_mid", _ROW_BITS))
              .join(stats.select("_p", *gkeys, "_off", "_first"), ["_p"] + gkeys)
              .withColumn("_rank", F.col("_off") + F.col("_mid") - F.col("_first"))
              .join(wanted, gkeys + ["_rank"], "left_semi")
              .select(*gkeys, "_rank", "v"))
    lo = ranked.select(*gkeys, F.col("_rank").alias("_lo"), F.col("v").alias("_vlo"))
    hi = ranked.select(*gkeys, F.col("_rank").alias("_hi"), F.col("v").alias("_vhi"))
    out = (targets.join(lo, gkeys + ["_lo"]).join(hi, gkeys + ["_hi"])
           .withColumn("value", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    names = F.array(*[F.lit(c) for c in cols])
    return out.select(*by, F.element_at(names, F.col("ci") + 1).alias("column"),
                      "p", "value", F.col("_count").alias("count"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles (rank error about 1/accuracy of the count)."""
    by = list(by)
    plist = F.array(*[F.lit(float(p)) for p in probs])
    agg = (_long_form(df, cols, by).groupBy(*by, "ci")
           .agg(F.percentile_approx("v", plist, accuracy).alias("_q"), F.count("*").alias("count")))
    names = F.array(*[F.lit(c) for c in cols])
    return (agg.select(*by, F.element_at(names, F.col("ci") + 1).alias("column"), "count",
                       F.posexplode(F.arrays_zip(plist.alias("p"), F.col("_q").alias("value")))
                       .alias("_i", "_pv"))
            .select(*by, "column", F.col("_pv.p").alias("p"), F.col("_pv.value").alias("value"), "count"))


def quantile_wide(q: DataFrame, by: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Spread (by..., column, p, value) into one column per probability."""
    keys = list(by) + ["column"]
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(n)
                                  for p, n in names.items()])

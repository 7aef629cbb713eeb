"""Derived features: rates, the target ratio, season means and season-relative ratios."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.functions import safe_div
from panelval.operators.joins import lookup_by_key


def per_game_exprs(spec: Mapping[str, Sequence[str]], suffix: str = "_per_game") -> dict[str, Column]:
    """``{c}{suffix} = c / count_col`` for each count column and its totals; NULL on a 0 divisor."""
    return {f"{c}{suffix}": safe_div(c, den) for den, cols in spec.items() for c in cols}


def per_exposure_exprs(spec: Mapping[str, Sequence[str]], scale: float = 36.0,
                       suffix: str = "_per36") -> dict[str, Column]:
    """``{c}{suffix} = (c / exposure_col) * scale``; NULL when the exposure is 0."""
    return {f"{c}{suffix}": safe_div(c, den) * F.lit(float(scale))
            for den, cols in spec.items() for c in cols}


def per_game_rates(df: DataFrame, spec: Mapping[str, Sequence[str]]) -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in per_game_exprs(spec).items()])


def per_exposure_rates(df: DataFrame, spec: Mapping[str, Sequence[str]],
                       scale: float = 36.0) -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in per_exposure_exprs(spec, scale).items()])


def normalize_target(df: DataFrame, amount: str, scale: str, out: str = "salary_ratio") -> DataFrame:
    """``out = amount / scale``; NULL if either is NULL or the scale is 0."""
    return df.withColumn(out, safe_div(amount, scale))


def group_means(df: DataFrame, by: str, cols: Sequence[str], suffix: str = "_mean") -> DataFrame:
    """Per-group mean of each column, NULLs skipped: one row per group.

    A plain grouped average: Spark computes partial sums map-side, so the
    shuffle carries one row per (task, group) whatever the data size.
    """
    return df.groupBy(by).agg(*[F.avg(F.col(f"`{c}`")).alias(f"{c}{suffix}") for c in cols])


def ratio_to_group_mean(df: DataFrame, by: str, cols: Sequence[str],
                        means: DataFrame | None = None, keep_means: bool = True) -> DataFrame:
    """Attach ``{c}_mean`` per group and ``{c}_ratio = c / {c}_mean - 1``.

    The means table has one row per group. It is joined back rather than
    computed with a window: a window partitioned by the group key would send
    all rows of a group (a whole season) to one task. The means are computed
    first, and broadcast once their row count is known to be small, so the main
    branch is not shuffled again. A zero or NULL mean gives a NULL ratio.
    ``means`` may be supplied (for example the means saved with a model).
    """
    if means is None:
        work_root(df.sparkSession)
        means = group_means(df, by, cols).checkpoint()
    means = means.select(by, *[f"{c}_mean" for c in cols])
    joined = lookup_by_key(df, by, means, by, [f"{c}_mean" for c in cols])
    ratios = [(safe_div(F.col(f"`{c}`"), F.col(f"`{c}_mean`")) - F.lit(1.0)).alias(f"{c}_ratio")
              for c in cols]
    mean_cols = [F.col(f"`{c}_mean`") for c in cols] if keep_means else []
    base = [F.col(f"`{c}`") for c in df.columns]
    return joined.select(*base, *mean_cols, *ratios)


def denormalize_prediction(df: DataFrame, ratio: str, scale: str, out: str,
                           decimals: int = 2) -> DataFrame:
    """``out = ratio * scale`` rounded half-even to ``decimals`` places."""
    return df.withColumn(out, F.bround(F.col(ratio) * F.col(scale).cast("double"), decimals))


def valuation_gap(df: DataFrame, predicted: str, actual: str, out: str = "pct_difference") -> DataFrame:
    """``100 * (predicted - actual) / actual``; positive means signed for less than predicted."""
    return df.withColumn(out, F.lit(100.0) * safe_div(F.col(predicted) - F.col(actual), actual))

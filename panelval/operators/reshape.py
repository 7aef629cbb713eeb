"""Reshaping: the guarded phase pivot, feature blocks and schema alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.operators.joins import possible_matches


def pivot_wide(df: DataFrame, entity: str, name: str, period: str, column: str,
               values: Sequence[str], measures: Sequence[str],
               sep: str = "_", period_as: Column | None = None, among: DataFrame | None = None) -> DataFrame:
    """Spread ``measures`` by the values of ``column``: one row per (entity, name, period).

    Output columns are ``{measure}{sep}{value}``; a value with no row leaves its
    columns NULL. Rows repeated exactly count once. Two different rows for one
    (entity, period, value) make the job fail. ``period_as`` is an expression of
    ``period`` that takes its place in the output. ``among`` holds the names and
    output periods that a later join will ask for: most other rows are left out
    of the result, but conflicts in them still make the job fail.

    Plan: whole rows are shuffled once, by name and output period. The groups
    lie within these partitions, and so does a later join on the two columns.
    Each group keeps the smallest and the largest row of every value; they
    differ only when rows conflict. Conflicting rows under different names lie
    apart, and others may be left out, so hashes of all rows of a key are
    compared beside this. Both guards are part of the plan in ways the optimizer
    cannot prune.
    """
    key = f"({entity}, {period}, {column})"
    fail = F.raise_error(F.concat(F.lit(f"pivot_wide: two different rows for one {key} key: "),
                                  F.col(entity).cast("string"), F.lit(", "), F.col(period).cast("string")))
    used = df.where(F.col(column).isin(list(values)))
    label = F.col(period) if period_as is None else period_as
    row = F.struct(*[F.col(f"`{c}`") for c in measures])
    hits = [F.when(F.col(column) == F.lit(v), row) for v in values]
    labelled = used.withColumn("_label", label)
    if among is not None:
        labelled = possible_matches(labelled, [name, "_label"], among)
    g = (labelled.repartition(name, "_label").groupBy(entity, name, period, "_label")
         .agg(*[F.min(x).alias(f"_low{i}") for i, x in enumerate(hits)],
              *[F.max(x).alias(f"_high{i}") for i, x in enumerate(hits)]))
    conflict = F.lit(False)
    for i in range(len(hits)):
        conflict = conflict | ~F.col(f"_low{i}").eqNullSafe(F.col(f"_high{i}"))
    guarded = g.where(F.when(conflict, fail).otherwise(F.col(name).isNotNull()))
    content = [F.col(f"`{c}`") for c in (name, *measures)]
    # A hash passes over NULLs, so where they stand is hashed as well.
    hashed = F.xxhash64(*content, *[c.isNull() for c in content])
    differing = (used.groupBy(entity, period, column).agg(F.min(hashed).alias("_low"), F.max(hashed).alias("_high"))
                 .where(F.when(F.col("_low") != F.col("_high"), fail).otherwise(F.lit(False)))
                 .select(F.col(entity).alias("_differing")))
    checked = guarded.join(F.broadcast(differing), F.col(entity).eqNullSafe(F.col("_differing")), "left_anti")
    out = [F.col(entity), F.col(name), F.col("_label").alias(period)]
    for m in measures:
        for i, v in enumerate(values):
            out.append(F.col(f"_low{i}")[m].alias(f"{m}{sep}{v}"))
    return checked.select(*out)


def append_feature_blocks(df: DataFrame, *blocks: dict[str, Column]) -> DataFrame:
    """Attach blocks of derived columns in one projection (no positional join)."""
    merged: dict[str, Column] = {}
    for b in blocks:
        merged.update(b)
    return df.select("*", *[c.alias(n) for n, c in merged.items()])


def align_to_schema(df: DataFrame, names: Sequence[str], fill: float = 0.0,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Reorder to ``names``: extras dropped, absent ones added as ``fill``, gaps filled."""
    have = set(df.columns)
    cols = [F.coalesce(F.col(f"`{n}`").cast("double"), F.lit(fill)).alias(n) if n in have
            else F.lit(float(fill)).alias(n) for n in names]
    return df.select(*keep, *cols)


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates; a column absent on one side is NULL there."""
    return df.unionByName(other, allowMissingColumns=True)

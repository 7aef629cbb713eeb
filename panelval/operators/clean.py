"""Projection, filtering and gap-filling operators.

Each is one projection or one filter, so Catalyst pushes filters into the scan,
prunes unused columns and fuses consecutive steps into one stage.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelval.functions import parse_amount

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _norm(name: str) -> str:
    return " ".join(name.replace("_", " ").split())


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; keys match after runs of spaces or underscores collapse to one space."""
    wanted = {_norm(k): v for k, v in mapping.items()}
    renames = {c: wanted[_norm(c)] for c in df.columns if _norm(c) in wanted}
    return df.withColumnsRenamed(renames) if renames else df


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Keep and/or drop named columns; an unknown name raises ``KeyError``."""
    unknown = [c for c in list(keep or []) + list(drop) if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}")
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def select_by_regex(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns whose name matches ``pattern`` (``re.search``), after ``keep``."""
    rx = re.compile(pattern)
    return df.select(*keep, *[c for c in df.columns if rx.search(c) and c not in keep])


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def _type_group(dt: T.DataType) -> str:
    if isinstance(dt, T.BooleanType):
        return "bool"
    if _is_numeric(dt):
        return "number"
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return "nested"
    return "other"


def columns_of_type(df: DataFrame, include: Sequence[str] = (),
                    exclude: Sequence[str] = ()) -> list[str]:
    """Column names by type group: ``number``, ``bool``, ``nested`` or ``other``."""
    out = []
    for f in df.schema.fields:
        g = _type_group(f.dataType)
        if include and g not in include:
            continue
        if g in exclude:
            continue
        out.append(f.name)
    return out


def select_by_type(df: DataFrame, include: Sequence[str] = (),
                   exclude: Sequence[str] = ()) -> DataFrame:
    return df.select(*columns_of_type(df, include, exclude))


def parse_amounts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace amount text columns with whole-dollar ``bigint`` (NULL when malformed)."""
    return df.withColumns({c: parse_amount(c) for c in cols})


def filter_standard_deals(df: DataFrame, term: str = "Yrs", value: str = "Value",
                          max_term: int = 10, min_value: int = 1_000_000) -> DataFrame:
    """Keep contracts shorter than ``max_term`` years and worth more than ``min_value``.

    Both bounds are strict and a NULL in either column drops the row.
    """
    return df.where((F.col(term) < max_term) & (F.col(value) > min_value))


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values; every other value, NULL included, passes through."""
    c = F.col(col)
    expr: Column | None = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def fill_label(df: DataFrame, col: str, label: str) -> DataFrame:
    """Fill NULLs of one string column with ``label``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None,
              skip: Sequence[str] = ()) -> DataFrame:
    """Fill every remaining gap: 0 in numeric columns and ``"0"`` in string columns.

    Spark's ``fillna(0)`` skips string columns; this fills both in one projection.
    """
    wanted = set(cols) if cols is not None else None
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if (wanted is not None and f.name not in wanted) or f.name in skip:
            exprs.append(c)
        elif _is_numeric(f.dataType):
            exprs.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            exprs.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def bools_to_ints(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 ``bigint`` in one projection."""
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                       if isinstance(f.dataType, T.BooleanType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])

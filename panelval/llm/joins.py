"""Joining grouped results back to rows whose keys may be very unevenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_grouped(rows: DataFrame, grouped: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per key, on integer or string keys.

    A grouped table is already partitioned by its key, so Spark would join it in
    place and leave all rows of a hot key to one task. Computing the key anew
    makes both sides shuffle for the join, and adaptive execution can then split
    a hot key's rows over many tasks.
    """
    text = {f.name for f in grouped.schema if f.dataType.simpleString() == "string"}
    fresh = grouped.withColumns({k: F.concat(k, F.lit("")) if k in text else F.col(k).bitwiseXOR(F.lit(0))
                                 for k in keys})
    return rows.join(fresh, keys, how)

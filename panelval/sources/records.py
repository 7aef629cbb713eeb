"""Sparse new records: ``map<string, double>`` of feature name to value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_records(df: DataFrame, map_col: str, names: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """One double column per name: the map's value for that exact key, NULL if absent.

    Keys not in ``names`` are ignored. This is a single projection, so it runs
    inside the scan's stage with no shuffle.
    """
    m = F.col(map_col)
    return df.select(*keep, *[F.try_element_at(m, F.lit(n)).cast("double").alias(n)
                              for n in names])

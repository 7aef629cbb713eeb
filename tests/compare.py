"""Row comparison helpers: Spark results against DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("season_stats", "deals", "salary_caps", "team_codes", "new_records")


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_rows(a, b, ordered: bool = False) -> bool:
    a, b = normalise(a), normalise(b)
    return a == b if ordered else Counter(a) == Counter(b)

"""Second moments of (features, label) in one distributed pass, optionally per group.

Each task sums ``z z'`` over its rows, where ``z = (x - m, y - m_y)`` is shifted
by the column means ``m`` found in a first, cheap aggregation (the shift keeps
the sums well conditioned). Tasks emit one packed matrix per group, and these are
added up in two levels. The result is a small (p+1) x (p+1) matrix per
group, so everything a linear model needs reaches the driver at a size set by
the number of features, not rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BITS = 6  # partial results of 64 tasks are combined at a time


@dataclass
class Moments:
    """Shifted sums of one row set: count, sum of z and sum of z z'."""
    n: float
    s: np.ndarray
    M: np.ndarray
    shift: np.ndarray  # (m, m_y): the means subtracted before summing

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.s + other.s, self.M + other.M, self.shift)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.s - other.s, self.M - other.M, self.shift)

    @property
    def p(self) -> int:
        return len(self.s) - 1

    def centred(self) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, float]:
        """(Gxx, gxy, syy, x_mean, y_mean) with sums of centred products."""
        C = self.M - np.outer(self.s, self.s) / self.n
        mean = self.shift + self.s / self.n
        p = self.p
        return C[:p, :p], C[:p, p], float(C[p, p]), mean[:p], float(mean[p])


def values_column(cols: Sequence[str]) -> Column:
    """All columns as one array ``x``: a wide row crosses over to Python much faster in one piece."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in cols]).alias("x")


def matrix(x: pd.Series) -> np.ndarray:
    """The rows of an array column; nulls are NaN."""
    return np.stack(x.to_numpy()).astype(float, copy=False)


def column_means(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Means of the known values; 0 for a column without any. One small row per task reaches the driver."""
    src = df.select(values_column(cols))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(len(cols)), np.zeros(len(cols))
        for b in batches:
            if b.empty:
                continue
            values = matrix(b["x"])
            n += np.sum(~np.isnan(values), axis=0)
            total += np.nansum(values, axis=0)
        yield pd.DataFrame({"n": [n.tobytes()], "total": [total.tobytes()]})

    parts = src.mapInPandas(partial, "n binary, total binary").collect()
    n, total = (sum((np.frombuffer(p[name]) for p in parts), np.zeros(len(cols))) for name in ("n", "total"))
    return total / np.maximum(n, 1)


def moments(df: DataFrame, features: Sequence[str], label: str,
            group: str | None = None) -> dict[int, Moments]:
    """Moments of ``features`` and ``label`` per value of integer column ``group``.

    Without ``group`` the single key is 0.
    """
    cols = list(features) + [label]
    shift = column_means(df, cols)
    k = len(cols)
    gcol = F.col(group).cast("int") if group else F.lit(0)
    src = df.select(gcol.alias("_g"), values_column(cols))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, list] = {}
        for b in batches:
            if b.empty:
                continue
            z = matrix(b["x"]) - shift
            for g, idx in b.groupby("_g").indices.items():
                zg = z[idx]
                cur = acc.setdefault(int(g), [0.0, np.zeros(k), np.zeros((k, k))])
                cur[0] += len(idx)
                cur[1] += zg.sum(axis=0)
                cur[2] += zg.T @ zg
        yield pd.DataFrame([(g, n, s.tobytes(), M.tobytes()) for g, (n, s, M) in acc.items()], columns=["g", "n", "s", "m"])

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        added = lambda name: sum(np.frombuffer(p) for p in parts[name]).tobytes()
        return pd.DataFrame({"g": parts["g"].iloc[:1], "part": parts["part"].iloc[:1], "n": parts["n"].sum(),
                             "s": [added("s")], "m": [added("m")]})

    # Summed in two levels, so that no task holds a matrix of every other.
    parts = src.mapInPandas(partial, "g int, n double, s binary, m binary").withColumn("part", F.spark_partition_id())
    for _ in range(2):
        parts = (parts.withColumn("part", F.shiftright("part", TASK_BITS)).groupBy("g", "part")
                 .applyInPandas(combine, "g int, part int, n double, s binary, m binary"))
    result: dict[int, Moments] = {}
    for r in parts.collect():
        one = Moments(r["n"], np.frombuffer(r["s"]), np.frombuffer(r["m"]).reshape(k, k), shift)
        result[r["g"]] = result[r["g"]] + one if r["g"] in result else one
    return result


@dataclass
class Factor:
    """What a least-squares problem needs, without squaring its condition number.

    ``left @ diag(scale) @ axes`` is the triangular factor of the centred
    features, and ``target`` the label in the same coordinates as ``left``.
    """
    n: float
    mean: np.ndarray
    label_mean: float
    left: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    target: np.ndarray


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def triangular_factor(df: DataFrame, features: Sequence[str], label: str) -> Factor:
    """Orthogonal factorisation of (1, features, label): one triangle per task, combined in groups of tasks."""
    cols = list(features) + [label]
    shift, width = column_means(df, cols), len(cols) + 1
    src = df.select(values_column(cols))

    def factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros((0, width)), 0
        for b in batches:
            if len(b):
                found = _triangle(np.vstack([found, np.column_stack([np.ones(len(b)), matrix(b["x"]) - shift])]))
                n += len(b)
        yield pd.DataFrame({"n": [n], "r": [found.tobytes()]})

    def stacked(packed) -> np.ndarray:
        return _triangle(np.vstack([np.frombuffer(r).reshape(-1, width) for r in packed] + [np.zeros((width, width))]))

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [group["part"].iloc[0]], "n": [group["n"].sum()], "r": [stacked(group["r"]).tobytes()]})

    parts = src.mapInPandas(factor, "n long, r binary").withColumn("part", F.spark_partition_id())
    for _ in range(2):
        parts = (parts.withColumn("part", F.shiftright("part", TASK_BITS)).groupBy("part")
                 .applyInPandas(combine, "part int, n long, r binary"))
    rows = parts.collect()
    r = stacked([x["r"] for x in rows])
    offset = r[0, 1:] / r[0, 0] + shift
    left, scale, axes = np.linalg.svd(r[1:-1, 1:-1])
    return Factor(float(sum(x["n"] for x in rows)), offset[:-1], float(offset[-1]), left, scale, axes, r[1:-1, -1])

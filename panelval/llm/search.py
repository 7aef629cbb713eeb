"""Exact top-k search by inner product, with a table of distances to pivots.

The distance of two vectors is at least the largest difference of their distances
to any pivot. With the two lengths this bounds the inner product from above.
Candidates are evaluated from the highest bound down, until no bound is left that
reaches the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelval.config import work_root

PIVOTS = 16
PIVOT_SAMPLE = 256
QUERY_BLOCK = 1024
ROW_BLOCK = 16384
FIRST_SLICE = 256
EXACT = float(1 << 53)


def choose_pivots(table: DataFrame) -> dict[int, np.ndarray]:
    """Pivots for each vector length: the origin and vectors far from each other, out of a bounded sample."""
    sample = (table.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(PIVOT_SAMPLE)).collect()
    by_size: dict[int, list] = {}
    for r in sample:
        by_size.setdefault(len(r["vector"]), []).append(r["vector"])
    pivots = {}
    for size, vectors in by_size.items():
        points = np.array(vectors, float).reshape(-1, size)
        chosen = [np.zeros(size)]
        nearest = np.sqrt((points ** 2).sum(axis=1))
        while len(chosen) < PIVOTS and nearest.max(initial=0) > 0:
            chosen.append(points[nearest.argmax()])
            nearest = np.minimum(nearest, np.sqrt(((points - chosen[-1]) ** 2).sum(axis=1)))
        pivots[size] = np.stack(chosen)
    return pivots


def pivot_distances(vector: Column, pivots: dict[int, np.ndarray]) -> Column:
    """Distances to the pivots of the vector's length; to the origin alone if it has none."""

    @F.pandas_udf("array<double>")
    def measure(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            points = pivots.get(len(v), np.zeros((1, len(v))))
            out.append(np.sqrt(((points - np.asarray(v, float)) ** 2).sum(axis=1)))
        return pd.Series(out, dtype=object)

    return measure(vector)


def _products(rows: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    return (rows @ query).astype(np.int64) if exact else rows.astype(np.int64) @ query.astype(np.int64)


def _best(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query of one block."""
    asks = group["is_query"].to_numpy()
    vectors = np.stack(group["vector"].to_numpy())
    far = np.stack(group["distances"].to_numpy())
    ids, floats = group["id"].to_numpy(), vectors.astype(np.float64)
    square = (floats ** 2).sum(axis=1)
    rows, parts = np.flatnonzero(~asks), []
    if not len(rows):
        return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
    exact = bool(square.max() < EXACT)
    row_ids, row_far, row_square, source = ids[rows], far[rows], square[rows], (floats if exact else vectors)[rows]
    for q in np.flatnonzero(asks):
        lower = np.abs(row_far - far[q]).max(axis=1)
        bound = (row_square + square[q] - lower ** 2) / 2
        bound += 1e-9 * (row_square + square[q]) + 1e-6
        bound[row_ids == ids[q]] = -np.inf
        order = np.argsort(-bound)
        order = order[:int((bound > -np.inf).sum())]
        best_id, best_score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, FIRST_SLICE
        while at < len(order) and (len(best_id) < k or bound[order[at]] >= best_score[-1]):
            take = order[at:at + step]
            scores = np.concatenate([best_score, _products(source[take], source.dtype.type(0) + vectors[q], exact)])
            found = np.concatenate([best_id, row_ids[take]])
            top = np.lexsort((found, -scores))[:k]
            best_id, best_score = found[top], scores[top]
            at, step = at + step, 2 * step
        parts.append(pd.DataFrame({"query_id": ids[q], "id": best_id, "score": best_score}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
        {"query_id": [], "id": [], "score": []}, dtype="int64")


def top_products(table: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: the k highest inner products of each query with all other rows.

    ``table`` holds ``id`` and ``vector`` (array<bigint>, no nulls inside); rows
    with a null vector take no part. Ties go to the smaller id. Queries meet the
    rows block by block, so no task or broadcast holds all of either. Rows of
    another vector length are not compared. With fewer than k other rows, all are
    returned.
    """
    work_root(table.sparkSession)
    table = table.where("vector is not null").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    ready = table.select("id", "vector", "is_query", pivot_distances(F.col("vector"), choose_pivots(table)).alias("distances"),
                         F.size("vector").alias("size")).checkpoint()
    count = ready.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1))).first()
    row_blocks, query_blocks = count[0] // ROW_BLOCK + 1, count[1] // QUERY_BLOCK + 1
    spot = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (ready.withColumn("is_query", F.lit(False)).withColumn("row_block", spot(row_blocks))
            .withColumn("query_block", every(query_blocks)))
    queries = (ready.where("is_query").withColumn("query_block", spot(query_blocks))
               .withColumn("row_block", every(row_blocks)))
    best = (rows.unionByName(queries).groupBy("size", "row_block", "query_block")
            .applyInPandas(lambda g: _best(g, k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Near-duplicate embeddings: all pairs above a cosine, found tile by tile.

Vectors are turned onto their principal axes, where the first few coordinates
carry most of a product. Sorted along those axes they are cut into tiles, and
two tiles are compared only if their bounding boxes come close enough. Within a
pair of tiles the products are summed over the leading axes first. The rest of a
product is at most the product of the two remaining lengths, so pairs that can no
longer reach the threshold are dropped early.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.components import connected_components
from panelval.llm.joins import join_grouped
from panelval.llm.simhash import spanning_links

TILE_BITS = 11
BOX_AXES = 3
FIRST_AXES = 16
SLACK = 1e-9


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    limit = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes (columns) of the most frequent vector length, by falling variance.

    ``vectors`` holds unit vectors in ``unit``. Any orthogonal axes give right
    results; these make comparisons stop early.
    """
    common = vectors.groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None or common["count"] < 2:
        return np.eye(common["size"] if common else 0)
    same = vectors.where(F.size("unit") == common["size"]).select(array_to_vector("unit").alias("v"))
    return PCA(k=common["size"], inputCol="v", outputCol="p").fit(same).pc.toArray()


def _compare(rows: pd.DataFrame, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links between (or within) the one or two tiles of a group, summed per vector."""
    rows = rows.sort_values(["tile", "rep"], ignore_index=True)
    raw = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    unit = raw / np.sqrt((raw * raw).sum(axis=1))[:, None]
    turned = unit @ axes if len(axes) == raw.shape[1] else unit
    tile, copies = rows["tile"].to_numpy(), rows["copies"].to_numpy()
    left = np.flatnonzero(tile == tile[0])
    right = np.flatnonzero(tile == tile[-1])
    a, b = left, right
    done, product = 0, np.zeros((len(a), len(b)))
    while done < raw.shape[1]:
        upto = min(raw.shape[1], max(FIRST_AXES, 2 * done))
        product += turned[a, done:upto] @ turned[b, done:upto].T
        rest = np.sqrt((turned[:, upto:] ** 2).sum(axis=1))
        alive = product + rest[a][:, None] * rest[b][None, :] >= threshold - SLACK
        i, j = alive.any(axis=1), alive.any(axis=0)
        a, b, product, done = a[i], b[j], product[np.ix_(i, j)], upto
        if not len(a):
            break
    linked = product >= threshold + SLACK
    for i, j in np.argwhere((product >= threshold - SLACK) & ~linked):
        x, y = raw[a[i]], raw[b[j]]
        linked[i, j] = (x * y).sum() / (np.sqrt((x * x).sum()) * np.sqrt((y * y).sum())) >= threshold
    linked &= a[:, None] != b[None, :]
    links = np.zeros(len(rows), np.int64)
    links[a] += linked @ copies[b]
    if tile[0] != tile[-1]:
        links[b] += linked.T @ copies[a]
    some = np.flatnonzero(linked.any(axis=1))
    root = spanning_links(len(rows), ((np.full(n := int(linked[i].sum()), a[i]), b[linked[i]]) for i in some))
    at, rep = np.flatnonzero(links), rows["rep"].to_numpy()
    return pd.DataFrame({"rep": rep[at], "links": links[at], "root": rep[root[at]]})


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.98) -> DataFrame:
    """``id, n_links, component`` of every row, linking rows of one label with cosine >= ``threshold``.

    ``component`` is the smallest id reachable over links, itself included.
    Equal vectors of a label are compared once and counted as often as they
    occur. Rows with a null label, and vectors that are null, zero or not finite,
    link with nothing. Only vectors of equal length are compared.
    """
    work_root(table.sparkSession)
    vector = F.col(vector_col)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        vector.alias("vector"))
    usable = (F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumns({"h1": F.when(usable, F.xxhash64("label", "vector")),
                             "h2": F.when(usable, F.xxhash64("vector", "label", F.lit(1)))})
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    distinct = (rows.where("h1 is not null").groupBy("label", "vector", "h1", "h2")
                .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).withColumn("norm", norm)
                .withColumn("unit", F.transform("vector", lambda x: x.cast("double") / F.col("norm")))
                .withColumn("size", F.size("vector")).checkpoint())
    axes = principal_axes(distinct)
    width = float(np.sqrt(max(0.0, 2 - 2 * threshold))) or 1.0

    def along(k: int) -> Column:
        if k >= len(axes):
            return F.lit(0.0)
        axis = F.array(*[F.lit(float(x)) for x in axes[:, k]])
        turned = F.aggregate(F.zip_with("unit", axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        return F.when(F.col("size") == len(axes), turned).otherwise(0.0)

    axis_names = [f"c{k}" for k in range(BOX_AXES)]
    placed = distinct.select("label", "size", "rep", "copies", "vector", *[along(k).alias(n) for k, n in enumerate(axis_names)])
    order = ["label", "size", *[F.floor(F.col(n) / width) for n in axis_names[:-1]], axis_names[-1], "rep"]
    # Consecutive rows of a sorted partition form a tile, so its size is bounded whatever the label holds.
    tiles = (placed.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("tile", F.shiftright(F.monotonically_increasing_id(), TILE_BITS)).checkpoint())
    boxes = tiles.groupBy("label", "size", "tile").agg(*[f(n).alias(f"{f.__name__}_{n}") for n in axis_names
                                                         for f in (F.min, F.max)])
    low, high = boxes.alias("low"), boxes.alias("high")
    gap = [F.greatest(F.lit(0.0), F.col(f"low.min_{n}") - F.col(f"high.max_{n}"),
                      F.col(f"high.min_{n}") - F.col(f"low.max_{n}")) for n in axis_names]
    near = sum((g * g for g in gap[1:]), gap[0] * gap[0]) <= 2 - 2 * threshold + SLACK
    pairs = (low.join(high, (F.col("low.label") == F.col("high.label")) & (F.col("low.size") == F.col("high.size"))
                      & (F.col("low.tile") <= F.col("high.tile")) & near)
             .select("low.label", "low.size", F.col("low.tile").alias("one"), F.col("high.tile").alias("two"))
             .withColumn("tile", F.explode(F.array_distinct(F.array("one", "two")))))
    found = (tiles.select("label", "size", "tile", "rep", "copies", "vector").join(pairs, ["label", "size", "tile"])
             .groupBy("label", "size", "one", "two")
             .applyInPandas(lambda g: _compare(g, axes, threshold), "rep long, links long, root long").checkpoint())
    linked = (found.groupBy("rep").agg(F.sum("links").alias("links"))
              .join(connected_components(found.select("rep", "root")), F.col("rep") == F.col("node"), "left")
              .select("rep", "links", "component"))
    judged = (distinct.join(linked, "rep", "left")
              .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component")))
    return (join_grouped(rows, judged, ["h1", "h2"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))

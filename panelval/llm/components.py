"""Connected components of a link graph, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.joins import join_grouped


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds undirected pairs in its first two columns (long). Returns
    ``node, component`` for every node with a link to another node. Nulls and
    self-links are ignored, repeated links count once, and an empty table gives
    an empty result.

    Each round hangs larger neighbours on the smallest one and then flattens
    the result, so the depth of a component shrinks geometrically. A round is
    written to the checkpoint folder, which keeps plans short and survives lost
    executors. No component is ever gathered in one place.
    """
    work_root(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    current = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.alias("a"), b.alias("b"))
               .where("a is not null and b is not null and u <> v").select("u", "v").distinct().checkpoint())
    seen = _signature(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (join_grouped(both.where("v > u"), smallest, ["u"])
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_grouped(large, parent, ["u"]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = small.unionByName(parent.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = _signature(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

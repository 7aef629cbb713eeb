"""How quality filters interact: what each removes alone, in every order, and its fair share.

Rows are counted by the set of filters that they fail. From these counts follows
how many rows every coalition of filters removes, and all the rest follows from
the coalitions: what a filter removes at a step of an order is the difference of
two coalitions, and its Shapley value is the solution of a weighted least-squares
problem whose unknowns must sum to what all filters remove together. That problem
has the same coefficients for all data, so it is solved once, in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTERS = 6


def shapley_coefficients(n: int) -> list[list[Fraction]]:
    """``c[i][s]`` so that filter i's Shapley value is the sum of ``c[i][s] * removed[s]`` over coalitions s.

    A coalition is a bit mask. The values minimise the squared errors of
    ``removed[s] = sum of the members' values``, weighted by the Shapley kernel,
    under the constraint that all values sum to ``removed`` of the whole set.
    """
    everyone = (1 << n) - 1
    system = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for s in range(1, everyone):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            system[i][n + 1 + s] += weight
            for j in members:
                system[i][j] += weight
    for i in range(n):
        system[i][n] = system[n][i] = Fraction(1)
    system[n][n + 1 + everyone] = Fraction(1)
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if system[r][k])
        system[k], system[pivot] = system[pivot], system[k]
        system[k] = [x / system[k][k] for x in system[k]]
        for r in range(n + 1):
            if r != k and system[r][k]:
                system[r] = [x - system[r][k] * y for x, y in zip(system[r], system[k])]
    return [row[n + 1:] for row in system[:n]]


def coalition_removals(rows: DataFrame, failing: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """One row per part: its row count ``total`` and, by coalition, arrays of removed rows, all and by mark.

    A null condition counts as false, and a null part as the empty string.
    """
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failing.values())]
    counts = (rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("failed"),
                          *[F.when(mark, 1).otherwise(0).alias(f"mark_{k}") for k, mark in enumerate(marks.values())])
              .groupBy("part", "failed")
              .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"mark_{k}").alias(f"mark_{k}") for k in range(len(marks))]))
    measures = ["rows", *[f"mark_{k}" for k in range(len(marks))]]
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    table = (counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << len(failing)) - 1))))
             .groupBy("part", "coalition")
             .agg(F.sum("rows").alias("total"), *[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in measures]))
    listed = table.groupBy("part").agg(F.max("total").alias("total"),
                                       F.sort_array(F.collect_list(F.struct("coalition", *measures))).alias("c"))
    return listed.select("part", "total", *[F.col("c")[m].alias(m) for m in measures])


def audit_filters(rows: DataFrame, failing: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """What every filter does at every step of every order, by part of the corpus.

    ``failing`` maps filter names to the condition under which a row fails, and
    ``marks`` names kinds of rows whose loss is counted apart. Returns one row
    per part, order and step: ``part, filter_order, step, kept, removed,
    redundant`` (rows that fail this filter and were already gone),
    ``unique_fails`` (rows that fail nothing else), ``{mark}_lost`` and
    ``shapley`` (the rows that the filter removes, summed over all orders).

    Repeated rows count as often as they occur. A null condition counts as
    false, a null part as the empty string. An empty table gives an empty
    result. Columns of ``rows`` are only reached through the given expressions,
    so their names cannot clash.
    """
    n = len(failing)
    if not 1 <= n <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {n}: every order is reported")
    removals = coalition_removals(rows, failing, part, marks)
    own = [1 << k for k in range(n)]
    shares = [[int(c * factorial(n)) for c in row] for row in shapley_coefficients(n)]
    total = lambda weights: F.aggregate(F.zip_with("rows", F.lit(weights), lambda v, w: v * w), F.lit(0).cast("long"),
                                        lambda a, b: a + b)
    found = removals.withColumn("shapley", F.array(*[total(row) for row in shares]))
    steps = (found.withColumn("bits", F.explode(F.lit([list(p) for p in permutations(own)])))
             .select("*", F.posexplode("bits").alias("before_steps", "bit"))
             .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("before_steps")), F.lit(0), lambda a, b: a + b))
             .withColumn("after", F.col("before") + F.col("bit"))
             .withColumn("filter", F.array_position(F.lit(own), F.col("bit")).cast("int") - 1))
    at = lambda measure, coalition: F.get(measure, F.col(coalition) if isinstance(coalition, str) else coalition)
    removed = at("rows", "after") - at("rows", "before")
    name = lambda bit: F.get(F.lit(list(failing)), F.array_position(F.lit(own), bit).cast("int") - 1)
    return steps.select(
        "part", F.array_join(F.transform("bits", name), "").alias("filter_order"), (F.col("before_steps") + 1).alias("step"),
        (F.col("total") - at("rows", "after")).alias("kept"), removed.alias("removed"),
        (at("rows", "bit") - removed).alias("redundant"),
        (at("rows", F.lit((1 << n) - 1)) - at("rows", F.lit((1 << n) - 1) - F.col("bit"))).alias("unique_fails"),
        *[(at(f"mark_{k}", "after") - at(f"mark_{k}", "before")).alias(f"{mark}_lost") for k, mark in enumerate(marks)],
        at("shapley", "filter").alias("shapley"))

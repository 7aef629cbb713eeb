"""Backtest, feature sets, drift, value ranges and value history: against plain Python and on small tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelval.operators.distributions import compare_distributions
from panelval.plans import  tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_distributions_match_every_cut_tried(spark):
    rng = np.random.default_rng(3)
    known = {"a": rng.integers(0, 9, 300), "b.c": np.full(300, 4), "d": rng.normal(size=300)}
    new = {"a": rng.integers(3, 14, 70), "b.c": np.repeat([4, 5], 35), "d": rng.normal(size=70) + 9}
    frame = lambda t: spark.createDataFrame([tuple(map(float, r)) for r in zip(*t.values())] + [(None, None, None)],
                                            "a double, `b.c` double, d double").repartition(5)
    found = {r.feature: r for r in compare_distributions(frame(known), frame(new), list(known)).collect()}
    assert set(found) == set(known)
    for c, r in found.items():
        k, n = known[c], new[c]
        gap = max(abs((k <= x).mean() - (n <= x).mean()) for x in [*k, *n])
        assert r.ks == pytest.approx(gap)
        assert r.outside_share == pytest.approx(((n < k.min()) | (n > k.max())).mean())
        assert (r.known_mean, r.new_mean) == (pytest.approx(k.mean()), pytest.approx(n.mean()))


@pytest.mark.parametrize("known, new", [([], [1.0, 2.0]), ([1.0, 2.0], []), ([], [])])
def test_distributions_of_empty_tables(spark, known, new):
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "a double")
    r = compare_distributions(frame(known), frame(new), ["a"]).first()
    assert (r.known_mean, r.new_mean) == (1.5 if known else None, 1.5 if new else None)
    assert r.ks is None and r.outside_share is None


def test_matches_keep_every_column_and_no_gap(spark, base):
    filled = tables.filled_matches(spark, base)
    assert filled.columns == [*tables.wide_stats(spark, base).columns, "Pos", "Age", "Start", "End", "Yrs", "Value", "AAV"]
    assert filled.count() == tables.matched_deals(spark, base).count()
    assert filled.where(" OR ".join(f"{c} IS NULL" for c in filled.columns)).count() == 0
    only_playoffs = filled.where(F.col("GP_RegularSeason") == 0)
    assert only_playoffs.where("TEAM_RegularSeason <> '0'").count() == 0

"""The valuation preset end to end on the smallest tables, with invariants the jobs promise."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from panelval import schemas as S
from panelval.models.selection import candidate_models, holdout_scores
from panelval.plans import modelling, tables
from panelval.plans.dataset import model_data


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def md(spark, base):
    return model_data(spark, base)


def test_fill_order_semantics(md):
    t = md.table
    assert t.where(F.col("TEAM_Playoffs").isNull()).count() == 0
    missed = t.where(F.col("TEAM_Playoffs") == S.MISSED_PLAYOFFS)
    if missed.count():
        r = missed.first()
        assert r["PTS_Playoffs"] == 0 and r["PTS_Playoffs_per_game"] == 0.0
    played = t.where(F.col("MIN_RegularSeason") > 0)
    assert played.where(F.col("MIN_RegularSeason_per36") != 36.0).count() == 0
    nulls = t.select(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in t.columns if c != S.LABEL]).first()
    assert sum(nulls) == 0


def test_ratio_columns_follow_year_means(md):
    r = md.table.where(F.col("PTS_RegularSeason_mean") > 0).first()
    assert r["PTS_RegularSeason_ratio"] == pytest.approx(r["PTS_RegularSeason"] / r["PTS_RegularSeason_mean"] - 1)


def test_indicators_and_splits(spark, base, md):
    n = md.table.count()
    long = modelling.category_indicators(spark, base)
    assert long.count() == n * sum(len(v) for v in md.vocabulary.values())
    assert long.groupBy("row_id").agg(F.sum("value").alias("s")).where("s > 3").count() == 0
    split = modelling.holdout_assignment(spark, base)
    assert split.where("is_test").count() == math.ceil(0.2 * n)
    folds = modelling.contiguous_folds(spark, base).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert sizes[-1] - sizes[0] <= 1 and sum(sizes) == n


def test_table_profiles(spark, base):
    info = tables.training_info(spark, base)
    assert info.count() == 344
    summary = {r["column"]: r for r in tables.training_summary(spark, base).collect()}
    approx = {r["column"]: r for r in tables.approx_training_summary(spark, base).collect()}
    assert summary.keys() == approx.keys()
    r = summary[S.LABEL]
    assert r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]
    assert approx[S.LABEL]["mean"] == pytest.approx(r["mean"], abs=1e-9)
    audit = {r["column"] for r in tables.feature_set_audit(spark, base).collect()}
    assert audit == set(S.CATEGORIES)


def test_fast_holdout_board(md):
    models = candidate_models(md.features, S.LABEL, "row_id")
    fast = {k: models[k] for k in ("MeanBaseline", "MedianBaseline", "LinearRegression", "Ridge", "Lasso")}
    board = holdout_scores(fast, modelling.split_rows(md), S.LABEL).collect()
    r2 = {r["Model"]: r["R2"] for r in board}
    assert set(r2) == set(fast)
    assert r2["MeanBaseline"] <= 0.01 and r2["MedianBaseline"] <= 0.01
    assert r2["Ridge"] > r2["MeanBaseline"]


def test_ratio_by_position_matches_duckdb(spark, base, md):
    import duckdb
    pdf = md.table.select("year", "Pos", S.LABEL).toPandas()
    expected = duckdb.sql(
        f"SELECT year, Pos, count(*) AS n, quantile_cont({S.LABEL}, 0.5) AS med, "
        f"quantile_cont({S.LABEL}, 0.25) AS q1 FROM pdf GROUP BY ALL").fetchall()
    got = {(r["year"], r["Pos"]): r for r in tables.ratio_by_position(spark, base).collect()}
    assert len(got) == len(expected)
    for year, pos, n, med, q1 in expected:
        r = got[(year, pos)]
        assert r["contracts"] == n
        assert r["median"] == pytest.approx(med) and r["q25"] == pytest.approx(q1)

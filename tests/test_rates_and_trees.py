"""Rates, profiles, tree models, the lasso's optimality and fresh data, on small tables built here (numbers made up)."""

from __future__ import annotations

import numpy as np
import pytest

from panelval import schemas as S
from panelval.models.trees import assembled, boosted_trees, decision_tree
from panelval.operators.features import per_exposure_rates, per_game_rates
from panelval.sources import files_fingerprint, read_raw_deals


def test_rates_divide_by_games_and_minutes(spark):
    df = spark.createDataFrame([(10, 300, 50), (0, 0, 7)], "GP long, MIN long, PTS long")
    assert [r["PTS_per_game"] for r in per_game_rates(df, {"GP": ["PTS"]}).collect()] == [5.0, None]
    assert [r["PTS_per36"] for r in per_exposure_rates(df, {"MIN": ["PTS"]}, 36.0).collect()] == [pytest.approx(6.0), None]


def test_trees_split_where_the_label_steps(spark):
    df = spark.createDataFrame([(float(i), 1.0 if i < 10 else 5.0) for i in range(20)], "x double, y double")
    tree = assembled(["x"], decision_tree("y", max_depth=1)).fit(df)
    assert [r["prediction"] for r in tree.transform(df).orderBy("x").collect()] == [1.0] * 10 + [5.0] * 10
    boosted = assembled(["x"], boosted_trees("y", rounds=5, subsample=1.0, colsample=1.0)).fit(df)
    got = [r["prediction"] for r in boosted.transform(df).orderBy("x").collect()]
    np.testing.assert_allclose(got, [1.0] * 10 + [5.0] * 10, atol=1e-9)


def test_scraped_headers_and_added_files_are_seen(spark):
    path = spark.conf.get("spark.checkpoint.dir") + "/scraped_deals_test"
    rows = spark.createDataFrame([("Al Do", "PG", "AAA", "27", 2020, 2021, 2, "$5", "$2")], S.DEALS_SCHEMA)
    spaced = rows.withColumnsRenamed({"Age_At_Signing": "Age                     At Signing"})
    spaced.write.parquet(path)
    assert read_raw_deals(spark, path).first()["Age"] == "27"
    before = files_fingerprint(spark, [path])
    spaced.write.mode("append").parquet(path)
    assert files_fingerprint(spark, [path]) != before
    spaced.write.option("header", True).csv(path + ".csv")
    assert read_raw_deals(spark, path + ".csv").first()["Age"] == "27"

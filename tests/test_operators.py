"""Operators on small tables built here, including odd rows (NULLs, blanks, copies, a hot key).

All names and numbers below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelval.functions import parse_age, parse_amount, season_end_year
from panelval.operators import quantiles as Q
from panelval.operators.clean import fill_zero, filter_standard_deals, recode_values, rename_columns
from panelval.operators.encoding import fit_vocabulary, one_hot
from panelval.operators.features import ratio_to_group_mean
from panelval.operators.joins import join_many_to_one, lookup_by_key, possible_matches
from panelval.operators.ordering import fold_of, rank_rows, read_ranked, tail_rows, top_k, write_ranked
from panelval.operators.reshape import align_to_schema, pivot_wide
from panelval.operators.splits import kfold_contiguous, kfold_shuffled, train_test_split


def test_parse_amount_and_age(spark):
    texts = ["$11,735,800", " $5", "$1.5M", "TBD", "", None, "$", "1,0", "$99999999999999999999", "$5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [11735800, None, None, None, None, None, None, 10, None, None]
    ages = spark.createDataFrame([(a,) for a in ["27", " 31 ", "", None, "2x"]], "a string")
    assert [r[0] for r in ages.select(parse_age("a")).collect()] == [27.0, 31.0, None, None, None]


def test_season_end_year(spark):
    df = spark.createDataFrame([("2012-13",), ("1998-99",), ("abc",), ("2012-1x",), (None,)], "y string")
    assert [r[0] for r in df.select(season_end_year("y")).collect()] == [2013, 2099, None, None, None]


def test_rename_and_recode(spark):
    df = spark.createDataFrame([("a", "Regular%20Season"), ("b", "Playoffs"), ("c", None)],
                               "`Age                     At Signing` string, Season_type string")
    renamed = rename_columns(df, {"Age At Signing": "Age"})
    assert renamed.columns == ["Age", "Season_type"]
    rec = recode_values(renamed, "Season_type", {"Regular%20Season": "RegularSeason"})
    assert [r[1] for r in rec.collect()] == ["RegularSeason", "Playoffs", None]


def test_filter_standard_deals_is_strict(spark):
    df = spark.createDataFrame([(9, 1_000_001), (10, 5_000_000), (3, 1_000_000), (None, 9_000_000),
                                (2, None), (1, 2_000_000)], "Yrs long, Value long")
    assert sorted(tuple(r) for r in filter_standard_deals(df).collect()) == [(1, 2_000_000), (9, 1_000_001)]


def _stats_rows(spark, rows):
    return spark.createDataFrame(rows, "pid long, name string, season string, phase string, pts long, team string")


def test_pivot_counts_copies_once_and_spreads_phases(spark):
    rows = [(1, "Ann", "2013", "R", 10, "AAA"), (1, "Ann", "2013", "R", 10, "AAA"),
            (1, "Ann", "2013", "P", 3, None), (2, "Bo", "2013", "P", 4, "BBB")]
    out = pivot_wide(_stats_rows(spark, rows), "pid", "name", "season", "phase", ["R", "P"],
                     ["pts", "team"])
    got = {r["pid"]: r.asDict() for r in out.collect()}
    assert got[1]["pts_R"] == 10 and got[1]["pts_P"] == 3 and got[1]["team_P"] is None
    assert got[2]["pts_R"] is None and got[2]["team_R"] is None and got[2]["pts_P"] == 4
    assert out.count() == 2


def test_pivot_name_differing_by_phase_gives_one_row_per_name(spark):
    rows = [(1, "Ann", "2013", "R", 10, "AAA"), (1, "Anne", "2013", "P", 3, "AAA")]
    out = pivot_wide(_stats_rows(spark, rows), "pid", "name", "season", "phase", ["R", "P"], ["pts"])
    got = sorted((r["name"], r["pts_R"], r["pts_P"]) for r in out.collect())
    assert got == [("Ann", 10, None), ("Anne", None, 3)]


def test_pivot_fails_on_conflicting_rows(spark):
    rows = [(1, "Ann", "2013", "R", 10, "AAA"), (1, "Ann", "2013", "R", 11, "AAA")]
    out = pivot_wide(_stats_rows(spark, rows), "pid", "name", "season", "phase", ["R", "P"], ["pts"])
    with pytest.raises(Exception, match="two different rows"):
        out.collect()


def test_pivot_fails_when_only_null_differs(spark):
    rows = [(1, "Ann", "2013", "R", 10, "AAA"), (1, "Ann", "2013", "R", 10, None)]
    out = pivot_wide(_stats_rows(spark, rows), "pid", "name", "season", "phase", ["R"], ["pts", "team"])
    with pytest.raises(Exception, match="two different rows"):
        out.collect()


def test_pivot_fails_on_two_names_for_one_key(spark):
    rows = [(1, "Ann", "2013", "R", 10, "AAA"), (1, "Anne", "2013", "R", 10, "AAA")]
    out = pivot_wide(_stats_rows(spark, rows), "pid", "name", "season", "phase", ["R", "P"], ["pts"])
    with pytest.raises(Exception, match="two different rows"):
        out.collect()


def test_fill_zero_reaches_strings(spark):
    df = spark.createDataFrame([(None, None, None)], "a long, b double, c string")
    assert tuple(fill_zero(df).first()) == (0, 0.0, "0")


def test_ratio_to_group_mean_semantics(spark):
    df = spark.createDataFrame([("y1", 0.0), ("y1", 4.0), ("y2", None), ("y2", 0.0)], "g string, v double")
    out = {(r["g"], r["v"]): r["v_ratio"] for r in ratio_to_group_mean(df, "g", ["v"]).collect()}
    assert out[("y1", 0.0)] == -1.0 and out[("y1", 4.0)] == 1.0
    assert out[("y2", 0.0)] is None and out[("y2", None)] is None


def test_possible_matches_keep_every_equal_row(spark):
    df = spark.range(20_000).select(F.concat(F.lit("n"), "id").alias("name"), (F.col("id") % 7).cast("int").alias("year"))
    keys = df.where("name like '%77'")
    kept = possible_matches(df, ["name", "year"], keys)
    assert kept.join(keys, ["name", "year"], "left_semi").count() == keys.count() == 200
    assert kept.count() < 3_000
    assert possible_matches(df, ["name", "year"], keys.limit(0)).count() == 0


def test_stored_rows_are_read_with_their_positions(spark, tmp_path):
    df = spark.range(500).select((F.col("id") * 37 % 100).alias("k"), "id")
    write_ranked(df, ["k", "id"], f"{tmp_path}/rows", "pos")
    got = [(r["k"], r["id"], r["pos"]) for r in read_ranked(spark, f"{tmp_path}/rows", "pos").orderBy("pos").collect()]
    assert got == [(k, i, pos) for pos, (k, i) in enumerate(sorted((i * 37 % 100, i) for i in range(500)))]
    write_ranked(df.limit(0), ["k"], f"{tmp_path}/none", "pos")
    assert read_ranked(spark, f"{tmp_path}/none", "pos").count() == 0


def test_lookup_and_many_to_one(spark):
    left = spark.createDataFrame([(2013,), (2030,)], "year int")
    caps = spark.createDataFrame([(2013, 100)], "year int, SalaryCap long")
    got = sorted(tuple(r) for r in lookup_by_key(left, "year", caps, "year", ["SalaryCap"]).collect())
    assert got == [(2013, 100), (2030, None)]
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception, match="duplicate right-hand key"):
        join_many_to_one(spark.createDataFrame([(1,)], "k int"), dup, ["k"]).collect()


def _values(spark, n=3001, seed=3):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=n).round(3)
    v[: n // 3] = 0.5  # a hot value holding a third of the rows
    return v, spark.createDataFrame([(float(x), int(i % 3)) for i, x in enumerate(v)], "v double, g int")


@pytest.mark.parametrize("max_distinct", [Q.FREQUENCY_MAP_MAX_DISTINCT, 0])
def test_exact_quantiles_match_numpy(spark, monkeypatch, max_distinct):
    monkeypatch.setattr(Q, "FREQUENCY_MAP_MAX_DISTINCT", max_distinct)
    v, df = _values(spark)
    q = {r["p"]: r["value"] for r in Q.exact_quantiles(df, ["v"], [0.1, 0.25, 0.5, 0.75, 1.0]).collect()}
    for p, x in q.items():
        assert x == pytest.approx(float(np.quantile(v, p)), abs=1e-12)


def test_grouped_quantiles_and_approx_rank_error(spark):
    v, df = _values(spark)
    g = np.array([i % 3 for i in range(len(v))])
    for r in Q.exact_quantiles(df, ["v"], [0.5], by=["g"]).collect():
        assert r["value"] == pytest.approx(float(np.median(v[g == r["g"]])), abs=1e-12)
    a = Q.approx_quantiles(df, ["v"], [0.5]).first()["value"]
    assert np.mean(v < a) <= 0.51 and np.mean(v > a) <= 0.51


def test_rank_rows_is_a_total_order_and_stable(spark):
    rows = [(i % 7, i) for i in range(500)] + [(3, 999)] * 200  # many copies of one key
    df = spark.createDataFrame(rows, "k int, v int")
    ranked = rank_rows(df, ["k", "v"], "pos").collect()
    pos = sorted(r["pos"] for r in ranked)
    assert pos == list(range(len(rows)))
    by_pos = [(r["k"], r["v"]) for r in sorted(ranked, key=lambda r: r["pos"])]
    assert by_pos == sorted(rows)


def test_fold_of_matches_brute_force(spark):
    for n in (1, 6, 7, 50, 51):
        for k in (3, 5, 7, 10):
            if k > n:
                continue
            sizes = [n // k + (1 if f < n % k else 0) for f in range(k)]
            expected = [f for f, s in enumerate(sizes) for _ in range(s)]
            df = spark.range(n).select(fold_of(F.col("id"), F.lit(n), k).alias("f"))
            assert [r["f"] for r in df.orderBy(F.monotonically_increasing_id()).collect()] == expected


def test_splits_are_exact_and_ignore_partitioning(spark):
    base = spark.createDataFrame([(i, i % 13, f"p{i % 5}") for i in range(203)], "row_id long, a int, b string")
    content = ["a", "b"]
    s1 = {r["row_id"]: r["is_test"] for r in train_test_split(base, content, 0.2, 42).collect()}
    s2 = {r["row_id"]: r["is_test"] for r in train_test_split(base.repartition(5), content, 0.2, 42).collect()}
    assert s1 == s2 and sum(s1.values()) == math.ceil(0.2 * 203)
    shuffled = kfold_shuffled(base, content, 5, 42).collect()
    assert list(np.bincount([r["fold"] for r in shuffled])) == [41, 41, 41, 40, 40]
    c = kfold_contiguous(base, 7).collect()
    assert all(r["fold"] == r["row_id"] // 29 for r in c)


def test_one_hot_drops_first_and_zeroes_unseen(spark):
    df = spark.createDataFrame([("PG",), ("C",), ("SF",), ("C",)], "Pos string")
    vocab = fit_vocabulary(df, ["Pos"])
    assert vocab == {"Pos": ["PG", "SF"]}
    new = spark.createDataFrame([("G-F",), ("SF",)], "Pos string")
    assert [tuple(r) for r in one_hot(new, vocab).collect()] == [(0, 0), (0, 1)]


def test_align_to_schema(spark):
    df = spark.createDataFrame([(1.0, 5.0, None)], "a double, extra double, b double")
    out = align_to_schema(df, ["b", "a", "c"])
    assert out.columns == ["b", "a", "c"] and tuple(out.first()) == (0.0, 1.0, 0.0)


def test_top_k_and_tail(spark):
    df = spark.createDataFrame([(i, float(i % 10)) for i in range(40)], "id int, s double")
    top = top_k(df, "s", 3, tie_break=["id"], rank_col="rank").collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 9), (2, 19), (3, 29)]
    assert [r["id"] for r in tail_rows(df, ["id"], 2).collect()] == [38, 39]


def test_append_rows_keeps_copies_and_fills_missing(spark):
    from panelval.operators.reshape import append_rows
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, s string")
    b = spark.createDataFrame([(2.5, 1)], "extra double, k int")
    out = append_rows(a, b)
    assert out.columns == ["k", "s", "extra"]
    rows = sorted((tuple(r) for r in out.collect()), key=repr)
    assert rows == sorted([(1, "x", None), (1, "x", None), (1, None, 2.5)], key=repr)

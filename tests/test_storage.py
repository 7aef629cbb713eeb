"""What the jobs store and shuffle: only rows that cannot be worked out from others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.operators import distributions
from panelval.operators import quantiles as Q
from panelval.plans import dataset, modelling, tables
from panelval.plans.validation import rows_of_repeated_keys, validate


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Raw tables of 30 players made up for the test, each with one season and one contract."""
    folder = str(tmp_path_factory.mktemp("raw"))
    rows = [("2014-15", phase, i, i, f"P{i}", 1, "AAA", *[float(i + k) if m in S.DOUBLE_MEASURES else i + k + 1
                                                         for k, m in enumerate(S.MEASURES)])
            for i in range(30) for phase in (S.RAW_REGULAR, S.PLAYOFFS)[:1 + i % 2]]
    deals = [(f"P{i}", "C" if i % 3 else "G", "AAA", "25", 2015, 2016, 2, f"${i + 2},000,000", f"${i + 1},000,000") for i in range(30)]
    for name, found, schema in (("season_stats", rows, S.STATS_SCHEMA), ("deals", deals, S.DEALS_SCHEMA),
                                ("salary_caps", [(2015, 70_000_000)], S.CAPS_SCHEMA)):
        spark.createDataFrame(found, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_training_table_is_stored_without_derived_columns(spark, raw):
    md = dataset.prepare(spark, raw)
    assert len(md.training_columns().columns) == 344 and md.table.count() == 30
    stored = spark.read.parquet(md.folder + "/contract_rows").columns
    assert not [c for c in stored if c.endswith(("_mean", "_per_game", "_per36")) or c.endswith("_ratio") and c != S.LABEL]


def test_wide_statistics_are_not_shuffled_again_for_the_join(spark, raw):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = tables.filled_matches(spark, raw)
        plan = matched._jdf.queryExecution().executedPlan().toString()
        assert matched.count() == 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The statistics by name and season, the names of each key, and the contracts.
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("ENSURE_REQUIREMENTS") == 2


def _one_contract(spark, raw, folder, more=()):
    """The made-up raw tables with a single contract, and with ``more`` statistics rows."""
    stats = spark.read.parquet(f"{raw}/season_stats.parquet")
    for rows in more:
        stats = stats.unionByName(rows)
    stats.write.parquet(f"{folder}/season_stats.parquet")
    spark.read.parquet(f"{raw}/deals.parquet").where("Player = 'P3'").write.parquet(f"{folder}/deals.parquet")
    spark.read.parquet(f"{raw}/salary_caps.parquet").write.parquet(f"{folder}/salary_caps.parquet")
    return str(folder)


def test_only_seasons_that_may_have_a_contract_are_shuffled_whole(spark, raw, tmp_path, monkeypatch):
    widened, widen = [], dataset.widen_stats
    monkeypatch.setattr(dataset, "widen_stats", lambda *a: widened.append(widen(*a)) or widened[-1])
    md = dataset.prepare(spark, _one_contract(spark, raw, tmp_path))
    assert [(r["row_id"], r["PLAYER"]) for r in md.rows.collect()] == [(0, "P3")]
    assert 1 <= widened[0].count() < 5


@pytest.mark.parametrize("change", [{"PTS": "-1"}, {"STL": "NULL", "BLK": "STL"}, {"PLAYER": "'Q'"}], ids=str)
def test_conflicts_in_seasons_without_a_contract_fail_the_job(spark, raw, tmp_path, change):
    other = spark.read.parquet(f"{raw}/season_stats.parquet").where("PLAYER = 'P8'")
    base = other.withColumns({"PLAYER_ID": F.lit(99).cast("long"), "STL": F.lit(5).cast("long"), "BLK": F.lit(None).cast("long")})
    changed = base.withColumns({c: F.expr(v).cast(base.schema[c].dataType) for c, v in change.items()})
    with pytest.raises(Exception, match="two different rows"):
        dataset.prepare(spark, _one_contract(spark, raw, tmp_path, [base, changed]))


def test_contract_rows_are_written_once(spark, raw, monkeypatch):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: written.append(path) or write(self, path, *a, **b))
    md = dataset.prepare(spark, raw)
    assert [p.removeprefix(md.folder) for p in written] == ["/contract_rows", "/season_means"]
    ids = [(r["row_id"], r["PLAYER_ID"]) for r in md.rows.orderBy("row_id").collect()]
    assert ids == [(i, i) for i in range(30)]


def test_large_encoded_tables_are_not_kept(spark, raw, monkeypatch):
    small = dataset.prepare(spark, raw)
    monkeypatch.setattr(dataset, "KEPT_VALUES", 0)
    large = dataset.prepare(spark, raw)
    assert small.encoded.storageLevel.useMemory and not large.encoded.storageLevel.useMemory
    assert large.encoded.orderBy("row_id").collect() == small.encoded.orderBy("row_id").collect()
    assert modelling.split_rows(large).where("is_test").count() == 6


def test_exact_quantiles_rank_only_values_near_them(spark, monkeypatch):
    v = np.random.default_rng(5).normal(size=20_000)
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    monkeypatch.setattr(Q, "_ranked_quantiles", None)
    got = {r["p"]: r["value"] for r in Q.exact_quantiles(df, ["v"], [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got == {p: pytest.approx(float(np.quantile(v, p)), abs=1e-12) for p in (0.0, 0.25, 0.5, 1.0)}


def test_only_rows_of_repeated_keys_are_compared(spark):
    line = lambda player, rank: ("2014-15", "Playoffs", player, rank, "A", 1, "AAA", *[0.0 if m in S.DOUBLE_MEASURES else 1 for m in S.MEASURES])
    stats = spark.createDataFrame([line(1, 1), line(2, 1), line(2, 1), line(3, 1), line(3, 2), line(None, 1), line(None, 1)], S.STATS_SCHEMA)
    assert {r["PLAYER_ID"] for r in rows_of_repeated_keys(stats).collect()} == {2, 3, None}
    counts = dict(validate(stats, spark.createDataFrame([("AAA", 1, "A", "W")], S.TEAMS_SCHEMA)).collect())
    assert counts["exact_repeats"] == 2 and counts["conflicting_keys"] == 1


@pytest.fixture(scope="module")
def unkept(raw):
    """The made-up raw tables, with no encoded table kept in memory, so that every job reads stored rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "KEPT_VALUES", 0)
        patch.setattr(dataset, "_PREPARED", {})
        yield raw


def stored_columns(found) -> set[str]:
    """All columns of the files that a result is read from, without those of the season means."""
    files = [f for f in found.inputFiles() if "season_means" not in f]
    return set(found.sparkSession.read.option("mergeSchema", True).parquet(*files).columns)


READERS = [
    modelling.category_indicators,
    modelling.baseline_error_by_year,
    tables.ratio_by_position,
    tables.ratio_by_season,
    tables.largest_salary_ratios,
    modelling.contiguous_folds,
    modelling.mean_baseline,
    modelling.median_baseline,
]


@pytest.mark.parametrize("job", READERS, ids=lambda job: job.__name__)
def test_jobs_read_rows_stored_without_derived_columns(spark, unkept, job):
    columns = stored_columns(job(spark, unkept))
    assert "row_id" in columns and not columns & {*S.per_game_cols(), *S.per36_cols()}


@pytest.mark.parametrize("job", [modelling.holdout_assignment, modelling.shuffled_folds], ids=lambda job: job.__name__)
def test_shuffled_assignments_store_no_row_content(spark, unkept, job):
    columns = stored_columns(job(spark, unkept))
    assert "row_id" in columns and not columns & set(dataset.CONTENT)


def test_values_of_both_tables_are_counted_in_one_shuffle(spark, monkeypatch):
    plans, totals = [], distributions.running_totals
    monkeypatch.setattr(distributions, "running_totals", lambda df, *a: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or totals(df, *a))
    frame = lambda *v: spark.createDataFrame([(float(x),) for x in v], "a double")
    r = distributions.compare_distributions(frame(1, 2, 2), frame(2, 3), ["a"]).first()
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert (r["new_mean"], r["outside_share"]) == (2.5, 0.5)

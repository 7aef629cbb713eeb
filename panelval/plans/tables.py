"""Runnable table jobs of the valuation preset: reading, cleaning, reshaping,
joining, feature derivation, profiling and ordering.

Every job takes a session and the folder holding the raw tables and returns a
DataFrame. Jobs that the preset needs as a durable step (the standard deals,
the wide statistics, quarantines) write a table under the run folder and
return it read back, so later steps never recompute their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.config import run_folder
from panelval.operators.clean import fill_zero, filter_standard_deals, recode_values
from panelval.operators.features import per_exposure_rates, per_game_rates
from panelval.operators.ordering import head_rows, sort_rows, tail_rows, top_k
from panelval.operators.profile import (
    describe_numeric, feature_audit, null_counts, table_info, table_shapes, type_counts,
)
from panelval.plans.dataset import model_data
from panelval.plans.training import (
    clean_deals, fill_after_join, impute_with_median, match_deals, parsed_deals,
    widen_stats,
)
from panelval.sources import (
    read_raw_deals, read_raw_stats, read_salary_caps, table_path,
)
from panelval.functions import season_end_year as end_year_expr
from panelval.operators.joins import lookup_by_key

STATS_ORDER = ("PLAYER_ID", "year", "Season_type")
STATS_VIEW = ("PLAYER_ID", "year", "Season_type", "PLAYER", "TEAM", "PTS")


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_stats(spark, table_path(base_dir, "season_stats"))


def _deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_deals(spark, table_path(base_dir, "deals"))


def _caps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_salary_caps(spark, table_path(base_dir, "salary_caps"))


# ------------------------------------------------------------------ reading

def raw_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped contracts with an explicit schema; signing headers renamed to Team and Age."""
    return _deals(spark, base_dir)


def raw_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season statistics with an explicit schema, without the team id and listing rank."""
    return _stats(spark, base_dir)


# ------------------------------------------------------------------ contracts

def deal_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value and AAV text next to their whole-dollar parse and a parsed flag."""
    p = parsed_deals(_deals(spark, base_dir))
    return p.select("Player", "Start", "Value_text", "AAV_text", "Value", "AAV",
                    "value_ok", "aav_ok")


def standard_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts shorter than 10 years and worth more than $1M, amounts as integers."""
    p = parsed_deals(_deals(spark, base_dir))
    kept = filter_standard_deals(p)
    return kept.select("Player", "Pos", "Team", F.col("Age_text").alias("Age"), "Start", "End",
                       "Yrs", "Value", "AAV")


def _age_imputed(spark: SparkSession, base_dir: str, approx: bool) -> DataFrame:
    kept = filter_standard_deals(parsed_deals(_deals(spark, base_dir)))
    filled, _ = impute_with_median(kept, "Age", approx=approx, flag="age_filled")
    return filled.select("Player", "Start", "Yrs", "Age", "age_filled")


def imputed_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard deals with a missing age filled by the exact median of known ages."""
    return _age_imputed(spark, base_dir, approx=False)


def approx_imputed_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``imputed_ages`` with a one-pass approximate median (rank error under 1%)."""
    return _age_imputed(spark, base_dir, approx=True)


def cleaned_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard deals, written with the quarantine of malformed amounts; read back."""
    cd = clean_deals(_deals(spark, base_dir))
    folder = run_folder(spark, "clean_deals")
    cd.quarantine.write.parquet(folder + "/quarantine")
    cd.deals.write.parquet(folder + "/standard_deals")
    return spark.read.parquet(folder + "/standard_deals")


def deal_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the standard deals before and after age imputation."""
    kept = filter_standard_deals(parsed_deals(_deals(spark, base_dir)))
    before = kept.select("Player", "Pos", "Team", "Age", "Start", "End", "Yrs", "Value", "AAV")
    after = clean_deals(_deals(spark, base_dir)).deals
    out = null_counts(before, "before").unionByName(null_counts(after, "after"))
    return out.orderBy("stage", F.desc("nulls"), "column")


def deal_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each standard deal's cap for its start year and its AAV share of that cap."""
    deals = clean_deals(_deals(spark, base_dir)).deals
    capped = lookup_by_key(deals, "Start", _caps(spark, base_dir), "year", ["SalaryCap"])
    return capped.select("Player", "Start", "AAV", "SalaryCap",
                         F.try_divide(F.col("AAV").cast("double"),
                                      F.col("SalaryCap").cast("double")).alias(S.LABEL))


# ------------------------------------------------------------------ statistics

def recoded_season_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase labels with ``Regular%20Season`` renamed ``RegularSeason``."""
    r = recode_values(_stats(spark, base_dir), "Season_type", {S.RAW_REGULAR: S.REGULAR})
    return r.select("PLAYER_ID", "year", "Season_type")


def season_end_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct season label and the year it ended."""
    labels = _stats(spark, base_dir).select("year").distinct()
    return labels.select("year", end_year_expr("year").alias("end_year"))


def wide_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player, name and season end year, phases side by side; written and read back."""
    wide = widen_stats(_stats(spark, base_dir))
    path = run_folder(spark, "wide_stats") + "/wide_stats"
    wide.write.parquet(path)
    return spark.read.parquet(path)


def _zero_filled_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = widen_stats(_stats(spark, base_dir))
    return fill_zero(wide, cols=S.wide_measure_cols())


def game_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-game rates of 33 season totals, over games of the same phase."""
    w = _zero_filled_wide(spark, base_dir)
    spec = {f"GP_{p}": S.rate_numerators(p) for p in S.PHASES}
    return per_game_rates(w, spec).select("PLAYER_ID", "PLAYER", "year", *S.per_game_cols())


def minute_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-36-minute rates of the same 33 totals, over minutes of the same phase."""
    w = _zero_filled_wide(spark, base_dir)
    spec = {f"MIN_{p}": S.rate_numerators(p) for p in S.PHASES}
    return per_exposure_rates(w, spec, 36.0).select("PLAYER_ID", "PLAYER", "year", *S.per36_cols())


# ------------------------------------------------------------------ join

def matched_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard deals matched to statistics of the season that ended in their start year."""
    wide = widen_stats(_stats(spark, base_dir))
    deals = clean_deals(_deals(spark, base_dir)).deals
    return match_deals(wide, deals).select("PLAYER_ID", "PLAYER", "year", "Start", "Yrs", "AAV",
                                           "Age", "Pos")


def filled_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched rows with a missing playoff team marked and every other gap zero-filled."""
    wide = widen_stats(_stats(spark, base_dir))
    deals = clean_deals(_deals(spark, base_dir)).deals
    return fill_after_join(match_deals(wide, deals)).select(*wide.columns, *[c for c in deals.columns if c != "Player"])


def join_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the wide statistics, the standard deals and the matched table."""
    md = model_data(spark, base_dir)
    wide = widen_stats(_stats(spark, base_dir))
    deals = clean_deals(_deals(spark, base_dir)).deals
    return table_shapes({"stats": wide, "deals": deals, "matched": md.training_columns()})


# ------------------------------------------------------------------ profiles of the training table

def training_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, Spark type and non-NULL count of every training-table column."""
    return table_info(model_data(spark, base_dir).training_columns())


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    return describe_numeric(model_data(spark, base_dir).training_columns())


def approx_training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``training_summary`` with one-pass approximate quartiles."""
    return describe_numeric(model_data(spark, base_dir).training_columns(), approx=True)


def feature_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each Spark type in the encoded model feature set."""
    md = model_data(spark, base_dir)
    return type_counts(md.encoded.select(*[F.col(f"`{c}`") for c in md.features]))


def feature_set_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-set columns that are not numeric or are nested, before encoding."""
    md = model_data(spark, base_dir)
    t = md.training_columns()
    skip = set(S.NOT_FEATURES)
    return feature_audit(t.select(*[F.col(f"`{c}`") for c in t.columns if c not in skip]))


def largest_salary_ratios(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` training rows with the largest salary ratio, ranked from 1."""
    t = model_data(spark, base_dir).table
    top = top_k(t, S.LABEL, k, tie_break=("PLAYER_ID", "year", "Start", "Yrs", "AAV"),
                rank_col="rank")
    return top.select("rank", "PLAYER_ID", "PLAYER", "year", "Start", "Yrs", "AAV", S.LABEL)


def ratio_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signing year: contracts, mean, exact quartiles and max of the target, mean length."""
    from panelval.operators.quantiles import exact_quantiles, quantile_wide
    t = model_data(spark, base_dir).table
    base = t.groupBy("year").agg(F.first("SalaryCap").alias("SalaryCap"),
                                 F.count("*").alias("contracts"),
                                 F.avg(S.LABEL).alias("mean_ratio"),
                                 F.max(S.LABEL).alias("max_ratio"),
                                 F.avg(F.col("Yrs").cast("double")).alias("mean_yrs"))
    q = exact_quantiles(t, [S.LABEL], [0.25, 0.5, 0.75], by=["year"])
    qw = quantile_wide(q, ["year"], {0.25: "q25", 0.5: "median", 0.75: "q75"})
    return (base.join(qw.drop("column"), "year", "left")
            .select("year", "SalaryCap", "contracts", "mean_ratio", "q25", "median", "q75",
                    "max_ratio", "mean_yrs"))


def ratio_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signing year and position: contracts, mean and exact quartiles of the cap share.

    Shows which roles command the largest share of the cap each year. Quartiles
    use the distributed rank per (year, position) group, so a crowded position
    never lands in one task.
    """
    from panelval.operators.quantiles import exact_quantiles, quantile_wide
    t = model_data(spark, base_dir).table
    base = t.groupBy("year", "Pos").agg(F.count("*").alias("contracts"),
                                        F.avg(S.LABEL).alias("mean_ratio"),
                                        F.max(S.LABEL).alias("max_ratio"))
    q = exact_quantiles(t, [S.LABEL], [0.25, 0.5, 0.75], by=["year", "Pos"])
    qw = quantile_wide(q, ["year", "Pos"], {0.25: "q25", 0.5: "median", 0.75: "q75"})
    return (base.join(qw.drop("column"), ["year", "Pos"], "left")
            .select("year", "Pos", "contracts", "mean_ratio", "q25", "median", "q75", "max_ratio")
            .orderBy("year", "Pos"))


# ------------------------------------------------------------------ ordering

def sorted_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All statistics rows by player id, season and phase (code-point order)."""
    return sort_rows(_stats(spark, base_dir).select(*STATS_VIEW), STATS_ORDER)


def first_stats_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` statistics rows in player-id order."""
    return head_rows(_stats(spark, base_dir).select(*STATS_VIEW), STATS_ORDER, n)


def last_stats_row(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """The last statistics row in player-id order."""
    return tail_rows(_stats(spark, base_dir).select(*STATS_VIEW), STATS_ORDER, n)


__all__ = [name for name in dir() if not name.startswith("_")]

"""The valuation preset: raw statistics and contracts to a model-ready table.

Stages, in the order that fixes the results:

1. Contracts: parse amounts and age, set aside rows with malformed amounts,
   keep standard contracts (fewer than 10 years, worth more than $1M), fill a
   missing age with the exact median of the kept rows, drop the team.
2. Statistics: recode the phase label, pivot regular season and playoffs side
   by side per (player id, name, season) and turn the label into its end year.
3. Join each contract to the player's statistics for the season ending the
   year it starts, by exact name; every matching pair is a row.
4. A missing playoff team becomes ``MissedPlayoffs``; every other gap becomes 0
   (or ``"0"`` for text), so a player who missed the playoffs has zero totals.
5. Target: annual value over that year's salary cap.
6. Per-game and per-36-minute rates (NULL on a zero divisor).
7. Per-season means of 109 columns over the joined rows and the ratio of each
   value to its season mean minus 1, then a final zero fill (the label is never
   filled). Missed playoffs count as 0 in the means of totals but are skipped
   in the means of rates, because rates are NULL there until the last fill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.functions import amount_ok, parse_age, parse_amount, season_end_year
from panelval.operators.clean import (
    fill_label, fill_zero, filter_standard_deals, recode_values,
)
from panelval.operators.features import (
    group_means, per_exposure_exprs, per_game_exprs, ratio_to_group_mean,
)
from panelval.operators.joins import join_stats_deals, lookup_by_key
from panelval.operators.quantiles import exact_quantiles, approx_quantiles
from panelval.operators.reshape import pivot_wide

DEAL_COLUMNS = ("Player", "Pos", "Age", "Start", "End", "Yrs", "Value", "AAV")
ROW_ORDER = ("PLAYER_ID", "year", "Pos", "Age", "Start", "End", "Yrs", "Value", "AAV", "PLAYER")


def parsed_deals(raw: DataFrame) -> DataFrame:
    """Raw contracts with amounts as whole dollars and age as a number.

    Adds ``value_ok`` and ``aav_ok`` (the amount text parsed) and ``Age_text``.
    """
    return raw.select(
        "Player", "Pos", "Team", F.col("Age").alias("Age_text"),
        parse_age("Age").alias("Age"), "Start", "End", "Yrs",
        F.col("Value").alias("Value_text"), F.col("AAV").alias("AAV_text"),
        parse_amount("Value").alias("Value"), parse_amount("AAV").alias("AAV"),
        amount_ok("Value").alias("value_ok"), amount_ok("AAV").alias("aav_ok"))


def quarantined_deals(raw: DataFrame) -> DataFrame:
    """Rows whose Value or AAV is NULL or malformed, with the first bad column as reason."""
    p = parsed_deals(raw)
    reason = F.when(~F.col("value_ok"), F.lit("value")).when(~F.col("aav_ok"), F.lit("aav"))
    return (p.where(~F.col("value_ok") | ~F.col("aav_ok"))
            .select("Player", "Pos", "Team", F.col("Age_text").alias("Age"), "Start", "End", "Yrs",
                    F.col("Value_text").alias("Value"), F.col("AAV_text").alias("AAV"),
                    reason.alias("reason")))


def median_of(df: DataFrame, col: str, approx: bool = False, accuracy: int = 10000) -> float | None:
    """The exact (or approximate) median of one column, returned to the driver as a scalar."""
    if approx:
        q = approx_quantiles(df, [col], [0.5], accuracy=accuracy)
    else:
        q = exact_quantiles(df, [col], [0.5])
    rows = q.select("value").collect()
    return rows[0]["value"] if rows else None


def impute_with_median(df: DataFrame, col: str, approx: bool = False,
                       flag: str | None = None) -> tuple[DataFrame, float | None]:
    """Fill NULLs of ``col`` with its median over ``df``, each row counted."""
    m = median_of(df, col, approx=approx)
    fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull())
    return out.withColumn(col, F.coalesce(F.col(col).cast("double"), fill)), m


@dataclass
class CleanDeals:
    """Standard contracts, the quarantine of malformed amounts and the age median used."""
    deals: DataFrame
    quarantine: DataFrame
    age_median: float | None


def standard_rows(raw: DataFrame) -> DataFrame:
    """Parsed standard contracts with well-formed amounts, before missing ages are filled."""
    return filter_standard_deals(parsed_deals(raw).where(F.col("value_ok") & F.col("aav_ok")))


def clean_deals(raw: DataFrame, approx_median: bool = False) -> CleanDeals:
    """Contracts to standard deals (see the module docstring, stage 1)."""
    filled, m = impute_with_median(standard_rows(raw), "Age", approx=approx_median)
    return CleanDeals(filled.select(*DEAL_COLUMNS), quarantined_deals(raw), m)


def with_start(deals: DataFrame) -> DataFrame:
    """Contracts with ``_start``, their start year in the type of a season's end year."""
    return deals.withColumn("_start", F.col("Start").try_cast("int"))


def widen_stats(raw_stats: DataFrame, deals: DataFrame | None = None) -> DataFrame:
    """Per-phase statistics to one row per (player id, name, season end year).

    With ``deals``, most seasons that ``match_deals`` would not find a contract for are left out.
    """
    recoded = recode_values(raw_stats, "Season_type", {S.RAW_REGULAR: S.REGULAR})
    return pivot_wide(recoded, "PLAYER_ID", "PLAYER", "year", "Season_type",
                      S.PHASES, ["TEAM"] + list(S.MEASURES), period_as=season_end_year("year"),
                      among=None if deals is None else with_start(deals).select("Player", "_start"))


def match_deals(wide: DataFrame, deals: DataFrame) -> DataFrame:
    """Statistics joined to contracts on (name, season end year) = (Player, Start).

    The start year is compared in the type of the season's, because a cast of
    the latter would shuffle the wide statistics again.
    """
    return join_stats_deals(wide, with_start(deals), ["PLAYER", "year"], ["Player", "_start"],
                            drop_right=("Player", "_start"))


def fill_after_join(joined: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """``MissedPlayoffs`` for a missing playoff team, then 0 / ``"0"`` everywhere else."""
    return fill_zero(fill_label(joined, "TEAM_Playoffs", S.MISSED_PLAYOFFS), skip=skip)


def rate_exprs() -> dict:
    games = {f"GP_{p}": S.rate_numerators(p) for p in S.PHASES}
    minutes = {f"MIN_{p}": S.rate_numerators(p) for p in S.PHASES}
    return {**per_game_exprs(games), **per_exposure_exprs(minutes, 36.0)}


def add_target(df: DataFrame, caps: DataFrame) -> DataFrame:
    """``SalaryCap`` of the contract's year and ``salary_ratio = AAV / SalaryCap``."""
    capped = lookup_by_key(df, "year", caps, "year", ["SalaryCap"])
    return capped.withColumn(S.LABEL, F.try_divide(F.col("AAV").cast("double"),
                                                   F.col("SalaryCap").cast("double")))


def season_means(features: DataFrame) -> DataFrame:
    """Per-year means of the 109 compared columns over the joined rows."""
    return group_means(features, "year", S.ratio_base_cols())


def contract_rows(wide: DataFrame, deals: DataFrame, caps: DataFrame) -> DataFrame:
    """Joined and filled contracts with their target: all that the other columns follow from."""
    return add_target(fill_after_join(match_deals(wide, deals)), caps)


def add_rates(rows: DataFrame) -> DataFrame:
    """``rows`` with the per-game and per-36-minute rates."""
    return rows.select("*", *[c.alias(n) for n, c in rate_exprs().items()])


def add_derived(rows: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """``contract_rows`` with rates, season means and ratios, every gap but the label filled."""
    normed = ratio_to_group_mean(add_rates(rows), "year", S.ratio_base_cols(), means=means)
    return fill_zero(normed, skip=(S.LABEL,))


def training_table(wide: DataFrame, deals: DataFrame, caps: DataFrame,
                   means: DataFrame | None = None) -> DataFrame:
    """Joined, filled, rated and season-normalised table: 344 columns."""
    return add_derived(contract_rows(wide, deals, caps), means)


def build_training_table(raw_stats: DataFrame, raw_deals: DataFrame, caps: DataFrame) -> DataFrame:
    """Raw tables to the model-ready table (the whole preset)."""
    return training_table(widen_stats(raw_stats), clean_deals(raw_deals).deals, caps)

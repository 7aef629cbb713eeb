"""Explicit schemas of the raw inputs and the column naming rules of the preset.

Column names keep the source's spelling. Measure lists below are the values the
valuation preset must use; every derived list (phase columns, rate columns,
mean and ratio columns) is built from them by rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Phase labels: the source's URL-encoded regular-season label, its cleaned
# form used in column names, and the playoff label.
RAW_REGULAR = "Regular%20Season"
REGULAR = "RegularSeason"
PLAYOFFS = "Playoffs"
PHASES = (REGULAR, PLAYOFFS)

# The 23 per-season measures of the statistics table, in source order.
MEASURES = (
    "GP", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA",
    "FT_PCT", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
    "EFF", "AST_TOV", "STL_TOV",
)
DOUBLE_MEASURES = ("FG_PCT", "FG3_PCT", "FT_PCT", "AST_TOV", "STL_TOV")

# Season totals that get per-game and per-36-minute rates. Minutes get a
# regular-season rate only; playoff minutes are left out.
RATE_TOTALS = (
    "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST",
    "STL", "BLK", "TOV", "PF", "PTS", "EFF",
)
# Phase measures that get no season mean or ratio: games in both phases and
# playoff minutes.
NO_RATIO = ("GP_RegularSeason", "GP_Playoffs", "MIN_Playoffs")

# Categorical columns of the training table that are one-hot encoded.
CATEGORIES = ("Pos", "TEAM_Playoffs", "TEAM_RegularSeason")
# Training-table columns that identify a row or describe the contract or the
# target; they are never model features.
NOT_FEATURES = ("year", "PLAYER_ID", "PLAYER", "Player", "Start", "End", "Yrs",
                "Value", "AAV", "SalaryCap", "salary_ratio")
LABEL = "salary_ratio"
MISSED_PLAYOFFS = "MissedPlayoffs"

DEALS_SCHEMA = T.StructType([
    T.StructField("Player", T.StringType()),
    T.StructField("Pos", T.StringType()),
    T.StructField("Team_Signed_With", T.StringType()),
    T.StructField("Age_At_Signing", T.StringType()),
    T.StructField("Start", T.LongType()),
    T.StructField("End", T.LongType()),
    T.StructField("Yrs", T.LongType()),
    T.StructField("Value", T.StringType()),
    T.StructField("AAV", T.StringType()),
])

# Header renames of the contracts listing. Keys are compared after runs of
# spaces or underscores are collapsed to one space, so the scraped
# "Age                     At Signing" and "Age_At_Signing" both match.
DEALS_RENAMES = {"Age At Signing": "Age", "Team Signed With": "Team"}

STATS_SCHEMA = T.StructType(
    [T.StructField("year", T.StringType()),
     T.StructField("Season_type", T.StringType()),
     T.StructField("PLAYER_ID", T.LongType()),
     T.StructField("RANK", T.LongType()),
     T.StructField("PLAYER", T.StringType()),
     T.StructField("TEAM_ID", T.LongType()),
     T.StructField("TEAM", T.StringType())]
    + [T.StructField(m, T.DoubleType() if m in DOUBLE_MEASURES else T.LongType())
       for m in MEASURES]
)
STATS_DROPPED = ("TEAM_ID", "RANK")

CAPS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("SalaryCap", T.LongType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("TEAM", T.StringType()),
    T.StructField("TEAM_ID", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("conference", T.StringType()),
])

NEW_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("Player", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("signed_aav", T.StringType()),
    T.StructField("record", T.MapType(T.StringType(), T.DoubleType())),
])


def phase_col(measure: str, phase: str) -> str:
    """Wide column name of a measure in one phase, ``{measure}_{phase}``."""
    return f"{measure}_{phase}"


def wide_measure_cols() -> list[str]:
    """The 46 phase measures in wide order: each measure, regular then playoffs."""
    return [phase_col(m, p) for m in MEASURES for p in PHASES]


def rate_numerators(phase: str) -> list[str]:
    """Totals that get rates in a phase: minutes (regular season only), then the totals."""
    names = (["MIN"] if phase == REGULAR else []) + list(RATE_TOTALS)
    return [phase_col(m, phase) for m in names]


def per_game_cols() -> list[str]:
    return [f"{c}_per_game" for p in PHASES for c in rate_numerators(p)]


def per36_cols() -> list[str]:
    return [f"{c}_per36" for p in PHASES for c in rate_numerators(p)]


def ratio_base_cols() -> list[str]:
    """The 109 columns compared with their season mean: 43 phase measures and 66 rates."""
    base = [c for c in wide_measure_cols() if c not in NO_RATIO]
    return base + per_game_cols() + per36_cols()

"""Checks of raw season statistics before use, with a quarantine of offenders.

Row-level checks (unknown team, bad phase label, bad season label, shooting
percentage outside 0..1, made above attempted) are one projection that tags
each row with the names of the checks it fails. Copy checks need grouping, but
only rows whose key comes more than once can be copies or conflict. So hashes
of the keys are counted first, and only rows with a repeated hash are grouped by
their full content (map-side partial counts, so a hot group of identical rows is
combined before the shuffle), which gives both the extra copies and, grouped
again by key, the keys with conflicting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.config import run_folder, work_root
from panelval.operators.joins import lookup_by_key
from panelval.sources import read_table, read_team_codes, table_path

CHECKS = ("exact_repeats", "conflicting_keys", "unknown_team", "bad_season_type", "bad_year",
          "pct_out_of_range", "made_over_attempted")
STATS_KEY = ("PLAYER_ID", "year", "Season_type")
NOT_A_TEAM = "TOT"


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def row_checks(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """``stats`` with ``failed``: the row-level checks the row fails (NULLs never fail)."""
    tagged = lookup_by_key(stats, "TEAM", teams.select("TEAM", F.lit(True).alias("_known")),
                           "TEAM", ["_known"])
    y = F.col("year")
    first = F.substring(y, 1, 4).try_cast("int")
    last = F.substring(y, 6, 2).try_cast("int")
    year_ok = y.rlike(r"^[0-9]{4}-[0-9]{2}\z") & (((first + 1) % 100) == last)
    pct = [(F.col(c) < 0) | (F.col(c) > 1) for c in ("FG_PCT", "FG3_PCT", "FT_PCT")]
    made = [F.col(m) > F.col(a) for m, a in (("FGM", "FGA"), ("FG3M", "FG3A"), ("FTM", "FTA"))]
    checks = {
        "unknown_team": F.col("TEAM").isNotNull() & (F.col("TEAM") != NOT_A_TEAM)
        & F.col("_known").isNull(),
        "bad_season_type": ~F.col("Season_type").isin(S.RAW_REGULAR, S.PLAYOFFS),
        "bad_year": y.isNotNull() & ~_true(year_ok),
        "pct_out_of_range": _true(pct[0]) | _true(pct[1]) | _true(pct[2]),
        "made_over_attempted": _true(made[0]) | _true(made[1]) | _true(made[2]),
    }
    failed = F.filter(F.array(*[F.when(_true(c), F.lit(n)) for n, c in checks.items()]),
                      lambda x: x.isNotNull())
    return tagged.withColumn("failed", failed).drop("_known")


REPEAT_BLOCK = 1 << 16


def _repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Every row ``times`` times. The copies are made in blocks on several tasks, so no task holds them all."""
    blocks = rows.withColumn("_left", times).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_left") - 1) / REPEAT_BLOCK))))
    size = F.least(F.lit(REPEAT_BLOCK), F.col("_left") - F.col("_block") * REPEAT_BLOCK).cast("int")
    return (blocks.withColumn("_size", size).repartition("_block", *rows.columns[:3])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
            .drop("_left", "_block", "_size", "_copy"))


# This many repeated key hashes are broadcast; more go through a normal join.
BROADCAST_HASHES = 1 << 20


def rows_of_repeated_keys(stats: DataFrame) -> DataFrame:
    """All rows whose key comes more than once, and the few whose key shares its hash with another."""
    work_root(stats.sparkSession)
    key = F.xxhash64(*STATS_KEY)
    repeated = (stats.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("_hash").checkpoint())
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    return stats.join(repeated, key == F.col("_hash"), "left_semi")


def _versions(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every different row of a repeated key with its ``_copies``, and the keys that have several different rows."""
    copies = rows_of_repeated_keys(stats).groupBy(*stats.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflicting = (copies.groupBy(*STATS_KEY).agg(F.count(F.lit(1)).alias("_versions"))
                   .where(F.col("_versions") > 1).select(*STATS_KEY))
    return copies, conflicting


def offending_rows(tagged: DataFrame) -> DataFrame:
    """``check`` and all columns of every offending row; ``tagged`` is the result of ``row_checks``.

    A row listed n times is n - 1 exact repeats. Each different row of a
    conflicting key comes once; other checks keep every copy.
    """
    stats = tagged.drop("failed")
    cols = stats.columns
    copies, conflicting = _versions(stats)
    named = lambda check: [F.lit(check).alias("check"), *cols]
    failed = tagged.select(F.explode("failed").alias("check"), *cols)
    extra = _repeated(copies.where(F.col("_copies") > 1), F.col("_copies") - 1).select(*named("exact_repeats"))
    versions = copies.join(conflicting, list(STATS_KEY), "left_semi").select(*named("conflicting_keys"))
    return failed.unionByName(extra).unionByName(versions)


def validate(stats: DataFrame, teams: DataFrame, quarantine: str | None = None) -> DataFrame:
    """One row per check with its count of offending rows; offenders written to ``quarantine``."""
    spark = stats.sparkSession
    tagged = row_checks(stats, teams)
    if quarantine:
        offending_rows(tagged).write.parquet(quarantine)
    copies, conflicting = _versions(stats)
    counts = tagged.select(*[F.count_if(F.array_contains("failed", n)).alias(n)
                             for n in CHECKS[2:]]).first()
    repeats = copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).first()[0]
    n_conflict = conflicting.count()
    rows = [("exact_repeats", int(repeats)), ("conflicting_keys", int(n_conflict))]
    rows += [(n, int(counts[n])) for n in CHECKS[2:]]
    return spark.createDataFrame(rows, "check string, rows bigint")


def validated_season_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw statistics table as read (all columns) and quarantine offenders."""
    from panelval.schemas import STATS_SCHEMA
    stats = read_table(spark, table_path(base_dir, "season_stats"), STATS_SCHEMA)
    teams = read_team_codes(spark, table_path(base_dir, "team_codes"))
    folder = run_folder(spark, "validate_season_stats")
    return validate(stats, teams, folder + "/quarantine")


__all__ = ["CHECKS", "row_checks", "validate", "validated_season_stats"]

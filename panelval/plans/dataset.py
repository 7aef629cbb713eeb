"""The model-ready dataset: training table, stable row ids, encoded features.

Built once per job: the matched contracts are ranked in a fixed order (player
id, year, then the contract columns) and written to the run folder, with the
season means beside them. The other 284 of the 344 columns are arithmetic on
these two tables. They are worked out when read, and only those a job asks for,
so they take no disk and no shuffle carries them. Category vocabularies are
learned from the table and the features are the numeric training columns
(identifiers, contract terms and the target excluded) followed by the
indicators, in that saved order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.config import run_folder
from panelval.operators.encoding import fit_vocabulary, indicator_names, one_hot
from panelval.operators.clean import fill_zero
from panelval.operators.ordering import read_ranked, write_ranked
from panelval.plans.training import (
    ROW_ORDER, add_derived, add_rates, clean_deals, contract_rows, season_means, widen_stats,
)
from panelval.sources import files_fingerprint, read_raw_deals, read_raw_stats, read_salary_caps, table_path

ROW_ID = "row_id"
# Columns that identify a training row's content, used to seed shuffles.
CONTENT = ROW_ORDER
# Encoded tables of up to this many values (rows x columns) are kept after their first use.
KEPT_VALUES = 1 << 25


@dataclass
class ModelData:
    rows: DataFrame             # contract rows with row_id (written and read back)
    table: DataFrame            # training table with row_id, derived from the rows
    encoded: DataFrame          # table with the indicators of its categories
    numeric: list[str]          # numeric training features in table order
    vocabulary: dict[str, list[str]]
    age_median: float | None
    folder: str
    fingerprint: str = ""       # of the input files
    extras: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.numeric + indicator_names(self.vocabulary)

    def training_columns(self) -> DataFrame:
        """The training table as built, without the row id."""
        return self.table.drop(ROW_ID)

    def means(self) -> DataFrame:
        """Per-year means of the compared columns, as they stand in the table."""
        return fill_zero(_season_means(self.rows.sparkSession, self.folder))

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` (some of ``self.rows``, perhaps with more columns) as ``encoded`` has them, more columns last."""
        more = [c for c in rows.columns if c not in self.rows.columns]
        table = add_derived(rows, _season_means(rows.sparkSession, self.folder))
        encoded = one_hot(table, self.vocabulary, drop_source=False)
        return encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c not in more], *more)

    def keep_if_small(self, encoded: DataFrame) -> DataFrame:
        """Persist an encoded table of this dataset unless it is large; a large one is derived anew by every reader."""
        small = self.rows.count() * len(encoded.columns) <= KEPT_VALUES
        return encoded.persist(StorageLevel.MEMORY_AND_DISK) if small else encoded


def _season_means(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder + "/season_means")


def read_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table with row_id from the files that ``prepare`` wrote to ``folder``."""
    return add_derived(read_ranked(spark, folder + "/contract_rows", ROW_ID), _season_means(spark, folder))


def numeric_features(table: DataFrame) -> list[str]:
    skip = set(S.NOT_FEATURES) | set(S.CATEGORIES) | {ROW_ID}
    return [c for c in table.columns if c not in skip]


def build_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, float | None]:
    """The unranked contract rows from the raw tables in ``base_dir``, and the median age."""
    stats = read_raw_stats(spark, table_path(base_dir, "season_stats"))
    deals = read_raw_deals(spark, table_path(base_dir, "deals"))
    caps = read_salary_caps(spark, table_path(base_dir, "salary_caps"))
    cd = clean_deals(deals)
    return contract_rows(widen_stats(stats, cd.deals), cd.deals, caps), cd.age_median


def prepare(spark: SparkSession, base_dir: str, job: str = "model_data",
            persist: bool = True) -> ModelData:
    folder = run_folder(spark, job)
    found, age_median = build_rows(spark, base_dir)
    write_ranked(found, ROW_ORDER, folder + "/contract_rows", ROW_ID)
    rows = read_ranked(spark, folder + "/contract_rows", ROW_ID)
    season_means(add_rates(rows)).coalesce(1).write.parquet(folder + "/season_means")
    t = add_derived(rows, _season_means(spark, folder))
    vocab = fit_vocabulary(rows, S.CATEGORIES)
    md = ModelData(rows, t, one_hot(t, vocab, drop_source=False), numeric_features(t), vocab, age_median, folder)
    if persist:
        md.encoded = md.keep_if_small(md.encoded)
    return md


TRAINING_INPUTS = ("season_stats", "deals", "salary_caps")
_PREPARED: dict[tuple[str, str], ModelData] = {}


def model_data(spark: SparkSession, base_dir: str) -> ModelData:
    """The prepared dataset of ``base_dir``, built once per application and reused.

    Its rows live in this run's folder as a written table, so reuse never
    recomputes the raw-table lineage. When an input file is added, replaced or
    removed, the dataset is built anew.
    """
    key = (spark.sparkContext.applicationId, base_dir)
    files = files_fingerprint(spark, [table_path(base_dir, t) for t in TRAINING_INPUTS])
    md = _PREPARED.get(key)
    if md is None or md.fingerprint != files:
        if md is not None:
            for frame in (md.encoded, *(x for x in md.extras.values() if isinstance(x, DataFrame))):
                frame.unpersist()
        md = prepare(spark, base_dir)
        md.fingerprint = files
        _PREPARED[key] = md
    return md


__all__ = ["model_data", "ModelData", "prepare", "build_rows", "read_training_table", "numeric_features", "ROW_ID", "CONTENT",
           "season_means"]

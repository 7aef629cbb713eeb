"""Scans of the raw tables with explicit schemas.

Parquet and CSV inputs are both accepted. The expected columns are checked
against the file's own schema first (a metadata read), because a scan with an
explicit schema would silently fill a missing column with NULLs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelval import schemas as S
from panelval.operators.clean import rename_columns


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-file-per-table Parquet inputs."""
    return os.path.join(base_dir, f"{name}.parquet")


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of the files below ``paths``."""
    found = []
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str | None = None, required: bool = True) -> DataFrame:
    """Scan a table, with ``schema`` when given and inferred types otherwise.

    With ``required`` every field of ``schema`` must exist in the file (header
    names for CSV, which are compared after collapsing runs of spaces); a
    missing one raises ``ValueError``. Extra file columns are ignored.
    """
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        if schema is None:
            return reader.option("inferSchema", True).csv(path)
        header = reader.csv(path).columns
        if required:
            _check_columns(path, schema, header)
        raw = reader.csv(path)
        return raw.select([F.col(f"`{n}`").cast(f.dataType).alias(f.name)
                           for n, f in _match_header(header, schema)])
    if schema is None:
        return spark.read.parquet(path)
    raw = spark.read.parquet(path)
    if required:
        _check_columns(path, schema, raw.columns)
    if set(schema.names) <= set(raw.columns):
        return spark.read.schema(schema).parquet(path)
    return raw.select([F.col(f"`{n}`").cast(f.dataType).alias(f.name) for n, f in _match_header(raw.columns, schema)])


def _norm(name: str) -> str:
    return " ".join(name.replace("_", " ").split())


def _match_header(header: list[str], schema: T.StructType):
    by_norm = {_norm(h): h for h in header}
    return [(by_norm[_norm(f.name)], f) for f in schema.fields if _norm(f.name) in by_norm]


def _check_columns(path: str, schema: T.StructType, present: list[str]) -> None:
    have = {_norm(c) for c in present}
    missing = [f.name for f in schema.fields if _norm(f.name) not in have]
    if missing:
        raise ValueError(f"{path}: missing expected columns {missing}")


def read_raw_deals(spark: SparkSession, path: str) -> DataFrame:
    """Scraped contracts with the signing headers renamed to ``Team`` and ``Age``.

    Values are kept as text; amounts and age are parsed by the cleaning step.
    """
    return rename_columns(read_table(spark, path, S.DEALS_SCHEMA), S.DEALS_RENAMES)


def read_raw_stats(spark: SparkSession, path: str) -> DataFrame:
    """Season statistics without the team id and the listing rank."""
    return read_table(spark, path, S.STATS_SCHEMA).drop(*S.STATS_DROPPED)


def read_salary_caps(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.CAPS_SCHEMA)


def read_team_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.TEAMS_SCHEMA)


def read_new_records(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.NEW_RECORDS_SCHEMA)

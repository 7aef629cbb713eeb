"""Corpus preparation: language filter, near-duplicate removal, secret redaction, mixing, tokenization.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table, and returns a DataFrame. All but the last keep those columns.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval.config import run_folder
from panelval.llm import jobs, language, mixing, secrets, simhash


# Spark hands rows to Python in batches of 10,000 by default; that many whole texts fill a worker's memory.
TEXTS_PER_BATCH = 1000


def in_small_batches(stage):
    """Run a stage with batches that suit long texts. The setting stays, because the result is computed later."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
        return stage(spark, docs, folder)
    return run_stage


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return language.keep_identified(docs, docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, null ids last.

    Rows are told apart by a number of their own, since ids may be null or repeated. They are
    written with it first, because numbering them again could give other numbers.
    """
    path = f"{run_folder(spark, 'numbered_documents')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows, "_row", shingle_words=4, radius=4).select(F.col("id").alias("_row"), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component")
            .agg(F.min(order)["_row"].alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the domains meet their target shares of words."""
    train = mixing.labelled_sample(docs, jobs.read(spark, folder, "labels"), jobs.label_domain())
    classifier = mixing.DomainClassifier.fit(train, sorted(jobs.DOMAIN_WEIGHTS))
    return mixing.take_mix(mixing.mixing_rates(docs, classifier, jobs.DOMAIN_WEIGHTS))


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the final texts, packed as little-endian unsigned 32-bit integers, and their count."""
    return jobs.tokenized(docs)


STAGES = [("language", identify_language), ("near_duplicates", drop_near_duplicates), ("secrets", redact_secrets),
          ("mixing", mix_domains), ("tokens", tokenize)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    out = run_folder(spark, "corpus_pipeline")
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

"""Runnable jobs on a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval.llm import (alignment, audit, bpe, chat, contamination, language, linkgraph, mixing, passages, quality, search, secrets, simhash,
                          vectors)
from panelval.llm.joins import join_grouped
from panelval.sources import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
DOMAIN_WEIGHTS = {"clean": 0.8, "rough": 0.15, "toxic": 0.05}
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def label_domain() -> F.Column:
    """The domain that a row of the labels table names; null when it names none."""
    return (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
            .when(F.col("quality") == 0, "rough"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    dictionaries = language.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    (F.col("found.score") >= language.MIN_SCORE).alias("accepted")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the domains to meet their target shares."""
    docs = read(spark, folder, "documents")
    train = mixing.labelled_sample(docs, read(spark, folder, "labels"), label_domain())
    classifier = mixing.DomainClassifier.fit(train, sorted(DOMAIN_WEIGHTS))
    rated = mixing.mixing_rates(docs.select("doc_id", "text"), classifier, DOMAIN_WEIGHTS)
    return rated.select("doc_id", F.col("mix_tokens").alias("tokens"),
                        *[F.col("mix_posterior")[k].alias(f"p_{d}") for k, d in enumerate(classifier.domains)],
                        F.col("mix_rate").alias("rate"))


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known kind, a digest of those, and all spans."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.learn_identifiers(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in secrets.BASE_KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    docs = read(spark, folder, "documents")
    return token_digests(docs.select("doc_id", "text"), tokenizer_folder)


def _tokenizer(spark: SparkSession, tokenizer_folder: str | None) -> str:
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.ship_tokenizer(spark, path)


def tokenized(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The rows with ``text`` replaced by its packed token ids and their count."""
    name = _tokenizer(docs.sparkSession, tokenizer_folder)
    coded = docs.withColumn("tokens", bpe.encode(F.col("text"), name)).drop("text")
    return coded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


def token_digests(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The rows with ``text`` replaced by its token count and digests."""
    name = _tokenizer(docs.sparkSession, tokenizer_folder)
    coded = docs.withColumn("coded", bpe.round_trip(F.col("text"), name)).drop("text")
    return coded.withColumns({"n_tokens": (F.octet_length("coded.tokens") / 4).cast("long"),
                              "ids_sha256": F.sha2("coded.tokens", 256),
                              "decoded_sha256": F.sha2("coded.decoded", 256)}).drop("coded")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also occur elsewhere."""
    found = passages.remove_repeats(read(spark, folder, "documents"), window_words=35)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                        F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and which one of each group to keep."""
    found = vectors.near_vectors(read(spark, folder, "embeddings"), threshold=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth embedding."""
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    table = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.when(vectors.is_finite(F.col("embedding")), scaled).alias("vector"))
    return search.top_products(table, F.col("id") % 100 == 0, 10).withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of every order."""
    docs = read(spark, folder, "documents")
    failures = quality.text_failures(F.col("text"))
    judged = docs.select("doc_id", F.col("source").alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                         *[fails.alias(name) for name, fails in failures.items()])
    labels = (read(spark, folder, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = join_grouped(quality.mark_later_copies(judged, "digest", "doc_id", "E"), labels, ["doc_id"], "left")
    return audit.audit_filters(rows, {name: F.col(name) for name in "ABCDE"}, F.col("part"),
                               {"good": F.col("good"), "toxic": F.col("toxic")})


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words or more of the test items, and of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read(spark, folder, "benchmark"), window_words=10)
    hits = contamination.hit_words(F.col("found"))
    return found.select("doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual those links are."""
    names = [bpe.ship_tokenizer(spark, os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], file))
             for file in (TOKENIZER_FILE, PIECE_FILE)]
    docs = read(spark, folder, "documents")
    aligned = docs.select("doc_id", alignment.align(F.col("text"), *names).alias("a")).select(
        "doc_id", "a.n_left", "a.n_right", "a.n_groups", "a.links", "a.link_counts",
        F.when(F.col("a.n_groups") > 0, F.sha2("a.groups", 256)).otherwise("").alias("groups_sha256"))
    return alignment.score_links(aligned).select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"),
                                                 "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def formatted_conversations(log: DataFrame) -> DataFrame:
    """Digests of every conversation in an event log, read back from its formatted text."""
    text = chat.render(chat.fold_events(log)).select("conv_id", chat.formatted(F.col("segments")).alias("formatted"),
                                                     chat.learned_text(F.col("segments")).alias("learned"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (text.withColumn("turns", chat.read_turns(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def judged_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """A verdict for every page's url, by the rules or else by what its host's links say."""
    return linkgraph.judge_urls(pages.select("page_id", "url"), links, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")

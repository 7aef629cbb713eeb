"""Passages of test items in texts, against looking up every window in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from panelval.llm import contamination, jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def looked_up(docs: list, items: list, window: int = 10) -> set[tuple]:
    windows: dict[tuple, set] = {}
    for name, text in items:
        w = words(text)
        size = min(window, len(w))
        for k in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[k:k + size]), set()).add("" if name is None else str(name))
    out = set()
    for doc_id, text in docs:
        w = words(text)
        hit, names = [0] * len(w), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    names |= found
                    hit[k:k + size] = [1] * size
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((doc_id, len(w), sum(hit), len(names), digest, any(hit)))
    return out


def made_up(seed: int, lengths: list[int]) -> tuple[list, list]:
    """Invented texts over five words, so that passages meet in every way, with odd rows among them."""
    rng = random.Random(seed)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(["a", "B", "ä", "x1", "yy"], k=n))
    items = [(k, text(lengths[k % len(lengths)])) for k in range(14)] + [(None, text(11)), (3, text(13)), (50, None), (51, "-")]
    docs = [(k, text(rng.choice([0, 1, 5, 40, 300])) + rng.choice([" zz", "--", ""])) for k in range(50)]
    return docs + [(None, text(60)), (60, None), (1, docs[1][1])], items


@pytest.mark.parametrize("lengths", [[10, 12, 20], [2, 5, 9, 12, 20], [1, 4, 15]])
def test_documents_like_looking_up_every_window(spark, tmp_path, lengths):
    docs, items = made_up(len(lengths), lengths)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = jobs.contaminated_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    assert {tuple(r) for r in rows} == looked_up(docs, items)


def test_items_over_several_automata_give_the_same(spark):
    docs, items = made_up(9, [3, 10, 14])
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(map(str, contamination.find_items(rows, table, shard_words=n).collect())) for n in (10_000, 40))
    assert one == many


def test_removal_keeps_the_rest_of_the_text(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {item.title()}! After it come more words and then some more of them."), (2, f"So {item}."), (3, None)]
    frame = spark.createDataFrame(docs, "id int, text string").withColumn("found", F.lit("an older column"))
    found = contamination.find_items(frame, spark.createDataFrame([("q", item)], "item_id string, text string"))
    cut = {r[0]: r[1] for r in found.select("id", contamination.without_items(F.col("text"), F.col("found"))).collect()}
    assert cut == {1: "Before, ! After it come more words and then some more of them.", 2: None, 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "id int, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = contamination.find_items(docs, items).first()["found"]
    assert (row.n_words, row.starts, row["items"]) == (2, [], [])
    assert contamination.find_items(docs.limit(0), items).count() == 0

"""Stages of the corpus pipeline."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], SCHEMA)


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    rng = random.Random(5)
    a, b, c, d, e, f = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(6))
    near = a + " end"
    rows = [(None, b), (None, c), (1, a), (1, a), (2, near), (2, d), (None, d), (None, e), (None, e), (3, f), (3, "other " + b)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert kept.schema.simpleString() == documents(spark, rows).schema.simpleString()
    got = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    assert got == sorted([(0, c), (1, a), (2, d), (0, e), (3, f), (3, "other " + b)])
    assert corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows).where("false"), "").count() == 0


def test_last_stage_keeps_the_token_ids(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {1: "The river ran under the stone bridge.", 2: "", 3: "über  straße\n"}
    for r in corpus_pipeline.tokenize(spark, documents(spark, texts.items()), "").collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert [*struct.unpack(f"<{r.n_tokens}I", r.tokens)] == ids

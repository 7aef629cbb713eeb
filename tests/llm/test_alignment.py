"""Tokenizer alignment against walking both token lists side by side."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelval.llm import alignment, jobs

# Invented texts: several scripts, control strings of tokenizers, odd white space, and one that the second rewrites.
TEXTS = ["Plain words, and (some) punctuation!", "  Über  Größe\n\n\tçà et là ", "<|endoftext|> <s> is text </s>", "数学 и слова 🙂🙂",
         "x", " ", "", None, "a▁b", "don't can't 1234567 0x7f", "abc" * 400, "the same words again", "the same words again"]


def token_bytes(text: str, left: Tokenizer, right: SentencePieceProcessor) -> tuple[list, list]:
    """(id, bytes) of both sides. The byte-level side covers the text exactly, by its offsets in characters or bytes."""
    codec = alignment.ByteTokens(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    a = left.encode(" " + text, add_special_tokens=False).ids
    b = right.encode(text)
    spelled = lambda k: (bytes([int(right.id_to_piece(k)[3:5], 16)]) if right.is_byte(k)
                         else right.id_to_piece(k).replace("▁", " ").encode())
    return [(k, codec.encoding.decode_single_token_bytes(k)) for k in a], [(k, spelled(k)) for k in b]


def walked(docs: list[tuple]) -> set[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, jobs.TOKENIZER_FILE))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(folder, jobs.PIECE_FILE))
    found, counts = [], Counter()
    for doc_id, text in docs:
        a, b = token_bytes(text, left, right) if text else ([], [])
        if b"".join(x for _, x in a) != b"".join(x for _, x in b):
            a, b = [], []
        groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, len(a[0][1]) if a else 0, len(b[0][1]) if b else 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                groups[-1][0].append(str(a[i][0]))
                i += 1
                end_a += len(a[i][1]) if i < len(a) else 0
            if step_b:
                groups[-1][1].append(str(b[j][0]))
                j += 1
                end_b += len(b[j][1]) if j < len(b) else 0
            if step_a and step_b:
                groups.append(([], []))
        text = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups[:-1])
        found.append((doc_id, len(a), len(b), len(groups) - 1, links, hashlib.sha256(text.encode()).hexdigest() if a else ""))
        counts.update(links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {(d, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for d, a, b, g, links, digest in found}


def test_documents_like_walking_both_lists(spark, tmp_path):
    docs = list(enumerate(TEXTS)) + [(None, "No id here"), (0, "A repeated id")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.aligned_tokenizers(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    assert {tuple(r) for r in rows} == walked(docs)


def test_rare_links_meet_their_counts_in_a_shuffle(spark):
    rows = spark.createDataFrame([(1, [1 << 32 | 5, 2 << 32 | 5, 3 << 32 | 6], [4, 1, 1]), (2, [2 << 32 | 5], [4]), (3, [], [])],
                                 "id int, links array<long>, link_counts array<int>")
    expected = {(1, 6, 2, 22), (2, 4, 4, 20), (3, 0, 0, 0)}
    for frequent in (1, 100):
        scored = alignment.score_links(rows, frequent).select("id", "n_links", "n_best", "count_sum")
        assert {tuple(r) for r in scored.collect()} == expected


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_are_all_found(seed):
    rng = np.random.default_rng(seed)
    size, share = int(rng.integers(2, 400)), rng.choice([0.02, 0.3, 0.9])
    texts = np.unique(np.append([0, size], rng.integers(0, size, 3)))
    left, right = (np.union1d(texts, np.flatnonzero(rng.random(size) < share)) for _ in range(2))
    assert alignment.common_ends(left, right, texts).tolist() == np.intersect1d(left, right).tolist()


def test_an_empty_table(spark):
    rows = spark.createDataFrame([], "id int, text string").select("id", F.array().cast("array<long>").alias("links"),
                                                                   F.array().cast("array<int>").alias("link_counts"))
    assert alignment.score_links(rows).count() == 0

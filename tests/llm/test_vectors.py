"""Embedding links and exact search against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from panelval.llm import search, vectors
from test_deduplication import reachable

ODD = [None, [0.0] * 8, [1.0] * 7 + [None], [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    seeds = rng.normal(size=(12, 8))
    made = [(seeds[k % 12] + 0.09 * rng.normal(size=8)).astype("f4").tolist() for k in range(240)]
    made += made[:9] + [[x * 2 for x in made[0]]] + ODD + [[1.0, 2.0]] * 2
    rows = [(k, v, None if k % 23 == 0 else k % 3, "x") for k, v in enumerate(made)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component string")
    good = {k: np.array(v, "f4").astype(float) for k, v, label, _ in rows
            if label is not None and v is not None and v not in ODD}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a in good for b in good if a < b and label[a] == label[b] and len(good[a]) == len(good[b])
             and good[a] @ good[b] / math.sqrt((good[a] @ good[a]) * (good[b] @ good[b])) >= 0.98]
    count = {k: sum(k in p for p in links) for k in label}
    assert len(links) > 300 and max(count.values()) > 3
    want = {k: (count[k], c) for k, c in reachable(label, links).items()}
    for bits in (11, 3):
        monkeypatch.setattr(vectors, "TILE_BITS", bits)
        assert {r.id: (r.n_links, r.component) for r in vectors.near_vectors(frame).collect()} == want
    assert vectors.near_vectors(frame.where("false")).count() == 0


def test_search_matches_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(4)
    made = rng.integers(-40, 40, (300, 6)).tolist()
    made += made[:20] + [None, [0] * 6, [1, 2], [3 * 10 ** 8] * 6]
    frame = spark.createDataFrame(list(enumerate(made)), "id long, vector array<bigint>")
    want = set()
    for q, v in enumerate(made):
        if q % 20 or v is None:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in enumerate(made)
                        if w is not None and len(w) == len(v) and k != q)
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(scored[:10])}
    for rows, asked, first in ((16384, 1024, 256), (40, 4, 3)):
        monkeypatch.setattr(search, "ROW_BLOCK", rows)
        monkeypatch.setattr(search, "QUERY_BLOCK", asked)
        monkeypatch.setattr(search, "FIRST_SLICE", first)
        got = search.top_products(frame, F.col("id") % 20 == 0, 10).collect()
        assert {(r.query_id, r.rank, r.id, r.score) for r in got} == want and len(got) == len(want)
    assert search.top_products(frame.where("false"), F.col("id") == 0).count() == 0

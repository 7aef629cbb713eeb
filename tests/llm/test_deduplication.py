"""Near-duplicate and repeated-passage operators against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from panelval.llm import simhash
from panelval.llm.components import connected_components
from panelval.llm.passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reachable(nodes, links):
    """Smallest node reachable from each node."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        found[start], todo = start, [start]
        while todo:
            for x in near[todo.pop()]:
                if x not in found:
                    found[x] = start
                    todo.append(x)
    return found


def test_components_of_chain_star_and_pairs(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 40)] + [(3, 2), (2, 3), (5, 5), (None, 4)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == reachable({x for p in real for x in p}, real)
    assert connected_components(frame.where("false")).count() == 0


def expected_fingerprint(text):
    """Bit by bit, from the definition."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)] + ["É", "ſ", "x y"]
    base = [" ".join(rng.choices(words, k=220)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One", "a b c", "a\x0bb\x0cc d"] + base
    for t in base:
        for _ in range(6):
            changed = t.split(" ")
            changed[rng.randrange(len(changed))] = "new"
            texts.append(" ".join(changed).upper() if rng.random() < 0.2 else "\t".join(changed))
    rows = [(k * 3 % 1000, t, "extra") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    prints = {k: expected_fingerprint(t) for k, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = reachable(prints, links)
    got = simhash.near_duplicates(docs).collect()
    assert {r.id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.id: r.component for r in got} == want
    assert len(set(want.values())) < len(want) - 10
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_bit_planes_find_every_pair_within_groups():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 9, dtype=np.uint64)
    values = seeds[rng.integers(0, 9, 400)]
    for _ in range(5):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) * (rng.random(400) < 0.5)
    group = np.sort(rng.integers(0, 5, 400))
    for radius in (0, 3, 4, 7):
        got = {(int(i), int(j)) for a, b in simhash.near_pairs(values, group, radius) for i, j in zip(a, b)}
        want = {(i, j) for i in range(400) for j in range(i + 1, 400)
                if group[i] == group[j] and int(values[i] ^ values[j]).bit_count() <= radius}
        assert got == want


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)
    prints = [1 << k for k in range(40)] + [(1 << 50) - 1]
    frame = spark.createDataFrame(list(enumerate(prints)), "rep long, fingerprint long")
    links = simhash.link_fingerprints(frame, 4)
    assert {r.node: r.component for r in connected_components(links).collect()} == {k: 0 for k in range(40)}


def without_repeats(texts, size):
    """Kept words per text, from the definition."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    kept = []
    for w in words:
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        kept.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    return kept, [len(w) for w in words]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "x.", "Long" * 9] + [f"v{k}" for k in range(400)]
    shared = [rng.choices(vocabulary, k=n) for n in (34, 35, 36, 60, 90)]
    texts = [None, "", "  ", "a " * 80, "a b " * 40, "a b c " * 12, "same " * 34]
    for k in range(60):
        parts = [rng.choices(vocabulary, k=rng.randrange(60))]
        for passage in rng.sample(shared, rng.randrange(3)):
            parts += [passage, rng.choices(vocabulary, k=rng.randrange(20))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += texts[-3:]
    docs = spark.createDataFrame([(None if k == 9 else k // 2, t, "z") for k, t in enumerate(texts)],
                                 "doc_id long, text string, key string")
    for size in (35, 5):
        kept, counts = without_repeats(texts, size)
        got = remove_repeats(docs, window_words=size).collect()
        want = Counter((None if k == 9 else k // 2, t, n, n - len(t.split(" ") if t else []))
                       for k, (t, n) in enumerate(zip(kept, counts)))
        assert Counter((r.id, r.kept_text, r.n_words, r.n_removed) for r in got) == want
    assert remove_repeats(docs.where("false")).count() == 0

"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Every word covered by a window
that also occurs elsewhere is removed. The corpus is its own reference: no text
is compared with all others. Instead, equal windows meet by their hashes:

1. In each window the word group with the smallest hash is its anchor. Windows
   that share one anchor occurrence form a segment. Equal windows have equal
   anchors, so a window can only repeat if its anchor does. This leaves about
   one row for every fourteen words.
2. Where an anchor always stands in the same segment, the whole segment repeats.
   Where its segments differ (at the edges of shared passages) the single
   windows are counted.
3. Each text gets the hashes of its repeated segments and windows, and drops the
   words they cover.

All counts are grouped sums with partial aggregation, so a passage that a third
of all texts share costs one row per task and key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.joins import join_grouped

ANCHOR_WORDS = 8
CHUNK_BYTES = 1 << 19

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2^64, extended when longer ones are asked for."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 2 * len(self.table)), self.base)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_IN_WORD = _Powers(_BASE)
_FORWARD, _BACKWARD = _Powers(_WORD_BASE), _Powers(pow(_WORD_BASE, -1, 1 << 64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and hashes of the words in UTF-8 data."""
    raw = np.frombuffer(data, np.uint8)
    solid = ~_SPACE[raw]
    step = np.diff(solid.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    terms = _BYTE[raw[solid]] * _IN_WORD.upto(int(sizes.max()))[inside]
    return starts, _mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


class Windows:
    """Hashes of all windows in a few texts, with the anchor segment that each belongs to."""

    def __init__(self, texts: list[str | None], size: int):
        data = [(t or "").encode() for t in texts]
        offsets = np.cumsum([0, *(len(d) + 1 for d in data)])
        starts, words = word_hashes(b" ".join(data))
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        self.first_word = np.searchsorted(text_of, np.arange(len(texts) + 1))
        self.size, n = size, len(words)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _FORWARD.upto(n), dtype=np.uint64)])
        start = np.arange(max(0, n - size + 1))
        self.start = start[text_of[start] == text_of[start + size - 1]] if len(start) else start
        self.text = text_of[self.start]
        self._segments(n)

    def hashes(self, start: np.ndarray, size) -> np.ndarray:
        """Hash of ``size`` words from each start."""
        back = _BACKWARD.upto(len(self._sums))[start]
        return _mix((self._sums[start + size] - self._sums[start]) * back + np.asarray(size, np.uint64))

    def _segments(self, n: int) -> None:
        anchor = min(ANCHOR_WORDS, self.size)
        if not len(self.start):
            self.segment = self.anchor_hash = self.segment_hash = np.zeros(0, np.uint64)
            self.segment_text = self.of_segment = np.zeros(0, np.int64)
            return
        value = self.hashes(np.arange(n - anchor + 1), anchor)
        where, width, wanted = np.arange(len(value)), 1, self.size - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            later = value[step:] < value[:-step]
            value = np.where(later, value[step:], value[:-step])
            where = np.where(later, where[step:], where[:-step])
            width += step
        value, where = value[self.start], where[self.start]
        new = np.ones(len(where), bool)
        new[1:] = (where[1:] != where[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(where)) - 1
        self.of_segment = np.cumsum(new) - 1
        self.anchor_hash = value[first]
        self.segment_text = self.text[first]
        self.segment_hash = self.hashes(self.start[first], self.start[last] - self.start[first] + self.size)


def text_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches so that one chunk holds about CHUNK_BYTES of text, or one longer text."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // CHUNK_BYTES
        for _, chunk in batch.groupby(part.to_numpy(), sort=False):
            yield chunk


def _long(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _joined(lists: pd.Series) -> np.ndarray:
    found = [x for x in lists if x is not None and len(x)]
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window_words: int = 35) -> DataFrame:
    """Drop every word that lies in a window occurring more than once in the corpus.

    Returns ``id, kept_text`` (the remaining words joined by one space),
    ``n_words`` and ``n_removed`` for every row. A window may repeat in another
    text, in a copy of the text, or in the same text, overlapping or not. All
    copies are removed, and windows are judged on the input. Null and empty
    texts have no words; texts shorter than a window stay as they are. Null or
    repeated ids are allowed.
    """
    work_root(docs.sparkSession)
    # The key only brings a row's findings back to it. Findings are hashes of content, so shared keys do no harm.
    texts = docs.select(F.xxhash64(id_col).alias("key"), F.col(id_col).cast("string").alias("id"),
                        F.col(text_col).alias("text"))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in text_chunks(batches):
            w = Windows(chunk["text"].tolist(), window_words)
            yield pd.DataFrame({"key": chunk["key"].to_numpy()[w.segment_text],
                                "anchor": _long(w.anchor_hash), "segment": _long(w.segment_hash)})

    found = texts.select("key", "text").mapInPandas(segments, "key long, anchor long, segment long")
    repeated = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("segment").alias("low"),
                                            F.max("segment").alias("high"))
                .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("whole")))
    by_text = (join_grouped(found, repeated, ["anchor"]).groupBy("key")
               .agg(F.collect_set(F.when(F.col("whole"), F.col("segment"))).alias("whole"),
                    F.collect_set(F.when(~F.col("whole"), F.col("segment"))).alias("mixed")).checkpoint())

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in text_chunks(batches):
            w = Windows(chunk["text"].tolist(), window_words)
            mixed = np.isin(_long(w.segment_hash), _joined(chunk["mixed"]))[w.of_segment]
            yield pd.DataFrame({"key": chunk["key"].to_numpy()[w.text[mixed]],
                                "window": _long(w.hashes(w.start[mixed], window_words))})

    # All columns of the texts go along, so that this join and the last one share one shuffle of the texts.
    edges = (texts.join(by_text.where(F.size("mixed") > 0).select("key", "mixed"), "key")
             .mapInPandas(windows, "key long, window long"))
    twice = edges.groupBy("window").count().where("count > 1").select("window")
    singles = join_grouped(edges, twice, ["window"]).groupBy("key").agg(F.collect_set("window").alias("single"))

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in text_chunks(batches):
            values = chunk["text"].tolist()
            words = [(t or "").encode().split() for t in values]
            removed = [0] * len(values)
            whole, single = _joined(chunk["whole"]), _joined(chunk["single"])
            if len(whole) or len(single):
                w = Windows(values, window_words)
                hit = np.isin(_long(w.segment_hash), whole)[w.of_segment]
                if len(single):
                    hit |= np.isin(_long(w.hashes(w.start, window_words)), single)
                cover = np.zeros(w.first_word[-1] + 1, np.int64)
                np.add.at(cover, w.start[hit], 1)
                np.add.at(cover, w.start[hit] + window_words, -1)
                covered = np.cumsum(cover)[:-1] > 0
                for k, (a, b) in enumerate(zip(w.first_word, w.first_word[1:])):
                    removed[k] = int(covered[a:b].sum())
                    if removed[k]:
                        words[k] = [x for x, gone in zip(words[k], covered[a:b].tolist()) if not gone]
            yield pd.DataFrame({"id": chunk["id"], "kept_text": [b" ".join(x).decode() for x in words],
                                "n_words": [len(x) + r for x, r in zip(words, removed)], "n_removed": removed})

    return (texts.join(by_text.select("key", "whole"), "key", "left").join(singles, "key", "left")
            .mapInPandas(kept, "id string, kept_text string, n_words long, n_removed long")
            .withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)))

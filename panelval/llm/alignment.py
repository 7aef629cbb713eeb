"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes. Where tokens of both end, the text can be
divided: from the middle of an interval the next common end is found by bisecting
both lists of token ends in turn, and the two halves are treated likewise. An
interval without a common end inside is a group: the tokens of one side that
stand for the tokens of the other. All intervals of one depth are divided at once.

Tokens of the two sides that share bytes are linked. How often two ids are linked
in the whole corpus shows which ids stand for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import run_folder
from panelval.llm.bpe import PART_BYTES, Codec, ship_tokenizer
from panelval.llm.joins import join_grouped
from panelval.llm.passages import text_chunks

ID_BITS = 32
FREQUENT_LINKS = 1 << 18


class ByteTokens(Codec):
    """A byte-level BPE file whose special tokens' strings are ordinary text; one space is put before each text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.count = max(self.sizes) + 1
        self.width = np.zeros(self.count, np.int64)
        self.width[list(self.sizes)] = list(self.sizes.values())

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) if len(t) < PART_BYTES // 4 else self._long((" " + t).encode(), PART_BYTES)
                for t in texts]


class PieceTokens:
    """A SentencePiece model, which puts one space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.count = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(k) for k in range(self.count)]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode()
                      for k, p in enumerate(pieces)]
        self.width = np.array([len(b) for b in self.bytes])

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


def _next(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ends[np.searchsorted(ends, at)]


def _previous(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ends[np.searchsorted(ends, at, "right") - 1]


def _common(left: np.ndarray, right: np.ndarray, at: np.ndarray, step) -> np.ndarray:
    """The first common end from each position on, in the direction of ``step``."""
    at = at.copy()
    open_ = np.arange(len(at))
    while len(open_):
        a = step(left, at[open_])
        b = step(right, a)
        at[open_] = b
        open_ = open_[a != b]
    return at


def common_ends(left: np.ndarray, right: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All positions in both sorted lists. ``texts`` holds some of them, first and last included, to start from."""
    low, high, found = texts[:-1], texts[1:], [texts]
    while len(low):
        middle = (low + high) // 2
        cut = _common(left, right, middle + 1, _next)
        # Nothing common lies right of the middle: the nearest cut on its left ends a group at the border.
        last = cut >= high
        cut[last] = _common(left, right, middle[last], _previous)
        found.append(cut[cut > low])
        # Both halves, side by side, so that positions stay sorted and bisecting them stays fast.
        low, high = np.stack([low, cut], axis=1), np.stack([cut, high], axis=1)
        wide = high - low > 1
        wide[last, 1] = False
        low, high = low[wide], high[wide]
    return np.sort(np.concatenate(found))


class Alignment:
    """Groups and links of a few texts, each given by its token ids on both sides."""

    def __init__(self, left: list[list[int]], right: list[list[int]], left_width: np.ndarray, right_width: np.ndarray):
        self.count_left, self.count_right = np.array([*map(len, left)]), np.array([*map(len, right)])
        self.left, self.right = (np.fromiter((i for ids in side for i in ids), np.int64) for side in (left, right))
        self.left_ends, self.right_ends = np.cumsum(left_width[self.left]), np.cumsum(right_width[self.right])
        self.texts = np.append(0, self.left_ends[np.cumsum(self.count_left) - 1])
        with_start = [np.append(0, ends) for ends in (self.left_ends, self.right_ends)]
        self.cuts = common_ends(*with_start, self.texts)

    def group_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.cuts, self.texts))

    def written(self, names: np.ndarray) -> list[str]:
        """``a,a|b;a|b,b`` for each text. ``names`` holds every id followed by each of the marks ``,`` ``|`` ``;`` and none."""
        groups, size = len(self.cuts) - 1, len(names) // 4
        of_left, of_right = (np.searchsorted(self.cuts, ends) - 1 for ends in (self.left_ends, self.right_ends))
        before_left = np.append(0, np.cumsum(np.bincount(of_left, minlength=groups)))
        before_right = np.append(0, np.cumsum(np.bincount(of_right, minlength=groups)))
        place = np.empty(len(self.left) + len(self.right), np.int64)
        place[np.arange(len(self.left)) + before_right[of_left]] = self.left
        place[np.arange(len(self.right)) + before_left[of_right + 1]] = self.right
        place[before_left[1:] + before_right[:-1] - 1] += size
        place[before_left[1:] + before_right[1:] - 1] += 2 * size
        ends = np.cumsum(self.count_left + self.count_right)
        place[ends - 1] += size
        parts, starts = names[place].tolist(), [0, *ends.tolist()]
        return ["".join(parts[a:b]) for a, b in zip(starts, starts[1:])]

    def links(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The different pairs of linked ids of each text, packed into one integer, and how often each occurs."""
        marks = np.zeros(self.texts[-1] + 1, bool)
        marks[self.left_ends] = marks[self.right_ends] = True
        ends = np.flatnonzero(marks)
        pairs = ((self.left[np.searchsorted(self.left_ends, ends)] << ID_BITS)
                 | self.right[np.searchsorted(self.right_ends, ends)])
        known, pair = np.unique(pairs, return_inverse=True)
        text = np.searchsorted(self.texts, ends) - 1
        both, times = np.unique(text * len(known) + pair, return_counts=True)
        borders = np.searchsorted(both, np.arange(1, len(self.texts) - 1) * len(known))
        return np.split(known[both % len(known)], borders), np.split(times, borders)


@lru_cache(maxsize=2)
def _tokenizers(left: str, right: str) -> tuple[ByteTokens, PieceTokens, np.ndarray]:
    a, b = ByteTokens(left), PieceTokens(right)
    ids = range(max(a.count, b.count))
    return a, b, np.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in ids], object)


_ALIGNED = ("n_left long, n_right long, n_groups long, groups string, links array<long>, link_counts array<long>")


def align(text: Column, left: str, right: str) -> Column:
    """Groups and links of a whole text under two tokenizer files shipped with ``ship_tokenizer``.

    ``groups`` reads ``a,a|b;a|b,b``: the ids of both sides, group by group.
    ``links`` packs the two ids of each different link as ``left << 32 | right``.
    Null and empty texts, and texts that the right tokenizer does not spell
    exactly (it may rewrite characters), have no tokens: zeros and empty values.
    """

    @F.pandas_udf(_ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        a, b, names = _tokenizers(SparkFiles.get(left), SparkFiles.get(right))
        # Results are several times as large as the texts, so each chunk's are handed over at once.
        for chunk in text_chunks(pd.DataFrame({"text": texts}) for texts in batches):
            values = [t or "" for t in chunk["text"]]
            right_ids = b.tokens(values)
            exact = [k for k, (t, ids) in enumerate(zip(values, right_ids)) if t and b.spell(ids) == (" " + t).encode()]
            rows = [(0, 0, 0, "", [], [])] * len(values)
            if exact:
                found = Alignment(a.tokens([values[k] for k in exact]), [right_ids[k] for k in exact], a.width, b.width)
                columns = (found.count_left.tolist(), found.count_right.tolist(), found.group_counts().tolist(),
                           found.written(names), *found.links())
                for k, row in zip(exact, zip(*columns)):
                    rows[k] = row
            yield pd.DataFrame(rows, columns=["n_left", "n_right", "n_groups", "groups", "links", "link_counts"])

    return aligned(text)


def link_counts(links: DataFrame) -> DataFrame:
    """``link, count, best``: how often each pair of ids is linked, and whether its right id has no stronger partner."""
    counts = links.groupBy("link").agg(F.sum("times").alias("count"))
    counts = counts.withColumn("right", F.col("link").bitwiseAND((1 << ID_BITS) - 1)).checkpoint()
    highest = counts.groupBy("right").agg(F.max("count").alias("highest"))
    return counts.join(highest, "right").select("link", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()


def score_links(aligned: DataFrame, frequent_links: int = FREQUENT_LINKS) -> DataFrame:
    """Add ``n_links, n_best, count_sum`` to rows that hold ``links`` and ``link_counts``.

    ``n_best`` counts the links that are the most frequent of their right id in
    all rows, ties included, and ``count_sum`` adds up the corpus-wide counts of
    all links. Rows without links get zeros. Repeated rows count as often as
    they occur, and an empty table gives an empty result.

    The rows are written first, so that no text is tokenized twice. The counts of
    the ``frequent_links`` most frequent links are broadcast, which covers nearly all
    occurrences and every hot pair; the rest, if any, meet their counts in a shuffle.
    """
    spark = aligned.sparkSession
    path = f"{run_folder(spark, 'aligned_texts')}/rows"
    (aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    links = (rows.select("_row", F.explode(F.arrays_zip("links", "link_counts")).alias("l"))
             .select("_row", F.col("l.links").alias("link"), F.col("l.link_counts").alias("times")))
    counts = link_counts(links)
    frequent = counts.orderBy(F.desc("count"), "link").limit(frequent_links)
    scored = links.join(F.broadcast(frequent), "link")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    found = scored.groupBy("_row").agg(*sums)
    if counts.count() > frequent_links:
        rare = counts.join(F.broadcast(frequent.select("link")), "link", "left_anti")
        others = join_grouped(links.join(F.broadcast(frequent.select("link")), "link", "left_anti"), rare, ["link"])
        totals = ["n_links", "n_best", "count_sum"]
        found = found.unionByName(others.groupBy("_row").agg(*sums)).groupBy("_row").agg(*[F.sum(c).alias(c) for c in totals])
    return rows.join(found, "_row", "left").drop("_row", "links", "link_counts").fillna(0, ["n_links", "n_best", "count_sum"])

"""Near-duplicate texts by SimHash, compared with bit-sliced counters.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles. Two texts link when their fingerprints differ in few bits.

Candidates: with a radius of r bits the fingerprint is cut into r + 2 blocks.
Two linked fingerprints agree in at least two whole blocks, so grouping by every
pair of blocks finds all links. Equal fingerprints are collapsed first, and a
large bucket is cut into tiles that are compared pair by pair, so no task holds
more than two tiles of one bucket.

Comparison: the fingerprints of a group are stored as 64 vertical bit planes.
Every fingerprint is compared with its d-th successor at once by XOR of a plane
with itself shifted by d. Carry-save counters add the differing bits of 64
pairs per machine word, and a word is given up when all its pairs exceed the
radius.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.components import connected_components
from panelval.llm.joins import join_grouped

HASH_SEED = 42
TILE_ROWS = 2048
GROUP_ROWS = 65536
PLANES_PER_CHECK = 8


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text, as an unsigned 64-bit integer.

    A-Z is lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e - 1], HASH_SEED) for s, e in zip([0, *ends], ends[size - 1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id, fingerprint`` (long, the unsigned value's bits) of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


def _planes(values: np.ndarray) -> np.ndarray:
    """64 bit planes over the values, each packed into 64-bit words with one spare word."""
    words = len(values) // 64 + 2
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:len(values)] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _above(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Where a vertical counter (lowest bit first) holds more than ``limit``."""
    more, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal = equal & counter[k]
        else:
            more, equal = more | (equal & counter[k]), equal & ~counter[k]
    return more


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int):
    """Yield index arrays (i, j) of pairs in one group that differ in at most ``radius`` bits.

    ``group`` is sorted, so that the members of a group are neighbours. Pairs
    come one distance d = j - i at a time.
    """
    n, planes = len(values), _planes(values)
    width = max(1, radius.bit_length())
    for d in range(1, n):
        same = group[:-d] == group[d:]
        if not same.any():
            return
        packed = np.zeros(planes.shape[1] * 8, np.uint8)
        packed[:(len(same) + 7) // 8] = np.packbits(same, bitorder="little")
        alive = packed.view("<u8")
        at = np.flatnonzero(alive)
        alive = alive[at]
        skip, bit = divmod(d, 64)
        counter = [np.zeros_like(alive) for _ in range(width)]
        over = np.zeros_like(alive)
        last = planes.shape[1] - 1
        for b in range(64):
            plane = planes[b]
            shifted = plane[np.minimum(at + skip, last)] >> np.uint64(bit)
            if bit:
                shifted = shifted | (plane[np.minimum(at + skip + 1, last)] << np.uint64(64 - bit))
            carry = plane[at] ^ shifted
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
            if (b + 1) % PLANES_PER_CHECK == 0:
                alive = alive & ~over & ~_above(counter, radius)
                keep = np.flatnonzero(alive)
                if len(keep) < len(at):
                    at, alive, over = at[keep], alive[keep], over[keep]
                    counter = [c[keep] for c in counter]
                if not len(at):
                    break
        if len(at):
            word, offset = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = at[word] * 64 + offset
            yield i, i + d


def spanning_links(n: int, pairs) -> np.ndarray:
    """Root of each of n nodes after joining the pairs; a root is the first node of its component."""
    root = np.arange(n)
    for i, j in pairs:
        open_ = root[i] != root[j]
        for a, b in zip(root[i[open_]].tolist(), root[j[open_]].tolist()):
            while root[a] != a:
                a = int(root[a])
            while root[b] != b:
                b = int(root[b])
            root[max(a, b)] = min(a, b)
        while (flat := root[root]).tobytes() != root.tobytes():
            root = flat
    return root


def _links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    rows = rows.sort_values(["pick", "value", "low", "high", "rep"], ignore_index=True)
    group = rows.groupby(["pick", "value", "low", "high"], sort=False).ngroup().to_numpy()
    root = spanning_links(len(rows), near_pairs(rows["fingerprint"].to_numpy().view(np.uint64), group, radius))
    rep = rows["rep"].to_numpy()
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": rep[linked], "b": rep[root[linked]]})


def _block_masks(radius: int) -> list[int]:
    """Masks over each pair of the radius + 2 blocks of a fingerprint, as signed longs."""
    cuts = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if (m := x | y) >> 63 else m for x, y in combinations(blocks, 2)]


def link_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links that connect fingerprints within ``radius`` bits: pairs (a, b) of ``rep`` values.

    ``prints`` holds distinct ``fingerprint`` values with a ``rep`` each. Within
    a compared group only a spanning set of links is returned: enough for exact
    components, and never all pairs.
    """
    picks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(radius)])
    keyed = prints.select("rep", "fingerprint", F.posexplode(picks).alias("pick", "value"))
    shared = (keyed.groupBy("pick", "value").count().where("count > 1")
              .withColumn("tiles", F.ceil(F.col("count") / TILE_ROWS).cast("int")).checkpoint())
    rows = shared.agg(F.sum(F.col("count") * F.col("tiles"))).first()[0] or 0
    groups = rows // GROUP_ROWS + 1
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    paired = (join_grouped(keyed, shared, ["pick", "value"])
              .select("rep", "fingerprint", "pick", "value", tile.alias("tile"),
                      F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
              .select("rep", "fingerprint", "pick", "value",
                      F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    part = F.pmod(F.xxhash64("pick", "value", "low", "high"), F.lit(groups))
    return (paired.withColumn("part", part).groupBy("part")
            .applyInPandas(lambda g: _links(g, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``id, fingerprint, component``: the smallest id reachable over links of at most ``radius`` bits.

    Every row is returned once. Texts without words share fingerprint 0 and link
    like others. Repeated ids are judged row by row; rows with a null id get the
    component of their fingerprint, which is null when no row with an id has it. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    marks = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    prints = marks.groupBy("fingerprint").agg(F.min("id").alias("rep")).checkpoint()
    linked = connected_components(link_fingerprints(prints.where("rep is not null"), radius))
    named = (prints.join(linked, prints["rep"] == linked["node"], "left")
             .select("fingerprint", F.coalesce("component", "rep").alias("component")))
    return join_grouped(marks, named, ["fingerprint"]).select("id", "fingerprint", "component")

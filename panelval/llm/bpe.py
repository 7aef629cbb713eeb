"""Byte-pair encoding of whole texts, long ones in parallel parts, and decoding.

A long text is cut into halves until the parts are short. The parts are encoded
on several threads and joined pairwise up the tree. A cut may have split a token,
so a window around each join is encoded anew and grows until its first and last
tokens equal those of the two sides. From there on every neighbouring pair of
tokens is one that the encoder itself produced, so the joined sequence is exactly
what encoding the text in one piece gives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PART_BYTES = 1 << 16
FIRST_WINDOW = 16
THREADS = 2

# How byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        vocabulary = {t: k for t, k in model["vocab"].items() if t not in special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or spec.get("normalizer") or merged != sorted(merged)):
            raise ValueError(f"{path}: not a plain byte-level BPE file with merges in id order")
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): k for token, k in vocabulary.items()}
        self.sizes = {k: len(token) for token, k in ranks.items()}
        self.special = special
        self.special_pattern = regex.compile("|".join(f"({regex.escape(s)})" for s in special) or "(?!)")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None, part_bytes: int = PART_BYTES) -> list[int]:
        """Token ids of a whole text; a special token's string becomes its id. Null is like an empty text."""
        if not text:
            return []
        if len(text) <= part_bytes // 4:
            return self.encoding.encode(text, allowed_special="all")
        ids, at = [], 0
        for m in self.special_pattern.finditer(text):
            ids += [*self._long(text[at:m.start()].encode(), part_bytes), self.special[m[0]]]
            at = m.end()
        return ids + self._long(text[at:].encode(), part_bytes)

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)

    def _long(self, data: bytes, part_bytes: int) -> list[int]:
        """Encode the parts, then join neighbours until one sequence is left."""
        cuts = [0, len(data)]
        while max(np.diff(cuts)) > max(part_bytes, 8):
            cuts = sorted({*cuts, *(_character(data, (a + b) // 2) for a, b in zip(cuts, cuts[1:]))})
        texts = [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        parts = self.encoding.encode_ordinary_batch(texts, num_threads=THREADS)
        while len(parts) > 1:
            joined = [self._join(data, cuts[k:k + 3], parts[k], parts[k + 1]) for k in range(0, len(parts) - 1, 2)]
            parts, cuts = joined + parts[len(joined) * 2:], [*cuts[:-1:2], cuts[-1]]
        return parts[0]

    def _join(self, data: bytes, cuts: list[int], left: list[int], right: list[int]) -> list[int]:
        start, middle, end = cuts
        i, a, j, b, reach = len(left), middle, 0, middle, FIRST_WINDOW
        while True:
            while i and (middle - a < reach or not _clean_cut(data, a)):
                i -= 1
                a -= self.sizes[left[i]]
            while j < len(right) and (b - middle < reach or not _clean_cut(data, b)):
                b += self.sizes[right[j]]
                j += 1
            window = self.encoding.encode_ordinary(data[a:b].decode())
            if (a == start or window[0] == left[i]) and (b == end or window[-1] == right[j - 1]):
                return left[:i] + window + right[j:]
            reach *= 2


def _character(data: bytes, at: int) -> int:
    """The next position that does not lie inside a UTF-8 character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def _blank(char: str) -> bool:
    return char.isspace() and not "\x1c" <= char <= "\x1f"


def _clean_cut(data: bytes, at: int) -> bool:
    """Whether a window may begin or end here: between characters, and where splitting does not depend
    on the other side. An apostrophe may start a contraction, and the last blank before a word stands apart."""
    if not 0 < at < len(data) or data[at] & 0xC0 == 0x80 or 39 in data[at - 1:at + 1]:
        return False
    before, after = data[max(0, at - 4):at].decode(errors="ignore")[-1:], data[at:at + 4].decode(errors="ignore")[:1]
    return _blank(after) or not _blank(before)


@lru_cache(maxsize=4)
def _codec(path: str) -> Codec:
    return Codec(path)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name that the functions below take."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of whole texts as packed little-endian unsigned 32-bit integers (binary).

    Null and empty texts give an empty value.
    """

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(SparkFiles.get(tokenizer))
        for texts in batches:
            yield pd.Series([np.array(codec.encode(t), "<u4").tobytes() for t in texts], dtype=object)

    return pack(text)


def decode(tokens: Column, tokenizer: str) -> Column:
    """Texts from packed token ids; null gives null."""

    @F.pandas_udf("string")
    def unpack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(SparkFiles.get(tokenizer))
        for packed in batches:
            yield pd.Series([None if p is None else codec.decode(np.frombuffer(p, "<u4").tolist()) for p in packed],
                            dtype=object)

    return unpack(tokens)


def round_trip(text: Column, tokenizer: str) -> Column:
    """``struct<tokens, decoded>``: packed token ids of whole texts, and the texts that they decode to.

    One function does both, so a task needs one Python process and each text crosses over once.
    Null and empty texts give empty values.
    """

    @F.pandas_udf("tokens binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(SparkFiles.get(tokenizer))
        for texts in batches:
            coded = ((np.array(ids, "<u4").tobytes(), codec.decode(ids)) for ids in map(codec.encode, texts))
            yield pd.DataFrame(coded, columns=["tokens", "decoded"], dtype=object)

    return both(text)

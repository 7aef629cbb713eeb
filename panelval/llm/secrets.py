"""Secrets in texts: known shapes, and strings that do not compress in a sensitive context.

Known shapes are assignments to a secret's name, access keys and long hex
strings. Further candidates are long strings of letters and digits close behind
a sensitive word or behind another secret, so the lines of a key block and the
parts of a dotted token are followed to their end. Each is compressed together
with its surroundings, with a zstandard dictionary of ordinary identifiers. An
identifier or a repeated string adds few bytes; a random key adds nearly its own
length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.llm.samples import sample_texts

BASE_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"
REDACTED = "[SECRET]"
MIN_NOVELTY = 0.7
CONTEXT_CHARS = 40
SURROUNDING_CHARS = 400
DICTIONARY_BYTES = 1 << 16

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT_WORDS = ("passw", "secret", "token", "key", "auth", "bearer", "credential", "signature")
_CONTEXT = re.compile("|".join(_CONTEXT_WORDS), re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\s\\]+([A-Za-z0-9+/_-]+={0,2})")
_BLOCK_CLOSES = re.compile(r"[\s\\]+n?-----END")
_IDENTIFIER = re.compile(r"[A-Za-z_]{3,}")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """``start, end, kind`` of all known shapes: leftmost, non-overlapping within a kind."""
    lowered, spans = text.lower(), []
    if any(w in lowered for w in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def novelty(candidate: str, surrounding: str, compressor: zstd.ZstdCompressor) -> float:
    """Bytes that the candidate adds to its compressed surroundings, per character."""
    around = surrounding.encode()
    return (len(compressor.compress(around + candidate.encode())) - len(compressor.compress(around))) / len(candidate)


def _block_end(text: str, start: int, end: int) -> int:
    """Where a block of lines as long as ``text[start:end]`` ends; only the one before a closing mark may be shorter."""
    length = end - start
    while (m := _NEXT_LINE.match(text, end)) and (len(m[1]) == length or _BLOCK_CLOSES.match(text, m.end())):
        end = m.end()
    return end


def _novel_spans(text: str, known: list[Span], compressor: zstd.ZstdCompressor, min_novelty: float) -> Iterator[Span]:
    """Candidates that do not compress, in reach of a sensitive word, a secret or an earlier part of a dotted token."""
    words, known = [m.end() for m in _CONTEXT.finditer(text)], sorted(known)
    near, done, w, k = -CONTEXT_CHARS - 1, 0, 0, 0
    for m in _CANDIDATE.finditer(text, words[0]) if words else ():
        a, b = m.span()
        while w < len(words) and words[w] <= a:
            near, w = max(near, words[w]), w + 1
        while k < len(known) and known[k][0] < b:
            done, k = max(done, known[k][1]), k + 1
        if a > near + CONTEXT_CHARS:
            continue
        if a < done:
            near = max(near, done)
            continue
        end = _block_end(text, a, b)
        if k < len(known) and known[k][0] < end:
            end = b
        around = text[max(0, a - SURROUNDING_CHARS):a] + text[end:end + SURROUNDING_CHARS]
        if novelty(text[a:end], around, compressor) >= min_novelty:
            yield a, end, NOVEL_KIND
            near = done = end
        elif text.startswith(".", b):
            near = b


def find_spans(text: str | None, compressor: zstd.ZstdCompressor, min_novelty: float = MIN_NOVELTY) -> list[Span]:
    """All spans of one text, ordered by start and then by kind."""
    if not text:
        return []
    spans, lowered = base_spans(text), text.lower()
    if any(w in lowered for w in _CONTEXT_WORDS):
        spans += [*_novel_spans(text, spans, compressor, min_novelty)]
    order = (*BASE_KINDS, NOVEL_KIND)
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def learn_identifiers(docs: DataFrame, text_col: str = "text", texts: int = 256) -> bytes:
    """A dictionary of the words and names in a bounded sample of texts; long strings with digits stay out."""
    sample = sample_texts(docs, text_col, per_class=texts)
    words = (w for t in sample.get("", []) for w in _IDENTIFIER.findall(_CANDIDATE.sub(" ", t)))
    return " ".join(dict.fromkeys(words)).encode()[-DICTIONARY_BYTES:]


def _compressor(identifiers: bytes) -> zstd.ZstdCompressor:
    if len(identifiers) < 8:
        return zstd.ZstdCompressor(level=3)
    data = zstd.ZstdCompressionDict(identifiers, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstd.ZstdCompressor(level=3, dict_data=data)


def secret_spans(text: Column, identifiers: bytes, min_novelty: float = MIN_NOVELTY) -> Column:
    """``array<struct<start, end, kind>>`` of the secrets in a whole text, in code points, end exclusive.

    Null and empty texts have none. Spans of different kinds may overlap; a
    ``novel`` span overlaps no other.
    """

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = _compressor(identifiers)
        for texts in batches:
            yield pd.Series([[dict(start=s, end=e, kind=k) for s, e, k in find_spans(t, compressor, min_novelty)]
                             for t in texts], dtype=object)

    return scan(text)


def _without(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text", min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """The same rows with every secret in ``text_col`` replaced by ``[SECRET]``; overlapping spans become one."""
    identifiers = learn_identifiers(docs, text_col)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = _compressor(identifiers)
        for texts in batches:
            yield pd.Series([_without(t, find_spans(t, compressor, min_novelty)) for t in texts], dtype=object)

    return docs.withColumn(text_col, redact(F.col(text_col)))

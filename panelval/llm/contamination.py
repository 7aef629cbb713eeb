"""Finding and removing passages of test items in training texts.

All normalised items go into one generalised suffix automaton over words. A text
is streamed through it, and at each word the automaton knows the longest item
passage that ends there. Where that reaches the window length, or a whole shorter
item, the words are hits.

Most texts share no passage with any item. Short word groups of the items are
therefore kept as hashes, and only runs of words whose groups all occur in items
are streamed. A hash can only let a run through; the automaton decides on the
words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.passages import text_chunks, word_hashes

SHARD_WORDS = 100_000
GROUP_WORDS = 3

# Words are runs of a-z, 0-9 and non-ASCII characters, after A-Z became a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised(text: str | None) -> bytes:
    """Lower-cased UTF-8 with a space for every byte that belongs to no word."""
    return (text or "").encode().translate(_NORMAL)


def _groups(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return total ^ (total >> np.uint64(29))


@dataclass
class ItemAutomaton:
    """Suffix automaton of the items' words; state 0 is the empty passage."""
    window: int
    words: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    items: dict[int, set[str]] = field(default_factory=lambda: defaultdict(set))
    shorter: list[int] = field(default_factory=list)
    group_words: int = GROUP_WORDS
    groups: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    whole: set[int] = field(default_factory=set)
    shortest: int = 0

    @classmethod
    def build(cls, items: list[tuple[str, str | None]], window: int) -> ItemAutomaton:
        """From (id, text) pairs. An item shorter than the window counts as a whole; one without words is ignored."""
        made = cls(window)
        coded = [(name, data, [made.words.setdefault(w, len(made.words)) for w in data.split()])
                 for name, data in ((name, normalised(text)) for name, text in items)]
        coded = [x for x in coded if x[2]]
        for _, _, words in coded:
            last = 0
            for w in words:
                last = made._extend(last, w)
        whole = made.whole
        for name, _, words in coded:
            state = 0
            for k, w in enumerate(words):
                state = made._within(made.step[state][w], window)
                if k + 1 >= window or k + 1 == len(words):
                    made.items[state].add(name)
            if len(words) < window:
                whole.add(state)
        if whole:
            made.shorter = [0] * len(made.step)
            for state in sorted(range(1, len(made.step)), key=made.length.__getitem__):
                up = made.link[state]
                made.shorter[state] = up if up in whole else made.shorter[up]
        made.shortest = min((min(window, len(words)) for _, _, words in coded), default=0)
        made.group_words = min(GROUP_WORDS, made.shortest)
        if coded:
            made.groups = np.unique(np.concatenate([_groups(word_hashes(d)[1], made.group_words) for _, d, _ in coded]))
        return made

    def _extend(self, last: int, word: int) -> int:
        """The state of the passage ``last`` followed by ``word``, added where it is new."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known``, which also end elsewhere, a state of their own."""
        copy = self._add(dict(self.step[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, step: dict[int, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _within(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a longer passage."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """``(first word, end, items)`` of each window or whole shorter item, in order of its end."""
        state = size = 0
        for at, word in enumerate(words, 1):
            code = self.words.get(word, -1)
            while state and code not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if code in self.step[state]:
                state, size = self.step[state][code], size + 1
            if size >= self.window:
                yield at - self.window, at, self.items[self._within(state, self.window)]
            if self.whole:
                found = state if state in self.whole and size >= self.length[state] else self.shorter[state]
                while found:
                    yield at - self.length[found], at, self.items[found]
                    found = self.shorter[found]

    def candidate_runs(self, data: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word offsets, and first and last word of each run that may hold a match. No run crosses a break."""
        starts, hashes = word_hashes(data)
        none = np.zeros(0, np.int64)
        if not len(self.groups) or len(starts) < self.shortest:
            return starts, none, none
        groups = _groups(hashes, self.group_words)
        table = np.zeros(1 << max(16, int(len(self.groups) * 16).bit_length()), bool)
        low = np.uint64(len(table) - 1)
        table[self.groups & low] = True
        likely = np.flatnonzero(table[groups & low])
        place = np.minimum(np.searchsorted(self.groups, groups[likely]), len(self.groups) - 1)
        likely = likely[self.groups[place] == groups[likely]]
        text_of = lambda words: np.searchsorted(breaks, starts[words], "right")
        likely = likely[text_of(likely) == text_of(likely + self.group_words - 1)]
        if not len(likely):
            return starts, none, none
        new = np.flatnonzero((np.diff(likely) > 1) | (np.diff(text_of(likely)) > 0)) + 1
        first, last = likely[np.append(0, new)], likely[np.append(new, len(likely)) - 1] + self.group_words
        long = last - first >= self.shortest
        return starts, first[long], last[long]


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same words, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


_FOUND = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, items: array<string>>"


def _search(text: Column, earlier: Column, automaton) -> Column:
    """What the broadcast automaton finds in whole texts, joined with what earlier ones found."""

    @F.pandas_udf(_FOUND)
    def found(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = automaton.value
        for texts, before in batches:
            rows = []
            frame = pd.DataFrame({"text": texts, "row": np.arange(len(texts))})
            for chunk in text_chunks([frame]):
                data = [normalised(t) for t in chunk["text"]]
                breaks = np.cumsum([0, *(len(d) + 1 for d in data)])
                joined = b" ".join(data)
                starts, first, last = known.candidate_runs(joined, breaks)
                first_word = np.searchsorted(starts, breaks)
                spans, items = defaultdict(list), defaultdict(set)
                ends = np.append(starts, len(joined))
                for a, b in zip(first.tolist(), last.tolist()):
                    at = int(np.searchsorted(first_word, a, "right")) - 1
                    for start, end, names in known.matches(joined[starts[a]:ends[b]].split()):
                        spans[at].append((a + start - int(first_word[at]), a + end - int(first_word[at])))
                        items[at] |= names
                counts = np.diff(first_word).tolist()
                for k, row in enumerate(chunk["row"].tolist()):
                    old = before["starts"].iloc[row]
                    if old is not None and len(old):
                        spans[k] += zip(old.tolist(), before["ends"].iloc[row].tolist())
                        items[k] |= set(before["items"].iloc[row])
                    hits = _united(spans[k]) if k in spans else []
                    rows.append((counts[k], [s for s, _ in hits], [e for _, e in hits], sorted(items[k]) if hits else []))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return found(text, earlier)


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", window_words: int = 10, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add ``found`` to the rows: which words of each whole text lie in a passage of a test item.

    A passage is ``window_words`` consecutive words of an item, or a whole item
    of fewer words. ``found`` holds ``n_words``, the hit words as disjoint ranges
    ``starts, ends`` (ends exclusive), and the sorted, different ids of all items
    that a found passage occurs in. Null and empty texts have no words, null item
    ids count as the empty string, and items without words are ignored. Without
    items nothing is found. A column ``found`` of ``docs`` is replaced.

    An automaton of at most about ``shard_words`` words is broadcast. Larger item
    tables are split over several, which search the texts one after the other.
    """
    work_root(docs.sparkSession)
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    size = named.agg(F.sum(F.size(F.split("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long"))).first()[0] or 0
    shards = -(-size // shard_words) or 1
    rows = docs.withColumn("found", F.lit(None).cast(_FOUND))
    for k in range(shards):
        part = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == k).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton.build([tuple(r) for r in part], window_words))
        rows = rows.withColumn("found", _search(F.col(text_col), F.col("found"), automaton))
        if k + 1 < shards:
            rows = rows.checkpoint()
    return rows


def hit_words(found: Column) -> Column:
    """How many words of a text were found."""
    return F.aggregate(F.zip_with(found["starts"], found["ends"], lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)


def without_items(text: Column, found: Column, max_share: float = 0.5) -> Column:
    """The text without the found passages; null where they make up more than ``max_share`` of its words.

    Each passage goes from the first character of its first word to the last of its last.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, a, b in zip(texts, starts, ends):
            if len(a):
                places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
                edges = [0, *(x for s, e in zip(a, b) for x in (places[s][0], places[e - 1][1])), len(text)]
                text = "".join(text[s:e] for s, e in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pd.Series(out, dtype=object)

    return F.when(hit_words(found) <= max_share * found["n_words"], cut(text, found["starts"], found["ends"]))

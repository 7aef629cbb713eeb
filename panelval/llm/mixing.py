"""Mixing documents to target weights per domain, with soft domain membership.

A classifier fitted on labelled documents predicts how likely each document is to
belong to each domain. Every document then gets a non-negative rate, so that the
expected number of words per domain meets its target share.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.passages import text_chunks, word_hashes

HASHED_WORDS = 1 << 14
MAX_STEPS = 40
TOLERANCE = 1e-6

_MARKS, _CAPITALS = b"!#$%&*|<>{}[]~^", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts, and (text, feature, value) triples in text order.

    Features are the hashed lower-cased words that occur, and the shares of marks and of capitals.
    """
    data = [(t or "").encode() for t in texts]
    lowered = [(t or "").lower().encode() for t in texts]
    starts, words = word_hashes(b" ".join(lowered))
    text_of = np.searchsorted(np.cumsum([0, *(len(d) + 1 for d in lowered)]), starts, side="right") - 1
    present = np.unique(text_of * HASHED_WORDS + (words % np.uint64(HASHED_WORDS)).astype(np.int64))
    shares = [10 * (len(d) - len(d.translate(None, chars))) / max(1, len(d)) for chars in (_MARKS, _CAPITALS) for d in data]
    n = len(texts)
    at = np.concatenate([present // HASHED_WORDS, np.arange(n), np.arange(n)])
    feature = np.concatenate([present % HASHED_WORDS, np.full(n, HASHED_WORDS), np.full(n, HASHED_WORDS + 1)])
    value = np.concatenate([np.ones(len(present)), shares])
    order = np.argsort(at, kind="stable")
    return np.bincount(text_of, minlength=n), at[order], feature[order], value[order]


def fit_logistic(features: list[np.ndarray], values: list[np.ndarray], label: np.ndarray, classes: int,
                 penalty: float = 0.01, steps: int = 60) -> np.ndarray:
    """Weights and offset (last column) per class of a multinomial logistic regression, by limited-memory BFGS.

    A class without rows gets offset minus infinity.
    """
    size = np.array([*map(len, features)])
    at, feature, value = np.repeat(np.arange(len(label)), size), np.concatenate(features), np.concatenate(values)
    present = np.unique(label)
    truth = (label[:, None] == present).astype(float)

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        w = flat.reshape(len(present), -1)
        score = np.stack([np.bincount(at, row[feature] * value, len(label)) + row[-1] for row in w], axis=1)
        score -= score.max(axis=1, keepdims=True)
        log_odds = score - np.log(np.exp(score).sum(axis=1, keepdims=True))
        gap = (np.exp(log_odds) - truth) / len(label)
        slope = np.stack([np.append(np.bincount(feature, g[at] * value, HASHED_WORDS + 2), g.sum()) for g in gap.T])
        slope[:, :-1] += penalty * w[:, :-1]
        return -float((truth * log_odds).sum()) / len(label) + penalty / 2 * float((w[:, :-1] ** 2).sum()), slope.ravel()

    x = np.zeros(len(present) * (HASHED_WORDS + 3))
    error, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append((moved @ way) / (moved @ turned))
            way = way - shares[-1] * turned
        way = way * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(slope).sum()))
        for (moved, turned), share in zip(past, reversed(shares)):
            way = way + (share - (turned @ way) / (moved @ turned)) * moved
        length, down = 1.0, float(slope @ way)
        while (new := loss(x + length * way))[0] > error + 1e-4 * length * down and length > 1e-9:
            length /= 2
        moved, turned = length * way, new[1] - slope
        if moved @ turned > 0:
            past = [*past[-9:], (moved, turned)]
        gain, x, (error, slope) = error - new[0], x + moved, new
        if gain < 1e-7 * max(1.0, error):
            break
    out = np.zeros((classes, HASHED_WORDS + 3))
    out[:, -1] = -np.inf
    out[present] = x.reshape(len(present), -1)
    return out


class DomainClassifier:
    """Posterior probability of each domain, in the order of ``domains``."""

    def __init__(self, domains: list[str], weights: np.ndarray, offsets: np.ndarray):
        self.domains, self.weights, self.offsets = domains, weights, offsets

    @classmethod
    def fit(cls, labelled: DataFrame, domains: list[str], text_col: str = "text",
            domain_col: str = "domain") -> DomainClassifier:
        """Multinomial logistic regression on all given rows, which the caller bounds.

        Rows of other domains are ignored. Domains without any row get probability 0.
        """
        def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in text_chunks(batches):
                _, at, feature, value = text_features(chunk["text"].tolist())
                cuts = np.searchsorted(at, np.arange(1, len(chunk)))
                yield pd.DataFrame({"domain": chunk["domain"], "features": [x.tobytes() for x in np.split(feature.astype("<i4"), cuts)],
                                    "value": [x.tobytes() for x in np.split(value, cuts)]})

        def fitted(rows: pd.DataFrame) -> pd.DataFrame:
            found = fit_logistic([np.frombuffer(f, "<i4") for f in rows["features"]], [np.frombuffer(v) for v in rows["value"]],
                                 np.array([domains.index(d) for d in rows["domain"]]), len(domains))
            return pd.DataFrame({"packed": [found.tobytes()]})

        rows = (labelled.where(F.col(domain_col).isin(domains)).select(F.col(domain_col).alias("domain"), F.col(text_col).alias("text"))
                .mapInPandas(described, "domain string, features binary, value binary"))
        # The caller's bound on the rows bounds what this one task receives: word numbers, not texts.
        packed = rows.groupBy(F.lit("all rows")).applyInPandas(fitted, "packed binary").first()
        if packed is None:
            return cls(domains, np.zeros((len(domains), HASHED_WORDS + 2)), np.zeros(len(domains)))
        found = np.frombuffer(packed[0]).reshape(len(domains), -1)
        return cls(domains, found[:, :-1], found[:, -1])

    def predict(self, text: Column) -> Column:
        """``struct<tokens, posterior>``: words of the whole text, and array<double> by domain."""
        weights, offsets = self.weights.astype(np.float32), self.offsets

        @F.pandas_udf("tokens long, posterior array<double>")
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                parts = [pd.DataFrame({"tokens": [], "posterior": []})]
                for chunk in text_chunks([pd.DataFrame({"text": texts})]):
                    tokens, at, feature, value = text_features(chunk["text"].tolist())
                    score = offsets + np.stack([np.bincount(at, w[feature] * value, len(chunk)) for w in weights], axis=1)
                    odds = np.exp(score - score.max(axis=1, keepdims=True))
                    parts.append(pd.DataFrame({"tokens": tokens, "posterior": [*(odds / odds.sum(axis=1, keepdims=True))]}))
                yield pd.concat(parts[1:] or parts, ignore_index=True)

        return judge(text)

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The rows with ``_tokens`` and ``_posterior``."""
        return (docs.withColumn("_found", self.predict(F.col(text_col)))
                .withColumns({"_tokens": F.col("_found.tokens"), "_posterior": F.col("_found.posterior")}).drop("_found"))


def rate_after(steps: list[np.ndarray], posterior: Column) -> Column:
    """A document's rate: it starts at 1 and takes each step along its posterior, never below 0."""
    def move(rate: Column, step: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), rate + reduce(lambda a, b: a + b,
                                                    [posterior[k] * float(s) for k, s in enumerate(step)]))
    return reduce(move, steps, F.lit(1.0))


def fit_rates(scored: DataFrame, weights: list[float]) -> list[np.ndarray]:
    """Steps of a projected gradient descent on the squared gap to the domain totals.

    ``scored`` holds ``_tokens`` and ``_posterior``. Each step is one distributed
    sum over all documents; only domain totals and their small Gram matrix reach
    the driver. The gradient is scaled by that matrix, so few steps are needed,
    and a step that does not narrow the gap is halved. Targets that no mix of the
    documents can meet are approached in the least-squares sense, with a warning
    that says how far off they stay.
    """
    work_root(scored.sparkSession)
    size, share = len(weights), np.array(weights, float) / sum(weights)
    # Equal posteriors get equal rates, so copies are summed before they are written.
    table = (scored.where("_tokens > 0").groupBy("_posterior").agg(F.sum("_tokens").alias("_tokens")).checkpoint())
    steps: list[np.ndarray] = []
    target = best = None
    for _ in range(MAX_STEPS):
        rated = table.withColumn("_rate", rate_after(steps, F.col("_posterior")))
        p, moved = F.col("_posterior"), F.col("_tokens") * F.col("_rate")
        active = F.when(F.col("_rate") > 0, F.col("_tokens")).otherwise(0)
        row = rated.agg(F.sum("_tokens"), *[F.sum(moved * p[k]) for k in range(size)],
                        *[F.sum(active * p[k] * p[j]) for k in range(size) for j in range(size)]).first()
        if not row[0]:
            return []
        target = share * row[0]
        gap = target - np.array(row[1:size + 1], float)
        error = float(np.abs(gap).sum()) / row[0]
        if error < TOLERANCE:
            break
        if best is not None and error >= best:
            if np.abs(steps[-1]).max() < 1e-9:
                break
            steps[-1] = steps[-1] / 2
            continue
        best = error
        steps.append(np.linalg.pinv(np.array(row[size + 1:], float).reshape(size, size), rcond=1e-9) @ gap)
    if error >= TOLERANCE:
        warnings.warn(f"the mix misses its targets by {best:.2%} of all words", stacklevel=2)
    return steps


def mixing_rates(docs: DataFrame, classifier: DomainClassifier, weights: dict[str, float],
                 text_col: str = "text") -> DataFrame:
    """The rows with ``tokens``, ``posterior`` and ``rate``: how often a document should occur in the mix.

    The mix keeps the corpus size: rates average 1 by words. Null and empty
    texts count no words and still get a rate. Repeated rows are rated alike.
    An empty table gives an empty result.
    """
    scored = classifier.transform(docs, text_col)
    steps = fit_rates(scored, [weights[d] for d in classifier.domains])
    return scored.select(*[scored[c] for c in docs.columns], F.col("_tokens").alias("mix_tokens"),
                         F.col("_posterior").alias("mix_posterior"),
                         rate_after(steps, F.col("_posterior")).alias("mix_rate"))


def take_mix(rated: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Realise the rates: a document of rate 2.3 occurs two or three times, one of rate 0.4 once or not at all.

    The fraction is settled by a hash of the id, so a rerun gives the same mix.
    """
    chance = F.pmod(F.xxhash64(id_col, F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor(F.col("mix_rate") + chance).cast("int")
    return (rated.where(copies > 0).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), copies)))
            .drop("mix_tokens", "mix_posterior", "mix_rate", "mix_copy"))


def labelled_sample(docs: DataFrame, labels: DataFrame, domain: Column, id_col: str = "doc_id",
                    rows: int = 6000) -> DataFrame:
    """``text, domain`` of at most ``rows`` labelled documents, the same ones on every run."""
    chosen = (labels.select(F.col(id_col).alias("_id"), domain.alias("domain")).where("domain is not null")
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), "text")
    return texts.join(F.broadcast(chosen), "_id").select("text", "domain")

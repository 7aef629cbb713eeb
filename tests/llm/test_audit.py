"""The filter audit against running every order of the filters one row at a time."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

from panelval.llm import audit, jobs

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality long, toxic long"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def made_up_documents() -> list[tuple]:
    """Invented texts that fail different filters, with copies, nulls, and a repeated and a missing id."""
    rng = random.Random(4)
    words = [f"word{k}" for k in range(90)]
    rows = []
    for k in range(60):
        text = " ".join(rng.choices(words[:rng.choice([20, 90])], k=rng.choice([0, 30, 60, 80])))
        text = rng.choice([text, text.upper(), text + "\n#", "\t" + text])
        rows.append((k, text, rng.choice(["a", "b", None, ""])))
    copies = [(100 + k, rows[k % 7][1], "b") for k in range(20)]
    return rows + copies + [(3, rows[3][1], "a"), (None, rows[5][1], "a"), (200, None, None), (201, "", "a")]


def failed(text: str, later_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), later_copy)
    return "".join(name for name, fails in zip("ABCDE", checks) if fails)


def one_by_one(docs: list[tuple], labels: dict) -> dict:
    ids = defaultdict(list)
    for doc_id, text, _ in docs:
        ids[text or ""].append(doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        later = doc_id is not None and any(i is not None and i < doc_id for i in ids[text or ""])
        parts[source or ""].append((failed(text or "", later), *labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in parts.items():
        shares, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = rows
            for k, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                shares[name] += len(gone)
                steps[part, "".join(order), k] = (
                    len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == name for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
        out |= {key: (*counts, shares[key[1][key[2] - 1]]) for key, counts in steps.items()}
    return out


def test_every_step_of_every_order(spark, tmp_path):
    docs = made_up_documents()
    labels = {k: (k % 3 == 0, k % 5 == 0) for k in range(0, 120, 2)}
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in labels.items()] + [(None, 1, 1)], LABELS).write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = jobs.filter_interactions(spark, str(tmp_path)).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(rows) == len(found) == 3 * 600
    assert found == one_by_one(docs, labels)


def test_no_documents_give_no_parts(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.filter_interactions(spark, str(tmp_path)).count() == 0


def test_least_squares_gives_the_average_over_all_orders():
    for n in (1, 2, 3, 4):
        coefficients = audit.shapley_coefficients(n)
        orders = list(permutations(range(n)))
        for i in range(n):
            average = [Fraction(0)] * (1 << n)
            for order in orders:
                before = sum(1 << j for j in order[:order.index(i)])
                average[before | 1 << i] += Fraction(1, len(orders))
                average[before] -= Fraction(1, len(orders))
            # Nothing is removed by no filter, so that coefficient has no effect.
            assert coefficients[i][1:] == average[1:]

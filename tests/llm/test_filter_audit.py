"""Filter interactions against a plain count over every order of the filters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from shelfwise.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(250))
# Made-up documents: copies within and across sources, NULLs, repeated rows and ids, clashing column names.
ROWS = [
    (1, LONG, "a", "x", 9), (2, LONG, "a", "x", 9), (3, LONG, "b", None, None), (3, LONG, "b", None, None),
    (4, None, None, "x", 9), (5, "", "", "x", 9), (6, "SHOUTED $ words", "a", "x", 9), (6, "other text", "a", "x", 9),
    (7, "again " * 300, "b", "x", 9), (None, LONG, "b", "x", 9), (8, LONG.upper() + " %", "b", "x", 9),
    (9, "é ü " * 90_000, "a", "x", 9),
]
MARKS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, 1, None), (6, 0, 1), (7, None, 1), (99, 1, 1), (None, 1, 1)]


def _failures(doc_id: int | None, text: str, firsts: dict[str, int]) -> str:
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    found = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and doc_id > firsts[text],
    }
    return "".join(k for k, v in found.items() if v)


def _expected() -> dict[tuple, tuple]:
    good = {i for i, q, _ in MARKS if q == 1 and i is not None}
    toxic = {i for i, _, t in MARKS if t == 1 and i is not None}
    firsts: dict[str, int] = {}
    for doc_id, text, *_ in ROWS:
        if doc_id is not None:
            firsts[text or ""] = min(firsts.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, text, source, *_ in ROWS:
        parts[source or ""].append((_failures(doc_id, text or "", firsts), doc_id in good, doc_id in toxic))
    steps, shares = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            for k, letter in enumerate(order):
                left = [r for r in rows if not set(order[:k]) & set(r[0])]
                gone = [r for r in left if letter in r[0]]
                steps[part, "".join(order), k + 1] = (
                    letter, len(left) - len(gone), len(gone), sum(letter in r[0] for r in rows) - len(gone),
                    sum(r[0] == letter for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone))
                shares[part, letter] += len(gone)
    return {key: (*v, shares[key[0], v[0]]) for key, v in steps.items()}


def _interactions(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    masks = filter_audit.with_repeated_texts(filter_audit.text_failures(docs))
    return filter_audit.filter_interactions(filter_audit.with_labels(masks, spark.createDataFrame(MARKS, LABELS)))


def test_every_step_of_every_order_equals_a_plain_count(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in _interactions(spark, ROWS).collect()}
    assert len(got) == 3 * 600
    assert got == _expected()


def test_no_documents_give_no_rows(spark):
    assert _interactions(spark, []).count() == 0

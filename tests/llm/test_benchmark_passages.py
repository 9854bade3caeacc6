"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import re

import numpy as np
import pytest

from shelfwise.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        parts = _words(item)
        size = min(window, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_words", [40, 100_000])
def test_matches_equal_a_plain_search(spark, block_words):
    # Made-up texts over few words, so that matches overlap, nest and repeat.
    rng = np.random.default_rng(5)

    def text(n: int) -> str:
        return " ".join(rng.choice(["Ab", "b", "c,", "É", "日本"], n))

    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(1, 60, 12))] + [(90, None), (91, ""), (92, "?!"), (3, "zz b")]
    docs = [(i, text(int(n)) + (" " + items[i % 12][1]) * (i % 2)) for i, n in enumerate(rng.integers(0, 200, 40))]
    docs += [(41, None), (41, "zz. B"), (None, "zz b"), (42, ""), (42, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(table, benchmark, window=6, block_words=block_words).collect()
    got = sorted(
        (str(r["doc_id"]), r["n_words"], sorted({i for s in r["spans"] for i in range(*s)}), r["items"]) for r in found)
    plain = [(str(doc_id), *_expected(text, items, 6)) for doc_id, text in docs]
    assert got == sorted((doc_id, n, sorted(hit), names) for doc_id, n, hit, names in plain)


@pytest.mark.parametrize("block_words", [20, 100_000])
def test_only_contaminated_documents_and_marked_words_go(spark, block_words):
    # Made-up texts; the extra columns are named like those used inside.
    passage = " ".join(f"Item{i}" for i in range(15))
    filler = " ".join(f"w{i}" for i in range(1000))
    rows = [(1, f"{filler} {passage}. End", "a", 5), (2, f"start {passage}", "b", 5), (3, filler, None, 5), (4, None, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans_ string, key_ long")
    items = spark.createDataFrame([(7, passage), (8, "other words " * 20)], "item_id long, text string")
    kept = decontamination.without_benchmark_passages(docs, items, block_words=block_words)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, f"{filler} . End", "a", 5), rows[2], rows[3]}


def test_empty_tables_give_no_matches(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.benchmark_matches(one, items).first()["spans"] == []

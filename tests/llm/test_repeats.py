"""Repeated passages: equal to a plain search, and few windows are compared one by one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.llm import repeats


def _texts() -> dict[int, str]:
    """Made-up texts of random letters that share stretches of 37 to 240 characters."""
    draw = random.Random(5)

    def letters(n: int) -> str:
        return "".join(draw.choices("abcdefgh é", k=n))

    shared = [letters(n) for n in (60, 90, 105, 130, 240)]
    texts = {i: "".join(letters(draw.randrange(80)) + draw.choice(shared) for _ in range(5)) for i in range(60)}
    return texts | {60: "ab" * 150, 61: "b" + "ab" * 90, 62: "a" * 99, 63: ""}


def test_what_is_removed_equals_a_plain_search(spark):
    texts, seen, expected = _texts(), set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    found = repeats.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == expected


def test_short_common_phrases_leave_no_windows_to_compare(spark, monkeypatch):
    # Made-up texts that share 60 characters, too few for a repeated passage or a side of one.
    draw = random.Random(3)
    common = "".join(draw.choices("abcdefgh", k=60))
    rows = [(i, "".join(draw.choices("abcdefgh", k=150)) + common + "".join(draw.choices("abcdefgh", k=150))) for i in range(20)]
    compared, plain = [], repeats._single_windows

    def counted(texts, length):
        windows = plain(texts, length)
        compared.append(windows.count())
        return windows

    monkeypatch.setattr(repeats, "_single_windows", counted)
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.agg(F.sum("n_removed")).first()[0] == 0
    assert compared == [0]

"""Line removal where ids repeat, columns clash, and against all pairs of lines."""

from __future__ import annotations

import random

from shelfwise.llm import line_dedup


def test_texts_of_one_id_keep_their_own_lines(spark):
    # Made-up rows: one id with two texts, a repeated row, and columns named like the operator's own.
    shared = "a line of more than ten words that stands in both of these two texts"
    rows = [(1, shared + "\nonly here", 1, "x"), (2, "keep this line\n" + shared, 2, "y"), (2, "other start\nother end", 3, "z")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, marks long, version string")
    got = sorted((r["doc_id"], r["text"], r["marks"]) for r in line_dedup.without_repeated_lines(docs).collect())
    assert got == [(1, rows[0][1], 1), (2, "keep this line", 2), (2, "keep this line", 2), (2, rows[2][1], 3)]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def _one_edit(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_long_lines_repeat_as_all_pairs_tell(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * 3 for _ in range(rng.randint(11, 14))] for _ in range(12)]
    lines = []
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [rng.choice("xyz") * 3] * rng.randint(0, 1)
        lines.append(words)
    expected = {i for i, a in enumerate(lines) if any(_one_edit(a, b) for b in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()} == expected

"""Which rows of near-duplicate groups stay, with repeated and missing ids."""

from __future__ import annotations

from shelfwise.llm import simhash

TEXT = " ".join(f"word{i % 89}y{i % 17}" for i in range(300))


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    # Made-up rows: copies, a repeated row, one id with two texts, rows without an id, a clashing column name.
    rows = [
        (3, TEXT, "a"), (2, TEXT, "b"), (2, TEXT, "b"), (5, "quite another text about ships", "c"), (5, None, "c"),
        (None, "nobody named this one", "d"), (None, "nobody named this one", "d"), (7, "", "e"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chosen_id string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["chosen_id"]) for r in kept.collect())
    assert got == sorted([
        (2, TEXT, "b"), (5, "quite another text about ships", "c"), (5, "", "c"), (0, "nobody named this one", "d")])
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0

"""Column profiles against exact counts."""

from __future__ import annotations

from shelfwise.operators.metrics import column_profile


def test_profile_of_every_column(spark):
    # Made-up rows: values that differ by case and blanks, repeats, and a column without values.
    rows = [(i % 5000, None, ["a", "A", "a ", None][i % 4]) for i in range(20_000)]
    df = spark.createDataFrame(rows, "`a key` long, empty decimal(12,2), text string")
    got = {r["column_name"]: r for r in column_profile(df).collect()}
    assert [(r["column_position"], r["data_type"], r["row_count"], r["null_count"]) for r in got.values()] == [
        (1, "bigint", 20_000, 0), (2, "decimal(12,2)", 20_000, 20_000), (3, "string", 20_000, 5000)]
    assert abs(got["a key"]["approx_distinct"] - 5000) < 250
    assert (got["empty"]["approx_distinct"], got["text"]["approx_distinct"]) == (0, 3)

"""Quarantined sources: reasons, what depends on bad rows, and a build on the rest."""

from __future__ import annotations

import os

import pytest

from shelfwise.operators import quality


def test_keys_are_marked_in_one_pass_over_the_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c"), (1, "a")], "k long, v string")
    found = quality.marked(rows, "k", spark.createDataFrame([(1,), (3,)], "k long"), "known")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [(1, "a", True), (1, "a", True), (2, "b", None), (None, "c", None), (None, "c", None)]))
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()

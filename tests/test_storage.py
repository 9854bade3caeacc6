"""Versioned table storage: staged writes stay invisible until published."""

from __future__ import annotations

import tempfile

import pytest

from shelfwise.sources.storage import TableStore


def test_staged_version_is_invisible_until_published(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shelfwise-store-"))
    first = spark.range(3).toDF("x")
    store.write(first, "t")
    staged = store.stage(spark.range(10).toDF("x"), "t")
    assert store.read("t").count() == 3
    store.publish("t", staged)
    assert store.read("t").count() == 10


def test_a_new_store_on_the_same_root_reads_the_log_from_storage(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-store-")
    again = TableStore(spark, root)
    assert not again.exists("t")
    TableStore(spark, root).write(spark.range(4).toDF("x"), "t", note={"run": 1})
    assert again.latest("t")["note"] == {"run": 1}
    assert again.read("t").count() == 4


def test_reading_a_missing_table_fails(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shelfwise-store-"))
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")

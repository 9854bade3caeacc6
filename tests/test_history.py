"""Product history (type 2) on hand-made catalogue extracts."""

from __future__ import annotations

from collections import Counter

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfwise.plans import history as h
from shelfwise.sources.storage import job_folder
from shelfwise.sources.tables import read_source
from tests.fixture_tables import PRODUCTS, d, write_shop
from tests.helpers import assert_same_rows

RUN_TIMES = [dt.datetime(2024, m, 1) for m in (2, 3, 4, 5)]


def catalogue_runs():
    """Four extracts: a price change, a cost-only change, a removal, an addition, a NULL category."""
    first = list(PRODUCTS)
    second = [
        (10, "Tee", "BrandA", "Tops", "Men", "a" * 32, d("4.00"), d("11.00"), 1),
        (11, "Coat", "BrandB", "Outer", "Women", "b" * 32, d("35.00"), d("80.00"), 9),
        (13, "Sock", "BrandA", "Socks", "Men", "d" * 32, d("1.00"), d("3.00"), 1),
    ]
    third = [(10, "Tee", "BrandA", None, "Men", "a" * 32, d("4.00"), d("11.00"), 1)] + second[1:]
    fourth = list(third)
    return [first, second, third, fourth]


@pytest.fixture(scope="module")
def extracts_location(spark):
    rows = [(when, *p) for when, cat in zip(RUN_TIMES, catalogue_runs(), strict=True) for p in cat]
    rows.append((RUN_TIMES[0], *PRODUCTS[0]))
    return write_shop(spark, extracts=rows)


def test_history_after_each_run(spark, extracts_location):
    extracts = read_source(spark, extracts_location, "product_extracts")
    job = h.ProductHistory(spark, job_folder(spark, "test_history"))
    expected = [(3, 3), (5, 4), (6, 4), (6, 4)]
    for when, (n_rows, n_open) in zip(RUN_TIMES, expected, strict=True):
        job.run(h.extract_at(extracts, when), when)
        hist = job.history().collect()
        assert (len(hist), sum(1 for r in hist if r["valid_to"] is None)) == (n_rows, n_open)
    hist = job.history().collect()
    tee = sorted((r["valid_from"], r["valid_to"], r["retail_price"], r["category"]) for r in hist if r["product_key"] == 10)
    assert tee == [
        (RUN_TIMES[0], RUN_TIMES[1], d("10.00"), "Tops"),
        (RUN_TIMES[1], RUN_TIMES[2], d("11.00"), "Tops"),
        (RUN_TIMES[2], None, d("11.00"), None),
    ]
    coat = [r for r in hist if r["product_key"] == 11]
    assert len(coat) == 1 and coat[0]["cost"] == d("30.00")
    assert len({r["scd_id"] for r in hist}) == len(hist)
    log = [tuple(r)[1:] for r in job.run_log().orderBy("extracted_at").collect()]
    assert log == [(3, 0, 0, 0), (1, 1, 1, 1), (0, 1, 2, 1), (0, 0, 3, 1)]


def test_rerun_of_a_run_changes_nothing(spark, extracts_location):
    extracts = read_source(spark, extracts_location, "product_extracts")
    job = h.ProductHistory(spark, job_folder(spark, "test_history_rerun"))
    for when in RUN_TIMES[:2]:
        job.run(h.extract_at(extracts, when), when)
    before = Counter(tuple(r) for r in job.history().collect())
    job.run(h.extract_at(extracts, RUN_TIMES[1]), RUN_TIMES[1])
    assert Counter(tuple(r) for r in job.history().collect()) == before


def test_a_run_older_than_the_history_is_refused(spark, extracts_location):
    extracts = read_source(spark, extracts_location, "product_extracts")
    job = h.ProductHistory(spark, job_folder(spark, "test_history_order"))
    job.run(h.extract_at(extracts, RUN_TIMES[1]), RUN_TIMES[1])
    with pytest.raises(ValueError):
        job.run(h.extract_at(extracts, RUN_TIMES[0]), RUN_TIMES[0])


def test_an_extract_with_two_different_rows_for_one_id_stops_the_run(spark):
    bad = PRODUCTS[0][:7] + (d("99.00"),) + PRODUCTS[0][8:]
    location = write_shop(spark, extracts=[(RUN_TIMES[0], *PRODUCTS[0]), (RUN_TIMES[0], *bad)])
    extracts = read_source(spark, location, "product_extracts")
    job = h.ProductHistory(spark, job_folder(spark, "test_history_conflict"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        job.run(h.extract_at(extracts, RUN_TIMES[0]), RUN_TIMES[0])
    assert job.store.latest(h.HISTORY_TABLE) is None
    checked = {(r["product_key"], r["n_records"], r["distinct_rows"]) for r in h.extract_key_check(extracts).collect()}
    assert checked == {(10, 2, 2)}


def test_pure_snapshot_operator_matches_the_stored_job(spark, extracts_location):
    from shelfwise.operators.history import snapshot_products

    extracts = read_source(spark, extracts_location, "product_extracts")
    job = h.ProductHistory(spark, job_folder(spark, "test_history_pure"))
    hist = None
    for when in RUN_TIMES:
        current = h.extract_at(extracts, when)
        job.run(current, when)
        hist = snapshot_products(current, hist, when)
    assert_same_rows([tuple(r) for r in hist.select(*h.HISTORY_COLUMNS).collect()],
                     [tuple(r) for r in job.history().collect()])

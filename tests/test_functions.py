"""Column helpers: exact half-away-from-zero rounding and calendar attributes."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_attributes, hours_between
from shelfwise.functions.ratios import rounded_ratio
from shelfwise.operators.history import scd_id


def expected_ratio(n: int, d: int, places: int):
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    exact = Decimal(n) / Decimal(d)
    # Decimal division is itself rounded to 28 digits; redo it exactly for ties.
    scaled = Decimal(abs(n)) * 10**places
    whole, rest = divmod(scaled, abs(d))
    if 2 * rest >= abs(d):
        whole += 1
    sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
    q = Decimal(sign * int(whole)).scaleb(-places)
    assert abs(q - exact) <= Decimal(1).scaleb(-places)
    return float(q)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9)), min_size=200, max_size=200))
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    cases = pairs + [(12344996, 100000000), (1005, 1000), (-1005, 1000), (5, 10), (-5, 10), (0, 7), (1, 0)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select(
        rounded_ratio(F.col("n"), F.col("d"), 2).alias("r2"),
        rounded_ratio(F.col("n"), F.col("d"), 4).alias("r4"),
    ).collect()
    for (n, d), row in zip(cases, got, strict=True):
        assert row["r2"] == expected_ratio(n, d, 2), (n, d)
        assert row["r4"] == expected_ratio(n, d, 4), (n, d)


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2023, 9, 3),)], "d date")
    rows = df.select(*calendar_attributes(F.col("d"))).collect()
    sat, sun = rows
    assert (sat["year"], sat["quarter"], sat["month"], sat["month_name"], sat["day_of_week"], sat["day_name"]) == (
        2024, 1, 1, "January", 7, "Sat")
    assert (sun["month_name"], sun["day_of_week"], sun["day_name"], sun["is_weekend"]) == ("September", 1, "Sun", True)


def test_version_ids_and_hours_ignore_the_session_time_zone(spark):
    # 02:30 on this day does not exist in New York.
    times = spark.sql("SELECT 7L k, TIMESTAMP_NTZ'2026-03-08 02:30:00' a, TIMESTAMP_NTZ'2026-03-08 05:00:00' b")
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(tuple(times.select(scd_id(times.k, times.a), hours_between(times.a, times.b)).first()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0][1] == 2.5

"""Calendar attributes of a date column."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(d: Column) -> list[Column]:
    """The date-dimension columns for date ``d``, in output order.

    ``day_of_week`` runs Sunday 1 to Saturday 7 (Spark's ``dayofweek``);
    month and day names are English, the month in full and the day in three
    letters, as the date-time formatter gives them.
    """
    dow = F.dayofweek(d)
    return [
        d.alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one zoneless time to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / 3600

"""Comparison helpers for the tests."""

from __future__ import annotations

import decimal
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(
            decimal.Decimal("0.01")) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = as_multiset(got), as_multiset(expected)
    only_got = list((g - e).elements())[:5]
    only_exp = list((e - g).elements())[:5]
    assert g == e, f"{label}: only in result {only_got}; only expected {only_exp}"

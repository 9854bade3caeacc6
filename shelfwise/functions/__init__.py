"""Column expressions shared by the operators; all are Spark built-ins."""

from shelfwise.functions.calendar import calendar_attributes, ntz_literal
from shelfwise.functions.ratios import rounded_ratio
from shelfwise.functions.rows import (
    ambiguous_keys,
    null_safe_differs,
    one_row_per_key,
)

__all__ = [
    "ambiguous_keys",
    "calendar_attributes",
    "ntz_literal",
    "null_safe_differs",
    "one_row_per_key",
    "rounded_ratio",
]

"""Column helpers used across the operators. All are native Spark expressions."""

from uptake.functions.dates import day_offset, leg_date, month_start, utc_date
from uptake.functions.ratios import half_up_ratio, safe_ratio
from uptake.functions.text import contains_ci, any_element_contains_ci

__all__ = [
    "day_offset",
    "leg_date",
    "month_start",
    "utc_date",
    "half_up_ratio",
    "safe_ratio",
    "contains_ci",
    "any_element_contains_ci",
]

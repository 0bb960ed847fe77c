"""Column-level functions: money rounding and sums, dates, validation predicates."""

from lakegmv.functions.dates import (
    distinct_sorted,
    release_year,
    snapshot_date_for,
    weekly,
    year_bounds,
)
from lakegmv.functions.money import round_money, sum_money, sum_rounded_money

__all__ = [
    "distinct_sorted", "release_year", "round_money", "snapshot_date_for",
    "sum_money", "sum_rounded_money", "weekly", "year_bounds",
]

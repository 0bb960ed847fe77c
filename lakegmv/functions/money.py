"""Money columns: half-up rounding and exact, order-independent sums.

Money is stored as DOUBLE. A floating-point sum depends on the order rows
arrive in, so sums here run over DECIMAL and are cast back to DOUBLE at the
end: the same inputs always give the same cents, on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegmv.functions.columns import as_col

# Exact decimal scale a stored double is read at before summing; a DOUBLE
# carries at most about 15 significant digits, so ten places keep every cent.
EXACT_SCALE = 10
EXACT_PRECISION = 28


def round_money(col: str | Column, scale: int = 2) -> Column:
    """Round half-up (1.005 -> 1.01), the rule every stored value and report uses."""
    return F.round(as_col(col), scale)


def exact_money(col: str | Column) -> Column:
    """The stored value as a DECIMAL that sums without rounding errors."""
    return as_col(col).cast(f"decimal({EXACT_PRECISION},{EXACT_SCALE})")


def sum_money(col: str | Column, scale: int = 2) -> Column:
    """Exact sum of the values as stored, rounded half-up once at the end; NULL if all NULL."""
    return F.round(F.sum(exact_money(col)), scale).cast("double")


def sum_rounded_money(col: str | Column, scale: int = 2) -> Column:
    """Sum of values each first rounded half-up to ``scale``; the total is exact at that scale."""
    rounded = round_money(col, scale).cast(f"decimal(18,{scale})")
    return F.round(F.sum(rounded), scale).cast("double")

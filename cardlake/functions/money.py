"""Money expressions with the acquirer's NULL conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(num, F.when(den != 0, den))


def safe_subtract(a: Column, b: Column) -> Column:
    """Subtraction treating NULL as 0."""
    return F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))


def minor_to_major(col: Column, exponent: int = 2) -> Column:
    """Integer minor units to a decimal major amount."""
    return (col.cast("decimal(20,0)") / F.lit(10 ** exponent)).cast(f"decimal(20,{max(exponent, 2)})")

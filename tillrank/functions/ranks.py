"""Arithmetic helpers for ranking and sorting."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def as_fraction(share: float) -> Fraction:
    """Convert a share to an exact fraction. In floating point, ``ceil(100 * 0.07)`` would be 8."""
    return Fraction(share).limit_denominator(1_000_000)


def ceil_share(count: Column, share: float) -> Column:
    """Compute ``ceil(count * share)`` without floating-point error."""
    fraction = as_fraction(share)
    return integer_divide(
        count * fraction.numerator + (fraction.denominator - 1), fraction.denominator
    )


def get_range_bucket(value: Column, step: float = 0.01) -> Column:
    """Return the order-preserving range bucket id for ``value``.

    Buckets distribute a global sort across tasks. Their width grows with the square root of the
    value, so values at least ``step`` apart that span up to n steps fall into about sqrt(n) buckets
    of at most 2 sqrt(n) distinct values each, regardless of row count or skew.
    The default step suits monetary amounts, counts and row numbers.
    """
    return F.floor(F.signum(value) * F.sqrt(F.abs(value / step)))

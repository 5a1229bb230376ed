"""Ratios of counts, rounded and compared without floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Division in this type keeps 19 decimal places, enough to tell rounding ties from near ties for any row count.
_COUNT_TYPE = "decimal(19,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the ratio of two integers as a decimal rounded half-even, or null if the denominator is 0."""
    quotient = F.try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE))
    return F.bround(quotient, scale).cast(f"decimal({10 + scale},{scale})")


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimal places."""
    return rounded_ratio(count * 100, total).cast("double")


def exceeds_percent(count: Column, total: Column, threshold: float) -> Column:
    """Return whether ``count`` exceeds ``threshold`` percent of ``total``."""
    return count * 100 > total * F.lit(Decimal(str(threshold)))

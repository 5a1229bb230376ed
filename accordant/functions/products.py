"""Exact join cardinalities. These are products of row counts, which can overflow 64 bits on hot keys.

A count that exceeds 38 digits becomes null rather than an incorrect value.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_TYPE = "DECIMAL(38,0)"

# 2**127 exceeds 38 digits, so this many factors greater than 1 always overflow.
_OVERFLOWING_FACTORS = 127


def multiply_counts(factors: Iterable[str]) -> Column:
    """Return the row-wise product of counts, each given as a SQL expression."""
    return reduce(
        F.try_multiply,
        [F.expr(f"CAST({factor} AS {PRODUCT_TYPE})") for factor in factors],
    )


def exact_product(factor: str, times: str) -> Column:
    """Return the aggregate product of the distinct counts in ``factor``, each raised to the power ``times``.

    The aggregation collects one entry per distinct count, and n rows yield at most sqrt(2n) distinct counts.
    """
    repeated_sql = (
        f"array_repeat({factor}, int(least({times}, {_OVERFLOWING_FACTORS})))"
    )
    product_sql = (
        f"aggregate(flatten(collect_list(if({factor} > 1, {repeated_sql}, NULL))), CAST(1 AS {PRODUCT_TYPE}), "
        "(product, next) -> try_multiply(product, next))"
    )
    return F.expr(f"if(min({factor}) = 0, 0, {product_sql})")


def exact_sum(count_sql: str) -> Column:
    """Return the aggregate sum of exact counts: 0 for empty input, null on overflow or if any count is null."""
    return F.expr(
        f"CASE WHEN count(*) = 0 THEN 0 WHEN count({count_sql}) = count(*) THEN try_sum({count_sql}) END"
    )

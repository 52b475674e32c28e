"""Price aggregations.

Prices are summed as whole cents stored in doubles. These sums are exact up to 2**53, so they do not
depend on row order. They also cannot overflow and are much faster than high-precision decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_cents(price_col: str) -> Column:
    """Return the sum of the non-null prices in cents, or null if there are none."""
    return F.expr(f"sum(rint(cast(`{price_col}` AS double) * 100))")


def mean_price(price_col: str) -> Column:
    """Return the unrounded mean of the non-null prices, or null if there are none."""
    return F.try_divide(total_cents(price_col), F.count(price_col) * 100)

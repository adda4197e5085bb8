"""Exact quantity sums and cent rounding.

Quantities are doubles with at most six decimals. Summing doubles makes a total
depend on row order and partitioning, so every quantity total is taken in
``decimal(28,6)`` and handed back as a double. Prices are then computed in
double and rounded half away from zero, which is what Spark's ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_DECIMAL = "decimal(28,6)"


def as_exact(quantity: Column) -> Column:
    """The quantity as an exact decimal with six places; null when it has too many digits."""
    return quantity.try_cast(QUANTITY_DECIMAL)


def exact_total(quantity: Column) -> Column:
    """Order-independent decimal sum. One quantity with too many digits makes the total
    unknown (null): it neither stops the job nor drops out of the sum."""
    exact = as_exact(quantity)
    return F.when(F.count(exact) == F.count(quantity), F.try_sum(exact))


def exact_sum(quantity: Column) -> Column:
    """``exact_total`` as double."""
    return exact_total(quantity).cast("double")


def whole_sum(amount: Column) -> Column:
    """Sum of amounts that is null as soon as one of them is, or when it is out of range."""
    return F.when(F.count(amount) == F.count(F.lit(1)), F.try_sum(amount))


def cents(amount: Column) -> Column:
    """Round a double amount half away from zero to whole cents; null beyond a bigint."""
    return F.round(amount, 0).try_cast("bigint")

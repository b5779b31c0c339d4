"""Aggregate expressions with stable numeric results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed in millionths of a unit.
MONEY_SCALE = 1_000_000


def exact_sum(col: str | Column) -> Column:
    """Sum of money amounts that does not depend on row order, returned as double.

    Floating-point addition depends on the order rows arrive in, which changes
    with partitioning.  Each amount is rounded to a millionth of a unit and the
    integers are summed, which is exact and order-free.  Line totals of prices
    with up to six decimals are represented exactly.
    """
    return sum_of_units(money_units(col))


def money_units(col: str | Column) -> Column:
    """An amount as a whole number of millionths, for exact partial sums."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(float(MONEY_SCALE))).cast("long")


def sum_of_units(units: str | Column) -> Column:
    """Sum of whole millionths as an amount.

    Whole units and the rest are summed apart, as longs, so a group may reach
    9.2e18 units of money; a decimal joins them before the result is rounded
    to a double.
    """
    c = F.col(units) if isinstance(units, str) else units
    whole = F.sum(F.call_function("div", c, F.lit(MONEY_SCALE))).cast("decimal(20,0)")
    rest = F.sum(c % F.lit(MONEY_SCALE)).cast("decimal(20,0)")
    return (whole + rest * F.lit(Decimal(1) / MONEY_SCALE)).cast("double")

"""Aggregate expressions shared by the marts.

Money is summed as an exact decimal and only turned into a double for
output. Means divide an exact decimal sum by a row count, rounded half away
from zero to 6 places and then to 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_MONEY = T.DecimalType(38, 2)
COUNT_DECIMAL = T.DecimalType(20, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_orders(c="source_sale_id") -> Column:
    """Number of distinct non-NULL sale ids."""
    return F.count_distinct(_col(c))


def total_units(c="sale_quantity") -> Column:
    """Sum of quantities as bigint; NULL when every value is NULL."""
    return F.sum(_col(c)).cast("long")


def exact_sum(c="sale_total_price") -> Column:
    """Exact decimal sum; NULL when every value is NULL."""
    return F.sum(_col(c))


def sales_measures() -> list[Column]:
    """Orders, units, exact revenue and lines with a total: what every sales mart builds on."""
    return [
        total_orders().alias("total_orders"),
        total_units().alias("total_units_sold"),
        exact_sum().alias("_revenue"),
        F.count("sale_total_price").alias("_priced_lines"),
    ]


def as_double(c) -> Column:
    return _col(c).cast("double")


def total_revenue(c="sale_total_price") -> Column:
    """Exact decimal sum of sale totals, as double."""
    return as_double(exact_sum(c))


def quotient_6_2(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half away from zero to 6 and then 2 places,
    as double; NULL unless the denominator is positive."""
    num = _col(numerator).cast(WIDE_MONEY)
    den = _col(denominator).cast(COUNT_DECIMAL)
    return F.when(den > 0, F.round(F.round(num / den, 6), 2)).cast("double")


def mean_2dp(c) -> Column:
    """Mean of the non-NULL values, rounded to 6 then 2 places, as double."""
    return quotient_6_2(F.sum(_col(c)), F.count(_col(c)))


def exact_ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """The quotient of two amounts, rounded once, half away from zero, to 2 places.

    Both are turned into whole cents and divided as integers, because a decimal
    division already rounds to fewer places than the comparison with a half needs.
    """
    top = (numerator.cast("decimal(30,2)") * 100).cast("decimal(34,0)")
    bottom = (denominator.cast("decimal(30,2)") * 100).cast("decimal(34,0)")
    twice = F.abs(top) * 200 + F.abs(bottom)
    cents = F.call_function("div", twice, F.abs(bottom) * 2)
    return (F.signum(top) * F.signum(bottom) * cents / 100).cast("double")


def ratio_2dp(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places, as double,
    when the denominator is greater than 0, else NULL."""
    den = _col(denominator)
    return F.when(den > 0, exact_ratio_2dp(_col(numerator), den))


def share(numerator, denominator, scale: int) -> Column:
    """Counts ratio rounded half away from zero to ``scale`` places, as double."""
    num = _col(numerator).cast(COUNT_DECIMAL)
    den = _col(denominator).cast(COUNT_DECIMAL)
    return F.when(den > 0, F.round(num / den, scale)).cast("double")

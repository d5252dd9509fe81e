"""Demand per product and revenue per customer: forecasts and a test on known periods.

A product's forecast is its mean monthly units over its latest months. How many
months to look back is settled by the forecasts themselves: the window that would
have predicted the three months before best is used for the next three. All sums
come from one aggregation per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months forecast at a time, and the windows that are tried.
AHEAD = 3
WINDOWS = [3, 6, 12, 24]


def monthly_units(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Units per product and month (counted from year 0) in which it has sales lines."""
    months = dates.select("date_key", (F.col("year_num") * 12 + F.col("month_num") - 1).alias("month"))
    return (fact.where("product_key IS NOT NULL").select("product_key", "date_key", "sale_quantity")
            .join(months, "date_key").groupBy("product_key", "month")
            .agg(F.coalesce(F.sum("sale_quantity"), F.lit(0)).alias("units")))


def _units(low: int, high: int) -> Column:
    """A product's units in the months from ``low`` up to ``high``, without it."""
    return F.coalesce(F.sum(F.when(F.col("month").between(low, high - 1), F.col("units"))), F.lit(0))


def _mean(start: int, window: int) -> Column:
    """The forecast from ``start`` on: a young product's window begins with its first sale."""
    known = F.greatest(F.lit(1), F.least(F.lit(window), start - F.col("first_month")))
    return F.col(f"sum_{start}_{window}") / known


def product_demand_forecast(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Units of every product in the last three months, as known and as predicted before them,
    and as predicted for the three months to come.

    Products first sold in the last three months are left out. Sales in a month
    never change the forecasts for it.
    """
    monthly = monthly_units(fact, dates)
    last = monthly.agg(F.max("month")).first()[0]
    last = last if last is not None else 0
    test, coming = last + 1 - AHEAD, last + 1
    starts = [test - AHEAD, test, coming]
    products = monthly.groupBy("product_key").agg(
        F.min("month").alias("first_month"),
        *[_units(s - w, s).alias(f"sum_{s}_{w}") for s in starts for w in WINDOWS],
        *[_units(m, m + 1).alias(f"units_{m}") for m in range(starts[0], coming)],
    ).where(F.col("first_month") < test)

    def window(start: int) -> Column:
        """The window whose forecasts for the months before ``start`` were best."""
        before = start - AHEAD
        missed = [sum((F.col(f"units_{m}") - _mean(before, w)) ** 2 for m in range(before, start))
                  for w in WINDOWS]
        known = F.col("first_month") < before
        return F.array_min(F.array(*[F.struct(
            F.coalesce(F.sum(F.when(known, e)), F.lit(0.0)), F.lit(w).alias("window"))
            for e, w in zip(missed, WINDOWS, strict=True)]))["window"]

    best = products.agg(window(test).alias("test_window"), window(coming).alias("coming_window"))

    def predicted(start: int, chosen: str) -> Column:
        choice = F.lit(None)
        for w in WINDOWS:
            choice = F.when(F.col(chosen) == w, _mean(start, w)).otherwise(choice)
        return choice

    rows = [F.struct(
        F.lit(m // 12).alias("year_num"), F.lit(m % 12 + 1).alias("month_num"),
        (F.col(f"units_{m}") if m < coming else F.lit(None)).cast("long").alias("actual_units"),
        (predicted(test, "test_window") if m < coming else predicted(coming, "coming_window"))
        .cast("double").alias("predicted_units")) for m in range(test, coming + AHEAD)]
    # ``best`` is one row.
    return products.crossJoin(F.broadcast(best)).select("product_key", F.inline(F.array(*rows)))


#: Days in a period of customer revenue, and the earlier periods a forecast looks back on.
PERIOD_DAYS, LOOK_BACK = 180, 4


def customer_value_forecast(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue of every customer in the last 180 days, as known and as predicted before them,
    and as predicted for the 180 days to come.

    The forecast is a straight line through a customer's mean revenue over the four
    periods before. Its slope and height are those that fit all customers best one
    period earlier, so sales in a period never change the forecasts for it.
    Customers first seen in the last 180 days have no test row.
    """
    sales = (fact.where("customer_key IS NOT NULL").select("customer_key", "date_key", "sale_total_price")
             .join(dates.select("date_key", "full_date"), "date_key"))
    last = sales.agg(F.max("full_date")).first()[0]
    # Period 0 is the latest, 1 the one before.
    period = F.floor(F.date_diff(F.lit(last).cast("date"), "full_date") / PERIOD_DAYS)
    revenue = [F.coalesce(F.sum(F.when(F.col("period") == k, F.col("sale_total_price"))), F.lit(0))
               .cast("double").alias(f"r{k}") for k in range(LOOK_BACK + 2)]
    customers = sales.withColumn("period", period).groupBy("customer_key").agg(
        F.max("period").alias("first_period"), *revenue)

    def before(k: int) -> Column:
        """Mean revenue over the periods before period ``k``."""
        return sum(F.col(f"r{i}") for i in range(k + 1, k + 1 + LOOK_BACK)) / LOOK_BACK

    def fitted(k: int, name: str) -> list[Column]:
        """The line that predicts period ``k`` best, flat where there is nothing to fit."""
        known = F.col("first_period") > k
        x, y = F.when(known, before(k)), F.when(known, F.col(f"r{k}"))
        slope = F.coalesce(F.regr_slope(y, x), F.lit(0.0))
        return [slope.alias(f"{name}_slope"),
                F.coalesce(F.avg(y) - slope * F.avg(x), F.lit(0.0)).alias(f"{name}_height")]

    # The lines are one row.
    lines = customers.agg(*fitted(1, "test"), *fitted(0, "next"))
    rows = F.array(
        F.when(F.col("first_period") > 0, F.struct(
            F.lit("test").alias("period"),
            (F.col("test_height") + F.col("test_slope") * before(0)).alias("predicted_revenue"),
            F.col("r0").alias("actual_revenue"))),
        F.struct(F.lit("next").alias("period"),
                 (F.col("next_height") + F.col("next_slope") * before(-1)).alias("predicted_revenue"),
                 F.lit(None).cast("double").alias("actual_revenue")))
    return customers.crossJoin(F.broadcast(lines)).select(
        "customer_key", F.inline(F.filter(rows, lambda r: r.isNotNull())))

"""Price elasticity of demand per product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import as_double, exact_sum, total_units
from starmart.plans.analytics import with_previous_period
from starmart.plans.enriched import Star, attach


def _change_pct(value: str, previous: str) -> Column:
    now, before = as_double(value), as_double(previous)
    return F.when(before != 0, 100 * (now - before) / before)


def category_price_elasticity(star: Star) -> DataFrame:
    """Monthly units and revenue-weighted unit price per product category, and their changes.

    Only dated lines with a product and a positive quantity and price count.
    Lines are summed per product and month before they meet the products.
    Changes are against the calendar month before; elasticity is the change in
    units over the change in price.
    """
    month = ["year_num", "month_num"]
    sold = star.fact.where("product_key IS NOT NULL AND sale_quantity > 0 AND sale_total_price > 0")
    products = sold.join(star.dates.select("date_key", *month), "date_key").groupBy(
        "product_key", *month).agg(total_units().alias("units"), exact_sum().alias("revenue"))
    revenue = as_double("revenue")
    # Ten exact places drop the noise of binary fractions before the one rounding.
    price = F.sum(revenue * revenue / F.col("units")) / as_double(F.sum("revenue"))
    months = attach(products, star.products, "product_key", ["product_category"]).groupBy(
        "product_category", *month).agg(
        F.sum("units").alias("total_units_sold"),
        F.round(price.cast("decimal(38,10)"), 4).cast("double").alias("avg_unit_price"))
    months = months.select(
        "*", (F.col("year_num") * 12 + F.col("month_num")).alias("_idx"),
        F.struct("total_units_sold", "avg_unit_price").alias("_own_values"))
    compared = with_previous_period(
        months, ["product_category"],
        [*month, "total_units_sold", "avg_unit_price", "_own_values"], "_own_values")
    return compared.select(
        "product_category", *month, "total_units_sold", "avg_unit_price",
        _change_pct("total_units_sold", "_prev.total_units_sold").alias("units_change_pct"),
        _change_pct("avg_unit_price", "_prev.avg_unit_price").alias("price_change_pct"),
    ).withColumn("price_elasticity", F.when(
        F.col("price_change_pct") != 0, F.col("units_change_pct") / F.col("price_change_pct")))

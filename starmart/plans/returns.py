"""Returned sales lines traced to the purchases they most likely undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.enriched import Star

DAY = ["customer_key", "product_key", "day"]


def returns_matched_to_purchases(star: Star) -> DataFrame:
    """Each returned line with the latest purchase of its customer and product up to its day.

    Purchases are first folded to the one with the largest sale key per customer,
    product and day. The window that carries the latest one forward therefore
    holds at most one row for each calendar day, however many lines a customer
    has. Returns without a date, a customer, a product or an earlier purchase
    keep their row with NULLs.
    """
    dates = star.dates.select("date_key", F.col("full_date").alias("day"))
    lines = star.fact.where("sale_quantity != 0").join(dates, "date_key", "left").select(
        "sale_key", *DAY, (F.col("sale_quantity") < 0).alias("returned"))
    days = lines.dropna(subset=DAY).groupBy(*DAY).agg(
        F.max(F.when(~F.col("returned"), F.col("sale_key"))).alias("bought"))
    so_far = Window.partitionBy("customer_key", "product_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(F.col("bought").isNotNull(), F.struct("bought", "day"))
    latest = days.select(*DAY, F.last(purchase, ignorenulls=True).over(so_far).alias("latest"))
    return lines.where("returned").join(latest, DAY, "left").select(
        F.col("sale_key").alias("return_sale_key"), "customer_key", "product_key",
        F.col("day").alias("return_date"), F.col("latest.bought").alias("purchase_sale_key"),
        F.date_diff("day", "latest.day").alias("days_to_return"))

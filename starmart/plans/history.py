"""Sales seen with what was true of their customer on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_DAY = ["customer_key", "sale_date"]


def sales_with_customer_at_sale_date(fact: DataFrame, dates: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored sale with its customer's version and country then, and the country now.

    The version is the latest that began on or before the sale, or the first one for
    older sales. The search for it meets one row per customer and day, not one per
    sale. Sales without a date, a customer or a history keep their row with NULLs.
    """
    version = F.struct("version", "customer_country")
    versions = history.select(F.col("sale_customer_id").alias("customer_key"),
                              F.col("valid_from").alias("sale_date"), version.alias("known"))
    ends = versions.groupBy("customer_key").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    sales = fact.select("sale_key", "customer_key", "date_key").join(
        dates.select("date_key", F.col("full_date").alias("sale_date")), "date_key", "left")
    asked = sales.dropna(subset=CUSTOMER_DAY).select(*CUSTOMER_DAY).distinct()
    days = versions.unionByName(asked, allowMissingColumns=True).groupBy(*CUSTOMER_DAY).agg(
        F.max("known").alias("known"))
    so_far = Window.partitionBy("customer_key").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    then = days.select(*CUSTOMER_DAY, F.max("known").over(so_far).alias("then"))
    found = F.when(F.col("sale_date").isNotNull(), F.coalesce("then", "first"))
    return (sales.join(then, CUSTOMER_DAY, "left").join(ends, "customer_key", "left")
            .withColumn("found", found)
            .select("sale_key", *CUSTOMER_DAY, F.col("found.version").alias("customer_version"),
                    F.col("found.customer_country").alias("country_at_sale"),
                    F.col("last.customer_country").alias("current_country")))

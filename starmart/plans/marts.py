"""Reporting marts over the star schema.

Shared measures: ``total_orders`` counts distinct sale ids, ``total_units_sold``
sums quantities, ``total_revenue`` is the exact sum of sale totals as double,
and means are rounded to 6 and then 2 places. NULL and unmatched keys form
groups of their own, so every fact row's revenue is counted.

Marts grouped by one dimension aggregate the fact by its key and join the
dimension to the (much smaller) aggregate; see :mod:`starmart.plans.enriched`.
Top-k cuts order measures NULLs last and break remaining ties by the smaller
key, a NULL key last, so results are reproducible.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import as_double, quotient_6_2, ratio_2dp
from starmart.operators.topk import top_k


class Sales(Protocol):
    """Sales that marts can be built from: a star, its joined rows or stored totals."""

    def totals(self, key: str, attributes: list[str]) -> DataFrame: ...

    def totals_by_date(self, parts: list[str]) -> DataFrame: ...

    def supplier_prices(self) -> DataFrame: ...


def _full_name(prefix: str) -> Column:
    return F.concat_ws(" ", F.col(f"{prefix}_first_name"), F.col(f"{prefix}_last_name"))


def _desc(*names: str) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def product_sales(star: Sales) -> DataFrame:
    """All product groups of the product marts, before any cut.

    The rating and review count are the product's own, so their mean and
    maximum over the product's fact rows are those values.
    """
    joined = star.totals("product_key", [
        "product_name", "product_category", "product_rating", "product_reviews"])
    return joined.select(
        "product_key", "product_name", "product_category", "total_orders",
        "total_units_sold", as_double("_revenue").alias("total_revenue"),
        quotient_6_2("product_rating", F.lit(1)).alias("avg_rating"),
        F.col("product_reviews").cast("long").alias("total_reviews"),
    )


def top_products_by_revenue(star: Sales, k: int = 10) -> DataFrame:
    return top_k(product_sales(star),
                 _desc("total_revenue", "total_units_sold")
                 + [F.col("product_key").asc_nulls_last()], k)


def top_products_by_units(star: Sales, k: int = 10) -> DataFrame:
    return top_k(product_sales(star),
                 _desc("total_units_sold", "total_revenue")
                 + [F.col("product_key").asc_nulls_last()], k)


def top_products_by_rating(star: Sales, k: int = 10) -> DataFrame:
    return top_k(product_sales(star),
                 _desc("avg_rating", "total_revenue")
                 + [F.col("product_key").asc_nulls_last()], k)


def best_customers(star: Sales, k: int = 10) -> DataFrame:
    joined = star.totals("customer_key", [
        "customer_first_name", "customer_last_name", "customer_country"])
    rows = joined.select(
        "customer_key", _full_name("customer").alias("customer_name"), "customer_country",
        "total_orders", as_double("_revenue").alias("total_revenue"),
        quotient_6_2("_revenue", "_priced_lines").alias("avg_check"),
    )
    return top_k(rows, _desc("total_revenue", "total_orders")
                 + [F.col("customer_key").asc_nulls_last()], k)


def seller_performance(star: Sales, k: int = 10) -> DataFrame:
    joined = star.totals("seller_key", ["seller_first_name", "seller_last_name", "seller_country"])
    rows = joined.select(
        "seller_key", _full_name("seller").alias("seller_name"), "seller_country",
        "total_orders", "total_units_sold", as_double("_revenue").alias("total_revenue"),
        quotient_6_2("_revenue", "_priced_lines").alias("avg_check"),
    )
    return top_k(rows, _desc("total_revenue", "total_orders")
                 + [F.col("seller_key").asc_nulls_last()], k)


def store_performance(star: Sales, k: int = 5) -> DataFrame:
    joined = star.totals("store_key", ["store_name", "store_city", "store_country"])
    rows = joined.select(
        "store_key", "store_name", "store_city", "store_country", "total_orders",
        as_double("_revenue").alias("total_revenue"),
        quotient_6_2("_revenue", "_priced_lines").alias("avg_check"),
    )
    return top_k(rows, _desc("total_revenue", "total_orders")
                 + [F.col("store_key").asc_nulls_last()], k)


def supplier_analysis(star: Sales, k: int = 5) -> DataFrame:
    """Top suppliers; the mean product price is weighted by sale lines."""
    totals = star.totals("supplier_key", ["supplier_name", "supplier_country"])
    priced = star.supplier_prices().withColumnRenamed("supplier_key", "_priced_key")
    joined = totals.join(priced, F.col("supplier_key").eqNullSafe(F.col("_priced_key")), "left")
    rows = joined.select(
        "supplier_key", "supplier_name", "supplier_country", "total_orders",
        as_double("_revenue").alias("total_revenue"),
        quotient_6_2("_price_sum", "_price_lines").alias("avg_product_price"),
        "total_units_sold",
    )
    return top_k(rows, _desc("total_revenue", "total_orders")
                 + [F.col("supplier_key").asc_nulls_last()], k)


def _trend(star: Sales, parts: list[str]) -> DataFrame:
    return star.totals_by_date(parts).select(
        *parts, "total_orders", "total_units_sold", as_double("_revenue").alias("total_revenue"),
        quotient_6_2("_revenue", "_priced_lines").alias("avg_order_value"))


def monthly_sales_trends(star: Sales) -> DataFrame:
    rows = _trend(star, ["year_num", "quarter_num", "month_num", "month_name"])
    return rows.orderBy(F.col("year_num").asc_nulls_first(), F.col("month_num").asc_nulls_first())


def yearly_sales_trends(star: Sales) -> DataFrame:
    rows = _trend(star, ["year_num"])
    return rows.orderBy(F.col("year_num").asc_nulls_first())


def product_review_metrics(star: Sales) -> DataFrame:
    """Per product: rating, reviews, units, orders, revenue, revenue per review."""
    joined = star.totals("product_key", ["product_name", "product_rating", "product_reviews"])
    return joined.select(
        "product_key", "product_name",
        quotient_6_2("product_rating", F.lit(1)).alias("product_rating"),
        F.col("product_reviews").cast("long").alias("product_reviews"),
        "total_units_sold", "total_orders", as_double("_revenue").alias("total_revenue"),
        ratio_2dp("_revenue", "product_reviews").alias("revenue_per_review"),
    )


def product_rating_insights(metrics: DataFrame) -> DataFrame:
    """The highest-rated row (even if unrated) and the lowest-rated rated row."""
    key = F.col("product_key").asc_nulls_last()
    highest = top_k(metrics, [F.col("product_rating").desc_nulls_last(), key], 1)
    lowest = top_k(metrics.where(F.col("product_rating").isNotNull()),
                   [F.col("product_rating").asc(), key], 1)
    return (highest.withColumn("rating_rank", F.lit("highest"))
            .unionByName(lowest.withColumn("rating_rank", F.lit("lowest"))))


def rating_sales_correlation(metrics: DataFrame) -> DataFrame:
    """Pearson correlation of rating with units and with revenue over rated products."""
    rated = metrics.where(F.col("product_rating").isNotNull())

    def pearson(x: str, y: str) -> Column:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs = F.when(both, F.col(x).cast("double"))
        ys = F.when(both, F.col(y).cast("double"))
        sd = F.stddev_pop(xs) * F.stddev_pop(ys)
        value = F.when((F.count(xs) >= 2) & (sd > 0), F.covar_pop(xs, ys) / sd)
        return F.round(value, 6)

    return rated.agg(
        F.count(F.lit(1)).alias("rated_products"),
        pearson("product_rating", "total_units_sold").alias("corr_rating_units"),
        pearson("product_rating", "total_revenue").alias("corr_rating_revenue"),
    )


def rating_sales_regression(metrics: DataFrame) -> DataFrame:
    """Least-squares line of units sold on rating, with the squared correlation."""
    x = F.col("product_rating").cast("double")
    y = F.col("total_units_sold").cast("double")
    rows = metrics.where(x.isNotNull() & y.isNotNull())
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return stats.select(
        "n", slope.alias("slope"),
        F.when(ok, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r_squared"),
    )


MARTS = {
    "top_products_by_revenue": top_products_by_revenue,
    "best_customers": best_customers,
    "monthly_sales_trends": monthly_sales_trends,
    "store_performance": store_performance,
    "supplier_analysis": supplier_analysis,
    "product_rating_insights": lambda star: product_rating_insights(product_review_metrics(star)),
}


#: The columns of the enriched sales that the marts use.
MART_INPUTS = [
    "source_sale_id", "customer_key", "product_key", "store_key", "supplier_key",
    "sale_quantity", "sale_total_price", "customer_first_name", "customer_last_name",
    "customer_country", "product_name", "product_category", "product_price", "product_rating",
    "product_reviews", "store_name", "store_city", "store_country", "supplier_name",
    "supplier_country", "year_num", "quarter_num", "month_num", "month_name",
]

#: Each mart's key columns, and the mart columns that may be NULL.
MART_KEYS = {
    "top_products_by_revenue": ["product_key"],
    "best_customers": ["customer_key"],
    "monthly_sales_trends": ["year_num", "month_num"],
    "store_performance": ["store_key"],
    "supplier_analysis": ["supplier_key"],
    "product_rating_insights": ["rating_rank"],
}
#: Types of the mart columns that aren't text.
MART_TYPES = {
    **dict.fromkeys(["product_key", "customer_key", "store_key", "supplier_key", "total_orders",
                     "total_units_sold", "total_reviews", "product_reviews"], "bigint"),
    **dict.fromkeys(["total_revenue", "avg_rating", "avg_check", "avg_order_value",
                     "avg_product_price", "product_rating", "revenue_per_review"], "double"),
    **dict.fromkeys(["year_num", "quarter_num", "month_num"], "int"),
}
OPTIONAL_MART_COLUMNS = [
    "product_name", "product_category", "customer_name", "customer_country", "month_name",
    "store_name", "store_city", "store_country", "supplier_name", "supplier_country",
    "avg_rating", "total_reviews", "avg_product_price", "product_rating", "product_reviews",
    "revenue_per_review",
]


def build_marts(star: Sales) -> dict[str, DataFrame]:
    """The six reporting marts, keyed by their table names."""
    return {name: build(star) for name, build in MARTS.items()}

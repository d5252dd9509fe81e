"""The star schema: six dimensions and the sales fact, built from staging rows.

Natural-key dimensions (customers, sellers, products) keep one surviving row
per source id; tuple dimensions (stores, suppliers) number their distinct
attribute tuples densely; the date dimension holds the sale dates that occur.
The fact keeps every staging row and gets a dense, reproducible sale key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleaning import date_key, month_name
from starmart.model import (
    CUSTOMERS, DATES, FACT_COLUMNS, PRODUCTS, SELLERS, STORES, SUPPLIERS, DimensionSpec,
)
from starmart.operators.dedup import distinct_rows, first_row_per_key
from starmart.operators.lookup import NULL_SAFE, lookup_key
from starmart.operators.sequence import sequence_number

# Order that decides which row of a source id survives: the sale id first,
# then the dimension's columns after its key.
SURVIVOR_LEAD = ["sale_id"]


def natural_key_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-NULL source id; the key equals the id.

    The surviving row is the first in ascending order of ``sale_id`` and then
    the dimension's attribute columns, NULLs first, strings by code point.
    """
    survivors = first_row_per_key(staging, spec.source_id, SURVIVOR_LEAD + spec.attributes,
                                  columns=spec.attributes)
    return survivors.select(F.col(spec.source_id).alias(spec.key), spec.source_id,
                            *spec.attributes)


def tuple_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute tuples (NULL equal to NULL) numbered 1..N in attribute order."""
    tuples = distinct_rows(staging, spec.attributes)
    numbered = sequence_number(tuples, spec.attributes, spec.key, distinct_order=True)
    return numbered.select(spec.key, *spec.attributes)


def dim_customers(staging: DataFrame) -> DataFrame:
    return natural_key_dimension(staging, CUSTOMERS)


def dim_sellers(staging: DataFrame) -> DataFrame:
    return natural_key_dimension(staging, SELLERS)


def dim_products(staging: DataFrame) -> DataFrame:
    return natural_key_dimension(staging, PRODUCTS)


def dim_stores(staging: DataFrame) -> DataFrame:
    return tuple_dimension(staging, STORES)


def dim_suppliers(staging: DataFrame) -> DataFrame:
    return tuple_dimension(staging, SUPPLIERS)


def dim_dates(staging: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """One row per distinct non-NULL sale date with its calendar parts."""
    d = F.col("full_date")
    days = staging.select(F.col(date_column).alias("full_date")).where(d.isNotNull()).distinct()
    return days.select(
        date_key(d).alias("date_key"), d,
        F.dayofmonth(d).alias("day_num"), F.month(d).alias("month_num"),
        month_name(d).alias("month_name"), F.quarter(d).alias("quarter_num"),
        F.year(d).alias("year_num"),
    )


def fact_rows(staging: DataFrame, stores: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Fact rows without the sale key: keys, measures, one per staging row.

    Store and supplier keys are looked up by all seven attributes with NULL
    equal to NULL, so a dimension built from the same staging resolves every
    row exactly once.
    """
    rows = staging.select(
        F.col("sale_id").alias("source_sale_id"),
        date_key("sale_date").alias("date_key"),
        F.col("sale_customer_id").alias("customer_key"),
        F.col("sale_seller_id").alias("seller_key"),
        F.col("sale_product_id").alias("product_key"),
        *STORES.attributes, *SUPPLIERS.attributes,
        "sale_quantity", "sale_total_price",
    )
    rows = lookup_key(rows, stores, STORES.key, STORES.attributes, NULL_SAFE)
    rows = lookup_key(rows, suppliers, SUPPLIERS.key, SUPPLIERS.attributes, NULL_SAFE)
    return rows.select(*FACT_COLUMNS[1:])


def number_fact(rows: DataFrame, start: int = 1) -> DataFrame:
    """Add ``sale_key`` numbering rows from ``start`` in the order of all nine columns."""
    numbered = sequence_number(rows, FACT_COLUMNS[1:], "sale_key", start=start)
    return numbered.select(*FACT_COLUMNS)


def fact_sales(staging: DataFrame, stores: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The sales fact: one row per staging row, numbered 1..N."""
    return number_fact(fact_rows(staging, stores, suppliers))


def build_dimensions(staging: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions keyed by their table names."""
    return {
        CUSTOMERS.name: dim_customers(staging),
        SELLERS.name: dim_sellers(staging),
        PRODUCTS.name: dim_products(staging),
        STORES.name: dim_stores(staging),
        SUPPLIERS.name: dim_suppliers(staging),
        DATES.name: dim_dates(staging),
    }

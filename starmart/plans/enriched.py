"""The stored star as one object, and the fact joined to its dimensions.

Marts that group by one dimension's attributes aggregate the fact by that
dimension's key first and attach the attributes afterwards: the key is
unique in its dimension, so the groups are the same, and only one row per key
(not one per sale line) meets the dimension in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import sales_measures
from starmart.model import BUILT_STAR, FACT_COLUMNS, STORED_STAR, StarNames
from starmart.sources.tables import read_table


@dataclass
class Star:
    """The seven tables of a star schema."""

    fact: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    stores: DataFrame
    suppliers: DataFrame
    dates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, names: StarNames = STORED_STAR) -> "Star":
        """Read the seven Parquet tables ``{folder}/{name}.parquet``."""
        def r(name: str) -> DataFrame:
            return read_table(spark, folder, name)
        return cls(r(names.fact), r(names.customers), r(names.sellers), r(names.products),
                   r(names.stores), r(names.suppliers), r(names.dates))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], names: StarNames = BUILT_STAR
                    ) -> "Star":
        return cls(tables[names.fact], tables[names.customers], tables[names.sellers],
                   tables[names.products], tables[names.stores], tables[names.suppliers],
                   tables[names.dates])

    def dimension(self, key: str) -> DataFrame:
        """The dimension that a fact column refers to."""
        return {"customer_key": self.customers, "seller_key": self.sellers,
                "product_key": self.products, "store_key": self.stores,
                "supplier_key": self.suppliers, "date_key": self.dates}[key]

    def totals(self, key: str, attributes: list[str]) -> DataFrame:
        """The sales measures per key, with attributes of the key's dimension."""
        return attach(self.fact.groupBy(key).agg(*sales_measures()), self.dimension(key), key,
                      attributes)

    def totals_by_date(self, parts: list[str]) -> DataFrame:
        """The sales measures per calendar columns of the date (NULL when unmatched)."""
        return attach(self.fact, self.dates, "date_key", parts).groupBy(*parts).agg(
            *sales_measures())

    def supplier_prices(self) -> DataFrame:
        """Per supplier: the sum of its sold products' prices and the lines that have one.

        Lines are first counted per supplier and product, and only those counts
        meet the product dimension for the price.
        """
        return price_totals(supplier_product_lines(self.fact), self.products)

    def tables(self, names: StarNames = STORED_STAR) -> dict[str, DataFrame]:
        return {
            names.fact: self.fact, names.customers: self.customers,
            names.sellers: self.sellers, names.products: self.products,
            names.stores: self.stores, names.suppliers: self.suppliers,
            names.dates: self.dates,
        }


@dataclass
class JoinedSales:
    """Enriched sales rows, stored once and used by several marts in place of the star.

    A key's attributes are the same on all of its rows, so grouping by them, too,
    makes the same groups and keeps the aggregation hashed.
    """

    rows: DataFrame

    def totals(self, key: str, attributes: list[str]) -> DataFrame:
        return self.rows.groupBy(key, *attributes).agg(*sales_measures())

    def totals_by_date(self, parts: list[str]) -> DataFrame:
        return self.rows.groupBy(*parts).agg(*sales_measures())

    def supplier_prices(self) -> DataFrame:
        return self.rows.groupBy("supplier_key").agg(
            F.sum("product_price").alias("_price_sum"),
            F.count("product_price").alias("_price_lines"))


def enriched_sales(star: Star) -> DataFrame:
    """Every fact row once with the attributes of all six dimensions.

    Each join is a left equi-join on a key unique in its dimension, so no fact
    row is lost or repeated. The join strategy is left to the optimizer:
    small dimensions are broadcast by their measured size, large ones are
    shuffled. ``customer_name`` and ``seller_name`` join first and last names
    with a space, skipping NULL parts, so two NULLs give ''.
    """
    customers = star.customers.drop("sale_customer_id")
    sellers = star.sellers.drop("sale_seller_id")
    products = star.products.drop("sale_product_id")
    df = (
        star.fact
        .join(customers, "customer_key", "left")
        .join(sellers, "seller_key", "left")
        .join(products, "product_key", "left")
        .join(star.stores, "store_key", "left")
        .join(star.suppliers, "supplier_key", "left")
        .join(star.dates, "date_key", "left")
    )
    df = df.withColumns({
        "customer_name": F.concat_ws(" ", "customer_first_name", "customer_last_name"),
        "seller_name": F.concat_ws(" ", "seller_first_name", "seller_last_name"),
    })
    attributes = [c for d in (customers, sellers, products, star.stores, star.suppliers,
                              star.dates) for c in d.columns[1:]]
    return df.select(*FACT_COLUMNS, *attributes, "customer_name", "seller_name")


def attach(aggregated: DataFrame, dimension: DataFrame, key: str, columns: list) -> DataFrame:
    """Left-join ``columns`` of ``dimension`` onto per-key aggregates.

    A NULL key or a key missing from the dimension keeps its row with NULL
    attributes.
    """
    dim = dimension.select(key, *columns)
    return aggregated.join(dim, key, "left")


def supplier_product_lines(fact: DataFrame) -> DataFrame:
    """How many sale lines each supplier has of each product."""
    return fact.groupBy("supplier_key", "product_key").agg(F.count(F.lit(1)).alias("_lines"))


def price_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier: the sum of its lines' product prices and the lines that have one."""
    return attach(lines, products, "product_key", ["product_price"]).groupBy("supplier_key").agg(
        F.sum(F.col("product_price") * F.col("_lines")).alias("_price_sum"),
        F.sum(F.when(F.col("product_price").isNotNull(), F.col("_lines"))).alias("_price_lines"))

"""Marts brought up to date from stored totals, at the cost of the new sales.

The store keeps, beside the marts, three small tables of sums over all sales
counted so far. New sales are summed up in the same way and added. Sums of
amounts may always be added; numbers of distinct orders may be because a sale id
that the fact holds is never appended again. Names, prices and dates aren't part
of the sums but joined to them, so that changes in the dimensions show.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import WIDE_MONEY, exact_sum, sales_measures
from starmart.plans import marts
from starmart.plans.enriched import Star, attach, price_totals, supplier_product_lines
from starmart.plans.incremental import merge_feed
from starmart.plans.pipelines import validate_marts, with_declared_types
from starmart.sources.tables import Draft, TableStore

#: The tables of sums and the columns that each is grouped by.
TOTALS = {
    "sales_by_key": ["key_name", "key"],
    "orders_by_dates": ["dates"],
    "lines_by_supplier_product": ["supplier_key", "product_key"],
}
SUMMED_KEYS = ["customer_key", "product_key", "store_key", "supplier_key", "date_key"]
MEASURES = ["total_orders", "total_units_sold", "_revenue", "_priced_lines"]


def sum_up(sales: DataFrame) -> dict[str, DataFrame]:
    """The tables of sums over some fact rows.

    An order may have lines on several dates and would count once for each of them, so
    orders are also counted by the set of their dates; most sets are a single date.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("long").alias("key"))
                     for k in SUMMED_KEYS])
    by_key = sales.select("*", F.inline(keys)).groupBy("key_name", "key").agg(
        *sales_measures(), F.max("sale_key").alias("last_sale_key"))
    dates = F.sort_array(F.collect_set(F.struct("date_key"))).alias("dates")
    orders = sales.where("source_sale_id IS NOT NULL").groupBy("source_sale_id").agg(dates)
    return {
        "sales_by_key": by_key.withColumn("_revenue", F.col("_revenue").cast(WIDE_MONEY)),
        "orders_by_dates": orders.groupBy("dates").agg(F.count(F.lit(1)).alias("total_orders")),
        "lines_by_supplier_product": supplier_product_lines(sales),
    }


def add_up(counted: DataFrame, new: DataFrame, groups: list[str]) -> DataFrame:
    """One table of sums from two that count different sales."""
    sums = [(F.max(name) if name == "last_sale_key" else F.sum(name)).cast(kind).alias(name)
            for name, kind in new.dtypes if name not in groups]
    return counted.unionByName(new).groupBy(*groups).agg(*sums)


def update_totals(fact: DataFrame, new: DataFrame, store: TableStore, draft: Draft
                  ) -> dict[str, DataFrame]:
    """The stored sums with all sales that they don't count yet.

    Those are the ``new`` ones and any that other loads appended to ``fact`` after the last
    counted sale key. The first run counts the whole fact. Without such sales nothing is written.
    """
    if not all(map(store.exists, TOTALS)):
        return {name: draft.write(df, name, sort_by=TOTALS[name])
                for name, df in sum_up(fact.unionByName(new)).items()}
    counted = {name: store.read(name) for name in TOTALS}
    last = counted["sales_by_key"].agg(F.max("last_sale_key")).first()[0]
    sales = (fact if last is None else fact.where(F.col("sale_key") > last)).unionByName(new)
    if sales.isEmpty():
        return counted
    return {name: draft.write(add_up(counted[name], df, TOTALS[name]), name, sort_by=TOTALS[name])
            for name, df in sum_up(sales).items()}


@dataclass
class SummedSales:
    """Stored sums and the current dimensions, used by the marts in place of the star."""

    star: Star
    tables: dict[str, DataFrame]

    def _by(self, key: str) -> DataFrame:
        kind = self.star.dimension(key).schema[key].dataType
        return self.tables["sales_by_key"].where(F.col("key_name") == key).select(
            F.col("key").cast(kind).alias(key), *MEASURES)

    def totals(self, key: str, attributes: list[str]) -> DataFrame:
        return attach(self._by(key), self.star.dimension(key), key, attributes)

    def totals_by_date(self, parts: list[str]) -> DataFrame:
        """Amounts from the sums per date; each set of dates counts its orders once per group."""
        amounts = attach(self._by("date_key"), self.star.dates, "date_key", parts).select(
            *parts, F.lit(0).cast("long").alias("total_orders"), *MEASURES[1:])
        each = self.tables["orders_by_dates"].select("*", F.inline("dates"))
        orders = attach(each, self.star.dates, "date_key", parts).groupBy("dates", *parts).agg(
            F.max("total_orders").alias("total_orders")).drop("dates")
        return amounts.unionByName(orders, allowMissingColumns=True).groupBy(*parts).agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_units_sold").alias("total_units_sold"),
            exact_sum("_revenue").alias("_revenue"), F.sum("_priced_lines").alias("_priced_lines"))

    def supplier_prices(self) -> DataFrame:
        return price_totals(self.tables["lines_by_supplier_product"], self.star.products)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def refresh_marts(stored: Star, staging: DataFrame, store: TableStore, fact_path: str
                  ) -> dict[str, DataFrame]:
    """Fold a feed into the stored star, update the six marts and publish all in one step.

    The marts equal those of a full load from the merged star. A mart is written only if a
    row of it changes, so the same feed again writes nothing. The stored fact may only have
    been appended to or rewritten with the same rows since the last run.
    """
    draft = store.draft()
    _, merged = merge_feed(stored, staging, draft, fact_path)
    totals = update_totals(stored.fact, merged.fact, store, draft)
    tables = {}
    for name, df in marts.build_marts(SummedSales(merged, totals)).items():
        built = with_declared_types(df, marts.MART_TYPES).checkpoint()
        if store.exists(name) and _same_rows(built, store.read(name)):
            tables[name] = store.read(name)
        else:
            tables[name] = draft.write(built, name, sort_by=marts.MART_KEYS[name])
    validate_marts(tables)
    draft.publish()
    return tables


def mart_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """The key, orders and revenue of every row of the marts; a month's key is like 202403."""
    entries = None
    for name, df in tables.items():
        key = next((c for c in df.columns if c.endswith("_key")), None)
        rows = df.select(
            F.lit(name).alias("mart_name"),
            (F.col(key) if key else F.col("year_num") * 100 + F.col("month_num")).cast("long")
            .alias("entry_key"),
            (F.col("rating_rank") if "rating_rank" in df.columns else F.lit(None)).cast("string")
            .alias("rating_rank"),
            "total_orders", "total_revenue")
        entries = rows if entries is None else entries.unionByName(rows)
    return entries

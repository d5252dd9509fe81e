"""Checks on loaded tables: row counts, key integrity, conservation, feed quality."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import (
    CUSTOMERS, PRODUCTS, SELLERS, STORES, SUPPLIERS, StarNames,
)
from starmart.plans.enriched import Star
from starmart.plans.marts import MART_KEYS, OPTIONAL_MART_COLUMNS


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name"
               ) -> DataFrame:
    """One row per table: its name and exact row count (a union of global counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(name_column), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per mart: its rows, repeated keys and missing required values; passed without either."""
    parts = []
    for name, df in tables.items():
        required = [F.col(c).isNull().cast("long") for c in df.columns
                    if c not in OPTIONAL_MART_COLUMNS]
        per_key = df.groupBy(*MART_KEYS[name]).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum(sum(required, F.lit(0))).alias("_nulls"))
        parts.append(per_key.agg(
            F.lit(name).alias("mart_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).alias("required_nulls")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.expr("repeated_keys = 0 AND required_nulls = 0"))


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: its type, the table's rows, and how many are NULL in it."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                                   F.col(c).alias("null_count")) for c, t in df.dtypes])
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count",
                                   F.inline(cells)))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "data_type", "row_count", "null_count")


def primary_key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: total rows, NULL keys, repeated key values and rows beyond the first.

    Counts per key value are a map-side-combined aggregate, so a repeated
    value never gathers its rows in one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.count(F.when(k.isNotNull() & (F.col("_n") > 1), F.lit(1))).alias(
            "duplicate_key_values"),
        F.coalesce(F.sum(F.when(k.isNotNull() & (F.col("_n") > 1), F.col("_n") - 1)),
                   F.lit(0)).cast("long").alias("excess_rows"),
    )
    return stats.select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "total_rows",
        "null_keys", "duplicate_key_values", "excess_rows",
        ((F.col("null_keys") == 0) & (F.col("duplicate_key_values") == 0)).alias("passed"))


def star_primary_keys(star: Star, names: StarNames) -> list[tuple[str, DataFrame, str]]:
    return [
        (names.fact, star.fact, "sale_key"),
        (names.customers, star.customers, CUSTOMERS.key),
        (names.sellers, star.sellers, SELLERS.key),
        (names.products, star.products, PRODUCTS.key),
        (names.stores, star.stores, STORES.key),
        (names.suppliers, star.suppliers, SUPPLIERS.key),
        (names.dates, star.dates, "date_key"),
    ]


def check_primary_keys(star: Star, names: StarNames) -> DataFrame:
    checks = [primary_key_check(df, t, k) for t, df, k in star_primary_keys(star, names)]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def foreign_key_check(fact: DataFrame, column: str, dimension: DataFrame, dim_name: str,
                      dim_key: str | None = None) -> DataFrame:
    """One row: NULL fact keys, orphan rows and distinct orphan keys for one foreign key.

    Fact rows are first counted per key value, so the anti join meets one row
    per distinct key rather than one per sale line.
    """
    dim_key = dim_key or column
    per_key = fact.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    present = per_key.where(F.col(column).isNotNull())
    keys = dimension.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull())
    orphans = present.join(keys, column, "left_anti")
    nulls = per_key.where(F.col(column).isNull()).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("null_rows"))
    orphan_stats = orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"))
    return nulls.crossJoin(orphan_stats).select(
        F.lit(column).alias("fk_column"), F.lit(dim_name).alias("dimension"),
        "null_rows", "orphan_rows", "orphan_keys",
        (F.col("orphan_rows") == 0).alias("passed"))


def star_foreign_keys(star: Star, names: StarNames) -> list[tuple[str, DataFrame, str]]:
    return [
        ("date_key", star.dates, names.dates),
        ("customer_key", star.customers, names.customers),
        ("seller_key", star.sellers, names.sellers),
        ("product_key", star.products, names.products),
        ("store_key", star.stores, names.stores),
        ("supplier_key", star.suppliers, names.suppliers),
    ]


def check_foreign_keys(star: Star, names: StarNames) -> DataFrame:
    checks = [foreign_key_check(star.fact, c, dim, name)
              for c, dim, name in star_foreign_keys(star, names)]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def reconcile_load(feed: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Conservation of rows, units and revenue from feed to staging to fact.

    Each side is one global aggregate row; the six checks compare them.
    """
    money = T.DecimalType(38, 2)
    f = feed.agg(F.count(F.lit(1)).alias("feed_rows"))
    s = staging.agg(F.count(F.lit(1)).alias("staging_rows"),
                    F.sum("sale_quantity").alias("staging_qty"),
                    F.sum("sale_total_price").alias("staging_rev"))
    t = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("sale_quantity").alias("fact_qty"),
                 F.sum("sale_total_price").alias("fact_rev"),
                 F.count(F.when(F.col("store_key").isNull(), 1)).alias("null_store"),
                 F.count(F.when(F.col("supplier_key").isNull(), 1)).alias("null_supplier"))
    both = f.crossJoin(s).crossJoin(t)

    def check(name: str, left: Column, right: Column) -> Column:
        lv, rv = left.cast(money), right.cast(money)
        return F.struct(F.lit(name).alias("check_name"), lv.alias("left_value"),
                        rv.alias("right_value"), lv.eqNullSafe(rv).alias("passed"))

    checks = F.array(
        check("feed_vs_staging_rows", F.col("feed_rows"), F.col("staging_rows")),
        check("staging_vs_fact_rows", F.col("staging_rows"), F.col("fact_rows")),
        check("staging_vs_fact_quantity", F.col("staging_qty"), F.col("fact_qty")),
        check("staging_vs_fact_revenue", F.col("staging_rev"), F.col("fact_rev")),
        check("fact_null_store_key", F.col("null_store"), F.lit(0)),
        check("fact_null_supplier_key", F.col("null_supplier"), F.lit(0)),
    )
    return both.select(F.inline(checks))


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """NULL, blank and exact distinct counts of every column, one row per column.

    All counts come from one pass: per-column NULL and blank counts in one
    global aggregate, and distinct values from (column index, value) pairs
    de-duplicated by a shuffle on the pair, never one column per task.
    """
    names = {T.LongType(): "bigint", T.IntegerType(): "int", T.DoubleType(): "double",
             T.StringType(): "string"}
    fields = feed.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"b{i}"))
    counts = feed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(f.name).alias("column_name"),
                 F.lit(names.get(f.dataType, f.dataType.simpleString())).alias("data_type"),
                 F.col(f"n{i}").alias("null_count"),
                 (F.col(f"b{i}") if isinstance(f.dataType, T.StringType) else F.lit(0))
                 .cast("long").alias("blank_count"))
        for i, f in enumerate(fields)])
    per_column = counts.select(F.inline(rows))
    # Values compared as stored: strings as they are; numbers by their value,
    # written in a canonical text form of their own type.
    def canonical(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    values = feed.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), canonical(f).alias("v"))
        for i, f in enumerate(fields)])).alias("p")).select("p.idx", "p.v")
    distinct = (values.where(F.col("v").isNotNull()).distinct()
                .groupBy("idx").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (per_column.join(distinct, "idx", "left")
            .select("column_name", "data_type", "null_count", "blank_count",
                    F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))

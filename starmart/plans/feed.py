"""Analyses and checks of the flat sales feed and its staging rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleaning import clean_text
from starmart.model import (
    CUSTOMERS, DATE_COLUMNS, MONEY_COLUMNS, PRODUCTS, RATING_COLUMNS, SELLERS, STAGING_NAMES,
    STORES, SUPPLIERS,
)
from starmart.operators.dedup import distinct_rows
from starmart.operators.lookup import CONCAT, PLAIN, lookup_key
from starmart.operators.sequence import previous_row


def dedup_feed_rows(feed: DataFrame) -> DataFrame:
    """Each distinct feed row once, all columns as stored, in staging column order."""
    order = ["id" if c == "sale_id" else c for c in STAGING_NAMES]
    return distinct_rows(feed, order)


def conflicting_entity_attributes(staging: DataFrame) -> DataFrame:
    """Ids of customers, sellers and products whose rows carry two or more attribute tuples.

    Rows are reduced to distinct (id, tuple) pairs with their row counts, so a
    popular id shuffles one row per variant rather than one per sale line.
    """
    parts = []
    for entity, spec in (("customer", CUSTOMERS), ("seller", SELLERS), ("product", PRODUCTS)):
        rows = staging.where(F.col(spec.source_id).isNotNull())
        variants = rows.groupBy(spec.source_id, *spec.attributes).agg(
            F.count(F.lit(1)).alias("_n"))
        per_id = variants.groupBy(spec.source_id).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
        parts.append(per_id.where(F.col("variants") >= 2).select(
            F.lit(entity).alias("entity"), F.col(spec.source_id).alias("entity_id"),
            "variants", F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tests a feed row must pass to become a complete fact row: label and column.
UNUSABLE_CHECKS = [
    ("null_sale_id", "sale_id"), ("bad_sale_date", "sale_date"),
    ("null_customer_id", "sale_customer_id"), ("null_seller_id", "sale_seller_id"),
    ("null_product_id", "sale_product_id"), ("null_quantity", "sale_quantity"),
    ("null_total", "sale_total_price"),
]


def quarantine_unusable_sales(feed: DataFrame, staging_columns: dict) -> DataFrame:
    """Feed rows failing any completeness test, with every failed test's label."""
    cleaned = {name: staging_columns[name] for _, name in UNUSABLE_CHECKS}
    rows = feed.select(F.col("sale_date").alias("raw_sale_date"),
                       *[v.alias(f"_c_{k}") for k, v in cleaned.items()],
                       F.col("id").alias("sale_id"), "sale_customer_id", "sale_seller_id",
                       "sale_product_id")
    labels = F.array(*[F.when(F.col(f"_c_{c}").isNull(), F.lit(label))
                       for label, c in UNUSABLE_CHECKS])
    reasons = F.filter(labels, lambda x: x.isNotNull())
    return (rows.select("sale_id", "raw_sale_date", "sale_customer_id", "sale_seller_id",
                        "sale_product_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def store_lookup_concat_key(staging: DataFrame, stores: DataFrame) -> DataFrame:
    """Store keys looked up by the six-part text key without state; a row matching
    several stores appears once per match."""
    six = [c for c in STORES.attributes if c != "store_state"]
    rows = staging.select("sale_id", *STORES.attributes, "sale_total_price")
    keyed = lookup_key(rows, stores, STORES.key, six, CONCAT)
    return keyed.select("sale_id", "store_name", "store_state", "store_key",
                        "sale_total_price")


def supplier_lookup_plain_equality(staging: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier keys looked up by plain equality: any NULL attribute loses the key."""
    rows = staging.select("sale_id", *SUPPLIERS.attributes)
    keyed = lookup_key(rows, suppliers, SUPPLIERS.key, SUPPLIERS.attributes, PLAIN)
    return keyed.select("sale_id", "supplier_name", "supplier_phone", "supplier_key")


def stores_differing_only_by_state(staging: DataFrame) -> DataFrame:
    """Store tuples equal except for state, grouped, with their states and sale lines."""
    six = [c for c in STORES.attributes if c != "store_state"]
    tuples = staging.groupBy(*STORES.attributes).agg(F.count(F.lit(1)).alias("_n"))
    groups = tuples.groupBy(*six).agg(
        F.count(F.lit(1)).alias("_tuples"),
        F.sort_array(F.collect_list(F.struct("store_state"))).alias("_states"),
        F.sum("_n").alias("sale_lines"))
    return groups.where(F.col("_tuples") >= 2).select(
        *six, F.transform("_states", lambda s: s["store_state"]).alias("states"),
        F.col("sale_lines").cast("long"))


def price_change_history(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("sale_product_id").isNotNull()
                         & F.col("product_price").isNotNull() & F.col("sale_date").isNotNull())
    return rows.groupBy("sale_product_id", "product_price").agg(
        F.min("sale_date").alias("first_seen"), F.max("sale_date").alias("last_seen"),
        F.count(F.lit(1)).alias("sale_lines"))


# Customer attributes whose changes open a new history version.
TRACKED_CUSTOMER_ATTRIBUTES = ["customer_first_name", "customer_last_name", "customer_email",
                               "customer_country", "customer_postal_code"]


def customer_history_scd2(staging: DataFrame) -> DataFrame:
    """Type-2 versions of each customer's tracked attributes over sale dates.

    A version starts at a customer's first row and wherever the tuple differs
    from the previous row's. The previous row is found within a customer's day or
    at the end of the last one before, version numbers come from daily counts plus offsets, and
    the end of a version from the next version by an equi-join, so a customer
    with many rows is spread over many tasks.
    """
    from starmart.operators.sequence import running_totals

    cols = TRACKED_CUSTOMER_ATTRIBUTES
    rows = staging.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()
                         ).select("sale_customer_id", "sale_date", "sale_id", *cols)
    order = [F.col(c).asc_nulls_first() for c in ["sale_date", "sale_id", *cols]]
    day = F.col("sale_date")
    prev = previous_row(rows, ["sale_customer_id"], order, cols, slices=day)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = prev.withColumn("_start", (~F.col("prev_exists") | ~same).cast("int")).where(
        F.col("_start") == 1)
    versions = running_totals(starts.select("sale_customer_id", "sale_date", "sale_id", *cols),
                              ["sale_customer_id"], order, {"version": F.lit(1)}, slices=day)
    versions = versions.select("sale_customer_id", F.col("version").cast("int"), *cols,
                               F.col("sale_date").alias("valid_from"))
    nxt = versions.select("sale_customer_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, ["sale_customer_id", "version"], "left")
    return out.select("sale_customer_id", "version", *cols, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def values_lost_in_staging(feed: DataFrame, staged: dict[str, Column]) -> DataFrame:
    """Every distinct date or amount that the feed has and cleaning turns into NULL.

    ``staged`` holds the cleaned expression of each column. Returns the column's
    name, the feed's text (dates) or number (amounts), and the rows that hold it.
    """
    lost = []
    for name in [*DATE_COLUMNS, *MONEY_COLUMNS, *RATING_COLUMNS]:
        is_date = name in DATE_COLUMNS
        given = clean_text(name) if is_date else F.col(name)
        lost.append(F.when(given.isNotNull() & staged[name].isNull(), F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if is_date else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if is_date else F.col(name)).cast("double").alias("number_value"))))
    return (feed.select(F.explode(F.array_compact(F.array(*lost))).alias("lost"))
            .groupBy("lost.column_name", "lost.text_value", "lost.number_value")
            .agg(F.count(F.lit(1)).alias("row_count")))

"""Incremental changes to a stored star: merges, appends and partitioned exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import FACT_COLUMNS, PRODUCTS, STORES, DimensionSpec
from starmart.operators.sequence import sequence_number
from starmart.plans import star
from starmart.sources.tables import TableStore


def upsert_dimension(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge by key: incoming rows replace stored rows whole; other stored rows stay.

    An anti join on the key and a union; applying the same incoming rows
    again gives the same result.
    """
    kept = stored.join(incoming.select(key), key, "left_anti")
    return incoming.select(*stored.columns).unionByName(kept)


def upsert_products(stored: DataFrame, staging: DataFrame) -> DataFrame:
    return upsert_dimension(stored, star.dim_products(staging).select(*stored.columns),
                            PRODUCTS.key)


def _max_key(df: DataFrame, key: str) -> int:
    """Largest key of a table (0 when empty): one scalar brought to the driver."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def _null_safe_anti(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns])
    cond = None
    for c in columns:
        part = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(r, cond, "left_anti")


def new_tuple_rows(stored: DataFrame, staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Feed tuples of a dimension equal to no stored row, keyed after the largest stored key."""
    tuples = staging.select(*spec.attributes).distinct()
    fresh = _null_safe_anti(tuples, stored, spec.attributes)
    return sequence_number(fresh, spec.attributes, spec.key, start=_max_key(stored, spec.key) + 1,
                           distinct_order=True).select(spec.key, *spec.attributes)


def merge_stores(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Every stored store row unchanged, plus the new tuples of the feed."""
    return stored.select(*STORES.columns).unionByName(new_tuple_rows(stored, staging, STORES))


def new_fact_rows(staging: DataFrame, fact: DataFrame, stores: DataFrame,
                  suppliers: DataFrame) -> DataFrame:
    """Fact rows of the feed whose sale id is not in ``fact``, numbered after its largest key.

    Store and supplier keys come from the stored dimensions (NULL when no row
    is equal on all seven attributes). Rows are dropped by a left anti join
    on the sale id, so running again against the appended fact adds nothing.
    """
    rows = star.fact_rows(staging, stores, suppliers).where(
        F.col("source_sale_id").isNotNull())
    known = fact.select("source_sale_id").where(F.col("source_sale_id").isNotNull())
    fresh = rows.join(known, "source_sale_id", "left_anti")
    return star.number_fact(fresh, start=_max_key(fact, "sale_key") + 1).select(*FACT_COLUMNS)


def fact_with_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with the year and month of their date (NULL when unmatched)."""
    return fact.join(dates.select("date_key", "year_num", "month_num"), "date_key", "left") \
        .select(*FACT_COLUMNS, "year_num", "month_num")


def partition_report(written: DataFrame) -> DataFrame:
    """Rows and exact revenue per (year_num, month_num) partition of a written fact."""
    return written.groupBy("year_num", "month_num").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sale_total_price").cast("double").alias("total_revenue"))


def append_fact(store: TableStore, fact: DataFrame, base: str, staging: DataFrame,
                stores: DataFrame, suppliers: DataFrame, name: str = "wh_fact_sales") -> DataFrame:
    """Append the new fact rows of ``staging`` to the fact table ``name``, now ``fact``.

    The first run leaves the stored fact at ``base`` and makes it the table's first part.

    All new rows become visible in one step, so a run that stops halfway adds
    nothing, and running again finds the sale ids and adds nothing twice.
    Returns the appended rows as written.
    """
    draft = store.draft()
    added = draft.append(new_fact_rows(staging, fact, stores, suppliers), name, base)
    draft.publish()
    return added

"""Folding a new sales feed into a whole stored star in one step.

Each dimension is merged by finding the few rows that are new or changed; only a
dimension that has some is written again, and the fact only gains its new rows.
Everything is checked before it is published together.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import (
    CUSTOMERS, DATES, PRODUCTS, SELLERS, STORED_STAR, STORES, SUPPLIERS, DimensionSpec,
)
from starmart.plans import quality, star, warehouse
from starmart.plans.enriched import Star
from starmart.plans.pipelines import LoadCheckFailed, with_declared_types
from starmart.session import checkpoint_dir
from starmart.sources.tables import Draft, TableStore

MERGED = {"customers": CUSTOMERS, "sellers": SELLERS, "products": PRODUCTS, "stores": STORES,
          "suppliers": SUPPLIERS, "dates": DATES}


@dataclass
class TableChange:
    """How many rows a stored table had, gained and saw changed."""

    table_name: str
    rows_before: int
    rows_inserted: int
    rows_updated: int

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_inserted


def changed_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """The incoming rows whose key isn't stored or whose stored row differs in any column.

    NULL equals NULL and text compares exactly. ``is_new`` tells the two apart.
    """
    values = [c for c in stored.columns if c != key]
    old = stored.select(key, F.struct(*values).alias("_old"))
    return (incoming.join(old, key, "left")
            .where(~F.struct(*values).eqNullSafe(F.col("_old")))
            .select(*stored.columns, F.col("_old").isNull().alias("is_new")))


def dimension_changes(stored: DataFrame, staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The rows that a feed adds to a stored dimension or changes in it, with ``is_new``.

    Rows with a source id take the feed's values whole; the others are only added.
    """
    if spec.source_id:
        return changed_rows(stored, star.natural_key_dimension(staging, spec), spec.key)
    if spec is DATES:
        new = star.dim_dates(staging).join(stored.select(spec.key), spec.key, "left_anti")
    else:
        new = warehouse.new_tuple_rows(stored, staging, spec)
    return new.select(*stored.columns, F.lit(True).alias("is_new"))


def _distinct_tuples(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The smallest key of every attribute tuple, so that a lookup never repeats a sale."""
    return dimension.groupBy(*spec.attributes).agg(F.min(spec.key).alias(spec.key))


def check_new_rows(changes: dict[str, DataFrame], merged: Star) -> None:
    """Raise :class:`LoadCheckFailed` on a NULL or repeated key among new and changed rows, or
    where a new sale (the fact of ``merged``) refers to no row of the merged dimensions."""
    keys = {name: key for name, _, key in quality.star_primary_keys(merged, STORED_STAR)}
    problems = quality.check_foreign_keys(merged, STORED_STAR).where("NOT passed").select(
        F.concat(F.lit("foreign key "), "fk_column").alias("problem"))
    for name, rows in changes.items():
        problems = problems.union(quality.primary_key_check(rows, name, keys[name]).where(
            "NOT passed").select(F.concat(F.lit("primary key of "), "table_name")))
    found = sorted(r.problem for r in problems.collect())
    if found:
        raise LoadCheckFailed("load check failed: " + ", ".join(found))


def merge_feed(stored: Star, staging: DataFrame, draft: Draft, fact_path: str
               ) -> tuple[list[TableChange], Star]:
    """Write what ``staging`` adds to the stored star or changes in it to ``draft``, and check it.

    ``fact_path`` is where the fact lies while the store doesn't hold it yet. Returns the
    changes and the merged dimensions with the new sales as their fact.
    """
    checkpoint_dir(draft.store.spark)
    report, changes, merged = [], {}, {}
    for field, spec in MERGED.items():
        name, before = STORED_STAR.dimension(spec), getattr(stored, field)
        rows = dimension_changes(before, staging, spec).checkpoint()
        counts = rows.agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).first()
        report.append(TableChange(name, before.count(), *counts))
        merged[field] = before
        if any(counts):
            changes[name] = rows.drop("is_new")
            merged[field] = _write_merged(draft, before, changes[name], name, spec.key)
    new = warehouse.new_fact_rows(staging, stored.fact, _distinct_tuples(merged["stores"], STORES),
                                  _distinct_tuples(merged["suppliers"], SUPPLIERS))
    new = draft.append(with_declared_types(new), STORED_STAR.fact, fact_path)
    changes[STORED_STAR.fact] = new
    added = replace(stored, fact=new, **merged)
    check_new_rows(changes, added)
    report.append(TableChange(STORED_STAR.fact, stored.fact.count(), new.count(), 0))
    return report, added


def fold_feed(stored: Star, staging: DataFrame, store: TableStore, fact_path: str
              ) -> list[TableChange]:
    """Merge ``staging`` into the stored star and publish what changed, in one step.

    On any failure all seven tables stay as they were. The same feed again changes nothing.
    """
    draft = store.draft()
    report, _ = merge_feed(stored, staging, draft, fact_path)
    draft.publish()
    return report


def _write_merged(draft: Draft, before: DataFrame, changed: DataFrame, name: str, key: str
                  ) -> DataFrame:
    merged = warehouse.upsert_dimension(before, changed, key).select(*before.columns)
    return draft.write(with_declared_types(merged), name, sort_by=[key])

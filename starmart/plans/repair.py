"""Repair of a stored star whose dimensions lack rows that its sales refer to."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleaning import date_key
from starmart.model import DATES, STORED_STAR, DimensionSpec
from starmart.plans import quality, star
from starmart.plans.enriched import Star
from starmart.plans.incremental import MERGED
from starmart.plans.pipelines import LoadCheckFailed, with_declared_types
from starmart.session import checkpoint_dir
from starmart.sources.tables import TableStore


def missing_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The keys that sales name without a row in the dimension, and the number of these sales."""
    named = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("fact_rows"))
    return named.join(dimension.select(key), key, "left_anti")


def _known_rows(missing: DataFrame, staging: DataFrame, spec: DimensionSpec) -> DataFrame | None:
    """Whole rows for some of the missing keys: from the feed, or from the calendar for dates."""
    if spec is DATES:
        day = F.try_to_date(F.col(spec.key).cast("string"), "yyyyMMdd")
        return star.dim_dates(missing.select(spec.key, day.alias("day")).where(
            date_key("day") == F.col(spec.key)), "day")
    if spec.source_id:
        wanted = staging.join(missing.select(F.col(spec.key).alias(spec.source_id)), spec.source_id,
                              "left_semi")
        return star.natural_key_dimension(wanted, spec)
    return None


def restored_rows(missing: DataFrame, staging: DataFrame, spec: DimensionSpec, columns: list[str]
                  ) -> DataFrame:
    """One row for every missing key, with ``source`` and ``fact_rows``.

    A key without known values gets a row that holds only the key.
    """
    known = _known_rows(missing, staging, spec)
    if known is None:
        known = missing.where("false").select(
            spec.key, *[F.lit(None).cast("string").alias(c) for c in columns if c != spec.key])
    source = F.when(F.col("_known").isNull(), "placeholder").otherwise(
        "calendar" if spec is DATES else "feed")
    rows = missing.join(known.withColumn("_known", F.lit(True)), spec.key, "left")
    if spec.source_id:
        rows = rows.withColumn(spec.source_id, F.col(spec.key))
    return rows.select(*columns, source.alias("source"), "fact_rows")


def restore_missing_dimension_rows(stored: Star, staging: DataFrame, store: TableStore,
                                   path: Callable[[str], str]) -> DataFrame:
    """Add a row for every foreign key of the stored fact that has none; report the added rows.

    Existing rows stay as they are, and ``path`` names where a table lies while the
    store doesn't hold it. All dimensions change in one step, after every key was
    checked. A second run adds nothing.
    """
    checkpoint_dir(store.spark)
    draft, reports, repaired = store.draft(), [], {}
    for field, spec in MERGED.items():
        name, dimension = STORED_STAR.dimension(spec), getattr(stored, field)
        rows = restored_rows(missing_keys(stored.fact, dimension, spec.key), staging, spec,
                             dimension.columns).checkpoint()
        added = draft.append(with_declared_types(rows.select(*dimension.columns)), name, path(name))
        repaired[field] = dimension.unionByName(added)
        reports.append(rows.select(F.lit(name).alias("dimension"),
                                   F.col(spec.key).cast("long").alias("key_value"), "source", "fact_rows"))
    failed = quality.check_foreign_keys(replace(stored, **repaired), STORED_STAR).where("NOT passed")
    if not failed.isEmpty():
        raise LoadCheckFailed("some sales still refer to missing dimension rows")
    draft.publish()
    return reduce(DataFrame.unionByName, reports)

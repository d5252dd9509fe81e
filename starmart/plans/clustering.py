"""A stored star in key order over all files, so that a lookup by key reads few of them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.model import STORED_STAR
from starmart.plans import quality
from starmart.plans.enriched import Star
from starmart.plans.pipelines import with_declared_types
from starmart.sources.tables import TableStore

ROWS_PER_FILE = 50_000


def files_by_key(table: DataFrame, name: str, key: str) -> DataFrame:
    """The stored files of a table that hold rows, in key order, with their range of keys."""
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("row_count"), F.min(key).cast("long").alias("first_key"),
        F.max(key).cast("long").alias("last_key"))
    # One row for each file of one table.
    number = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy("first_key"))
    return files.select(F.lit(name).alias("table_name"), number.alias("file_number"), "row_count",
                        "first_key", "last_key")


def cluster_star_by_key(stored: Star, store: TableStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write all seven tables anew in the order of their primary keys; report the files.

    Each task writes one range of keys, cut into files of at most ``rows_per_file``
    rows, so the ranges of two files never overlap and their statistics tell a
    reader which file to open. All tables are replaced in one step.
    """
    draft, reports = store.draft(), []
    for name, table, key in quality.star_primary_keys(stored, STORED_STAR):
        ranges = max(1, math.ceil(table.count() / rows_per_file))
        written = draft.write(with_declared_types(table).repartitionByRange(ranges, key), name,
                              sort_by=[key], rows_per_file=rows_per_file)
        reports.append(files_by_key(written, name, key))
    draft.publish()
    return reduce(DataFrame.unionByName, reports)

"""Reading input tables and writing output tables.

Inputs are Parquet tables named ``{folder}/{name}.parquet``. Outputs go to a
:class:`TableStore`, a folder of Parquet tables that are replaced together.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PUBLISHED = "version long, tables map<string, array<string>>"
#: Marks a part of a table that lies outside the store.
OUTSIDE = "at:"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``, optionally only some columns.

    Selecting columns here lets the scan read only those columns.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns is not None else df


class TableStore:
    """A folder of Parquet tables.

    Every write makes a new folder ``{root}/{name}/{id}``. Which folders make up
    the current tables is said by the newest row of ``{root}/published``; a
    publication adds one file with one row there, so all of its tables change
    at once or, on a failure, none does. Earlier versions stay readable for
    jobs that still use them. Only one run at a time may publish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        """The newest publication: its number and the folders of every table."""
        try:
            log = self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = log.agg(F.max("version"), F.max_by("tables", "version")).first()
        return last[0] or 0, last[1] or {}

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[
            f.removeprefix(OUTSIDE) if f.startswith(OUTSIDE) else f"{self.root}/{f}"
            for f in folders])

    def exists(self, name: str) -> bool:
        return name in self._current()[1]

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        tables = self._current()[1]
        if name not in tables:
            raise LookupError(f"no table {name} in {self.root}")
        return self._load(tables[name])

    def draft(self) -> Draft:
        """New versions of tables that readers don't see until they are published."""
        return Draft(self)

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace one table and return it read back."""
        draft = self.draft()
        written = draft.write(df, name, partition_by)
        draft.publish()
        return written


class Draft:
    """Tables that one run has written to a store and not yet published."""

    def __init__(self, store: TableStore):
        self.store = store
        self.folders: dict[str, list[str]] = {}

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              sort_by: Sequence[str] = (), rows_per_file: int = 0) -> DataFrame:
        """Write a new version of a table, each file sorted, and return it read back.

        Files hold at most ``rows_per_file`` rows, any number when it is 0.
        """
        rows = df.sortWithinPartitions(*sort_by) if sort_by else df
        self.folders[name] = [self._save(rows, name, partition_by, rows_per_file)]
        return self.store._load(self.folders[name])

    def _save(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              rows_per_file: int = 0) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        if partition_by:
            # Brings each partition's rows together, or every task would write a file for every
            # partition; large partitions are split over several tasks.
            df = df.hint("rebalance", *partition_by)
        df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by).parquet(
            f"{self.store.root}/{folder}")
        return folder

    def append(self, df: DataFrame, name: str, base: str | None = None) -> DataFrame:
        """Write rows that publishing adds to the current table; return these rows read back.

        A table that the store doesn't hold yet starts as the Parquet table at
        ``base``, which stays where it is. Without new rows nothing changes.
        """
        current = self.store._current()[1].get(name, [OUTSIDE + base] if base else [])
        added = self.write(df, name)
        written = self.folders.pop(name)
        if not added.isEmpty():
            self.folders[name] = [*current, *written]
        return added

    def scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Write rows that only this run uses and return them read back."""
        return self.store._load([self._save(df, name)])

    def publish(self) -> None:
        """Make all tables of this draft the current ones, in one step, if there are any."""
        if not self.folders:
            return
        version, tables = self.store._current()
        entries = [part for name, folders in (tables | self.folders).items()
                   for part in (F.lit(name), F.array(*map(F.lit, folders)))]
        row = self.store.spark.range(version + 1, version + 2, numPartitions=1).select(
            F.col("id").alias("version"), F.create_map(*entries).alias("tables"))
        row.write.mode("append").parquet(f"{self.store.root}/published")


def fresh_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """A new, empty store in a folder of its own under ``root`` (default: the warehouse)."""
    from starmart.session import warehouse_dir
    base = (root or warehouse_dir(spark)).rstrip("/")
    return TableStore(spark, f"{base}/starmart-run-{uuid.uuid4().hex}")

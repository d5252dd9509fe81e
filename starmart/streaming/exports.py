"""Continuous ingest of delivered export files, exactly once per file version.

The source is a folder of Parquet files whose rows are deliveries (``path``,
``arrived_at``, ``body``), read as a stream oldest file first. Each
micro-batch, in ``foreachBatch``, writes four ledgers under the sink root,
each into a folder named by the batch id:

* ``deliveries``: every delivery of an export path, with the body's digest;
* ``versions``: the cleaned rows of each (path, digest) seen for the first
  time, parsed once however often the same body is delivered again;
* ``daily``: per new version, lines, units and revenue per sale date;
* ``windows``: the totals so far of every day of arrival that the batch adds to,
  which can be read while the stream runs.

A batch that is replayed after a failure overwrites its own folders with the
same rows, and a version counts as seen only from earlier batches, so a stop
and restart (the checkpoint lives under the sink root) gives the same ledgers
as an uninterrupted run. The results are batch reads of the ledgers: the
rows of each path's latest delivery, daily totals over those rows, arrivals
per day and late sales per delivery. Replacing a path's body switches which
version counts, so its earlier rows stop counting without being deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.measures import share
from starmart.model import STAGING_NAMES
from starmart.plans.staging import clean_feed
from starmart.sources import exports

DELIVERY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LATE_AFTER_DAYS = 60


class ExportLedgers:
    """Locations of the ledgers and the stream checkpoint under one sink root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_stream_checkpoint")

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/batch_id={batch_id}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All batches of a ledger; an empty frame before the first batch."""
        return self.batches(name, schema).drop("batch_id")

    def batches(self, name: str, schema: T.StructType) -> DataFrame:
        """A ledger with the batch of each row. Only a missing folder means that there is none."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).withColumn(
                "batch_id", F.lit(None).cast("long"))


_SEEN_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                             T.StructField("arrived_at", T.TimestampType()),
                             T.StructField("digest", T.StringType())])


def _process_batch(ledgers: ExportLedgers, batch: DataFrame, batch_id: int) -> None:
    spark = ledgers.spark
    deliveries = (exports.export_deliveries(batch)
                  .select("path", "arrived_at", F.sha2("body", 256).alias("digest"), "body"))
    earlier = (ledgers.batches("deliveries", _SEEN_SCHEMA)
               .where(F.col("batch_id") < batch_id).select("path", "digest"))
    new_versions = (deliveries.join(earlier.distinct(), ["path", "digest"], "left_anti")
                    .groupBy("path", "digest").agg(F.first("body").alias("body")))
    records = exports.export_records(new_versions)
    # One batch can hold several versions of a path, so each row keeps its version's digest.
    typed = records.select(*exports.typed_export_columns(), F.col("path").alias("source_path"),
                           "digest")
    rows = clean_feed(typed, keep=["source_path", "digest"])
    rows.write.mode("overwrite").parquet(ledgers.batch_path("versions", batch_id))
    written = spark.read.parquet(ledgers.batch_path("versions", batch_id))
    daily = written.groupBy("source_path", "digest", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_quantity").alias("units"),
        F.sum("sale_total_price").alias("revenue"))
    daily.write.mode("overwrite").parquet(ledgers.batch_path("daily", batch_id))
    # The delivery ledger is written after the versions: a delivery counts only
    # when its rows are stored, and a replay rewrites all four.
    (deliveries.drop("body").write.mode("overwrite")
     .parquet(ledgers.batch_path("deliveries", batch_id)))
    _arrivals_so_far(ledgers, batch_id).write.mode("overwrite").parquet(
        ledgers.batch_path("windows", batch_id))


def run_export_stream(spark: SparkSession, source: str, root: str,
                      files_per_batch: int = 1, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the ingest stream from the delivery files under ``source``.

    With ``available_now`` the stream processes what is there, in batches of
    ``files_per_batch`` files, oldest first, and stops; otherwise it polls
    every ``processing_time``. Returns the streaming query.
    """
    ledgers = ExportLedgers(spark, root)
    stream = (spark.readStream.schema(DELIVERY_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False)
              .parquet(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: _process_batch(ledgers, df, batch_id))
              .option("checkpointLocation", ledgers.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _current_versions(ledgers: ExportLedgers) -> DataFrame:
    """The digest of each path's latest delivery."""
    deliveries = ledgers.read("deliveries", _SEEN_SCHEMA)
    return deliveries.groupBy("path").agg(F.max_by("digest", "arrived_at").alias("digest"))


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of every export path's latest delivery, with ``source_path``."""
    ledgers = ExportLedgers(spark, root)
    versions = spark.read.parquet(ledgers.path("versions")).drop("batch_id")
    current = _current_versions(ledgers).withColumnRenamed("path", "source_path")
    return versions.join(current, ["source_path", "digest"]).select(*STAGING_NAMES,
                                                                     "source_path")


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, over the rows of each path's latest delivery."""
    ledgers = ExportLedgers(spark, root)
    daily = spark.read.parquet(ledgers.path("daily")).drop("batch_id")
    current = _current_versions(ledgers).withColumnRenamed("path", "source_path")
    return daily.join(current, ["source_path", "digest"]).groupBy("sale_date").agg(
        F.sum("lines").alias("sale_lines"), F.sum("units").cast("long").alias("total_units_sold"),
        F.sum("revenue").cast("double").alias("total_revenue"))


def _utc_day(timestamp: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone is."""
    return F.floor(F.unix_seconds(timestamp) / 86400).cast("int")


def _records_per_delivery(ledgers: ExportLedgers, deliveries: DataFrame) -> DataFrame:
    daily = ledgers.spark.read.parquet(ledgers.path("daily")).drop("batch_id")
    arrival_day = F.date_from_unix_date(_utc_day("arrived_at"))
    joined = deliveries.join(
        daily.withColumnRenamed("source_path", "path"), ["path", "digest"], "left")
    late = F.when(F.datediff(arrival_day, F.col("sale_date")) > LATE_AFTER_DAYS, F.col("lines"))
    return joined.groupBy("path", "arrived_at").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum(late), F.lit(0)).cast("long").alias("late_records"))


def _arrivals_so_far(ledgers: ExportLedgers, batch_id: int) -> DataFrame:
    """Totals, up to a batch, of the days on which its deliveries arrived."""
    known = ledgers.batches("deliveries", _SEEN_SCHEMA).where(F.col("batch_id") <= batch_id)
    known = known.withColumn("day", _utc_day("arrived_at"))
    today = known.where(F.col("batch_id") == batch_id).select("day").distinct()
    deliveries = known.join(today, "day", "left_semi").select("path", "arrived_at", "digest")
    start = F.timestamp_seconds(_utc_day("arrived_at").cast("long") * 86400)
    return _records_per_delivery(ledgers, deliveries).groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("path").alias("distinct_paths"),
        F.sum("records").cast("long").alias("records"))


def arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct paths and records per UTC day of arrival, as far as files have arrived."""
    totals = ["deliveries", "distinct_paths", "records"]
    updates = spark.read.parquet(ExportLedgers(spark, root).path("windows"))
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct(*totals), "batch_id").alias("latest"))
    return latest.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        *[F.col(f"latest.{c}") for c in totals])


def late_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: records and those dated more than 60 days before arrival."""
    ledgers = ExportLedgers(spark, root)
    per = _records_per_delivery(ledgers, ledgers.read("deliveries", _SEEN_SCHEMA))
    return per.select("path", "arrived_at", "records", "late_records",
                      share("late_records", "records", 4).alias("late_share"))

"""Contiguous shards of nearly equal size in bytes.

Documents are put in order by range partitioning. Each partition's total gives
the bytes before it, and a running sum inside the partition gives the bytes
before each document; the global prefix sum is cut at equal targets. Only one
row for each partition is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign each document to one of ``shards`` contiguous runs in ``doc_id`` order.

    A document weighs the UTF-8 bytes of its text plus 1 and goes to the shard
    in which its middle byte lies, so shards differ by at most about one
    document. ``slot`` numbers the documents of a shard from 0 without gaps.
    NULL texts weigh 1, NULL ids come first, and repeated rows get slots of
    their own. An empty table gives an empty result.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` ("bytes"), ``shard``,
    ``slot`` and ``grown_shard``, which is NULL, as adding a shard moves every cut.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    # The row's own id ends the order, so equal rows spread over the ranges.
    order = ["doc_id", "text_crc32", "size", "_row"]
    partition = F.spark_partition_id().cast("long")
    ranged = (
        docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"),
                    F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", partition.alias("_part"),
                (F.monotonically_increasing_id() - F.shiftleft(partition, 33)).alias("_place"))
        .checkpoint()
    )
    everything = Window.partitionBy()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("_part", F.sum("bytes").over(everything).alias("_total"),
                      F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before")))
    inside = Window.partitionBy("_part").orderBy("_place")
    middle = F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ranged.join(F.broadcast(totals), "_part").select(
        "doc_id", "size", "text_crc32", (F.col("_rows_before") + F.col("_place")).alias("_number"),
        F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int")
        .alias("shard"))
    first = placed.groupBy("shard").agg(F.min("_number").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("_number") - F.col("_first")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))

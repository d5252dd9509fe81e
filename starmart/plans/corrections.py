"""What every delivered export file changed against the delivery of the same path before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.model import STAGING_NAMES
from starmart.plans.staging import clean_feed
from starmart.sources import exports

DELIVERY = ["path", "arrived_at"]


def delivery_corrections(files: DataFrame) -> DataFrame:
    """Records added, removed and unchanged, and the change in revenue, per delivery.

    Records are compared after parsing and cleaning, repeated ones as often as they
    occur. Every record counts for its own delivery and against the next one of its
    path, so one aggregation compares all deliveries and no file is read twice.
    """
    files = exports.export_deliveries(files)
    in_order = Window.partitionBy("path").orderBy("arrived_at")
    deliveries = files.select(*DELIVERY).distinct().select(
        *DELIVERY, F.lag("arrived_at").over(in_order).alias("previous_arrived_at"),
        F.lead("arrived_at").over(in_order).alias("next_arrived_at"))
    typed = exports.export_records(files).select(*exports.typed_export_columns(), *DELIVERY)
    cleaned = clean_feed(typed, keep=DELIVERY).join(
        deliveries.select(*DELIVERY, "next_arrived_at"), DELIVERY)
    sides = F.array(F.struct(F.col("arrived_at").alias("delivery"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                    F.struct(F.col("next_arrived_at").alias("delivery"), F.lit(0).alias("now"),
                             F.lit(1).alias("before")))
    counted = (cleaned.select("path", *STAGING_NAMES, F.inline(sides)).where("delivery IS NOT NULL")
               .groupBy("path", "delivery", *STAGING_NAMES)
               .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    changes = counted.groupBy("path", F.col("delivery").alias("arrived_at")).agg(
        F.sum(F.expr("greatest(now - before, 0)")).alias("records_added"),
        F.sum(F.expr("greatest(before - now, 0)")).alias("records_removed"),
        F.sum(F.least("now", "before")).alias("records_unchanged"),
        F.sum(F.expr("sale_total_price * (now - before)")).cast("double").alias("revenue_change"))
    return deliveries.join(changes, DELIVERY, "left").select(
        *DELIVERY, "previous_arrived_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("records_added", "records_removed", "records_unchanged")],
        F.coalesce("revenue_change", F.lit(0.0)).alias("revenue_change"))

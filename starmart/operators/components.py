"""Connected components of a graph of any size, by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of links (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Long chains
    shrink by a constant factor in each pass. Links are written to the
    checkpoint folder between passes.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").where("b > m").select("b", "m").toDF("a", "b")
                 .union(least.toDF("a", "b"))).where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b")), F.sum(F.hash("b"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links, nodes["node"] == links["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component"))

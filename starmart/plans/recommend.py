"""Product recommendations from the products most similar to those a customer has bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_per_group
from starmart.plans.analytics import product_similarity_by_buyers


def recommend_products_to_customers(fact: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products per customer that they have not bought, the most similar first.

    A product's score is its highest similarity to a product the customer has
    bought, which is named, too. Each purchase meets one row with the few products
    similar to it, and scores are reduced per customer and product before they
    are ranked, so neither a popular product nor a busy customer fills a task.
    """
    bought = fact.select("customer_key", "product_key").where(
        "customer_key IS NOT NULL AND product_key IS NOT NULL").distinct()
    similar = product_similarity_by_buyers(fact).groupBy("product_key").agg(
        F.collect_list(F.struct("similar_product_key", "jaccard")).alias("similar"))
    offers = (bought.join(similar, "product_key")
              .select("customer_key", "product_key", F.inline("similar"))
              .groupBy("customer_key", "similar_product_key")
              .agg(F.max(F.struct("jaccard", (-F.col("product_key")).alias("reason"))).alias("best")))
    new = offers.join(bought.withColumnRenamed("product_key", "similar_product_key"),
                      ["customer_key", "similar_product_key"], "left_anti")
    ranked = top_per_group(
        new.select("customer_key", F.col("similar_product_key").alias("recommended_product_key"),
                   F.col("best.jaccard").alias("score"),
                   (-F.col("best.reason")).alias("based_on_product_key")),
        ["customer_key"], [F.col("score").desc(), F.col("recommended_product_key").asc()], k)
    return ranked.select("customer_key", F.col("rank").cast("int"), "recommended_product_key",
                         "score", "based_on_product_key")

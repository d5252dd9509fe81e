"""Approximate measures stay within their stated distance of the exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return (read_table(spark, folder, "wh_fact_sales")
            .join(read_table(spark, folder, "wh_dates"), "date_key", "left")
            .join(read_table(spark, folder, "wh_products").select("product_key", "product_category"),
                  "product_key", "left").toPandas())


def test_distinct_customers_by_month(spark, data_dir, sales):
    known = sales.dropna(subset=["customer_key", "year_num"])
    exact = known.groupby(["year_num", "month_num"])["customer_key"].agg(["size", "nunique"])
    got = jobs.approx_distinct_customers_by_month(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(exact)
    for r in got:
        lines, customers = exact.loc[r.year_num, r.month_num]
        assert r.sale_lines == lines and r.approx_customers == pytest.approx(customers, rel=0.05)


def test_price_quantiles_by_category(spark, data_dir, sales):
    got = jobs.approx_price_quantiles_by_category(spark, f"{data_dir}/sf0.01").collect()
    for r in got:
        same = sales["product_category"].isna() if r.product_category is None else (
            sales["product_category"] == r.product_category)
        prices = np.sort(sales[same]["sale_total_price"].dropna().astype(float))
        assert r.n == len(prices)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(prices, value, "left"), np.searchsorted(prices, value, "right")
            assert low / r.n - 0.01 <= share <= high / r.n + 0.01


def test_heavy_hitters(spark, data_dir, sales):
    lines = sales["product_key"].value_counts()
    got = jobs.approx_top_products_heavy_hitters(spark, f"{data_dir}/sf0.01").where(
        F.col("approx_lines") > 0).collect()
    assert {r.product_key: r.approx_lines for r in got} == lines[lines >= lines.sum() / 100].to_dict()

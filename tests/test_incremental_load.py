"""Folding feeds into the whole stored star: merges, reruns, later feeds and failures."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.model import STORED_STAR
from starmart.plans import incremental, quality, star, warehouse
from starmart.plans.pipelines import LoadCheckFailed
from starmart.plans.staging import clean_feed
from starmart.sources.tables import Draft, read_table


def report(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def tables(spark, folder, store):
    latest = jobs._latest_star(spark, folder, store).tables(STORED_STAR)
    return {name: sorted(map(str, df.select(*sorted(df.columns)).collect()))
            for name, df in latest.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_the_single_merges_and_reruns_change_nothing(spark, data_dir, store, scale):
    folder = f"{data_dir}/{scale}"
    staging = clean_feed(read_table(spark, folder, "pet_sale_feed")).cache()
    before = {n: df.count() for n, df in jobs.read_stored_star(spark, folder).tables().items()}
    first = report(jobs.incremental_warehouse_load(spark, folder, store))
    assert {n: r[0] for n, r in first.items()} == before
    assert all(r[3] == r[0] + r[1] for r in first.values())
    assert first["wh_fact_sales"][1] > 0 and first["wh_products"][2] > 0
    after = tables(spark, folder, store)
    assert {n: len(rows) for n, rows in after.items()} == {n: r[3] for n, r in first.items()}
    products = warehouse.upsert_products(read_table(spark, folder, "wh_products"), staging)
    assert after["wh_products"] == sorted(
        map(str, products.select(*sorted(products.columns)).collect()))
    stored = {r.product_key: r for r in read_table(spark, folder, "wh_products").collect()}
    changed = [r for r in star.dim_products(staging).collect()
               if r.product_key in stored and r != stored[r.product_key]]
    assert first["wh_products"][2] == len(changed)
    added = store.read("wh_fact_sales").join(
        read_table(spark, folder, "wh_fact_sales"), "sale_key", "left_anti")
    assert added.where("store_key IS NULL OR supplier_key IS NULL").isEmpty()
    version = store._current()
    again = report(jobs.incremental_warehouse_load(spark, folder, store))
    assert again == {n: (r[3], 0, 0, r[3]) for n, r in first.items()}
    assert store._current() == version and tables(spark, folder, store) == after


def test_later_feed_builds_on_the_merged_star(spark, data_dir, store, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    jobs.incremental_warehouse_load(spark, folder, store)
    feed = read_table(spark, folder, "pet_sale_feed").where(
        "id IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL "
        "AND sale_seller_id IS NOT NULL").limit(2)
    later = (feed.withColumn("id", F.lit(10 ** 12)).withColumn("sale_date", F.lit("2/29/2028"))
             .withColumn("store_name", F.lit("Shop opened later"))
             .withColumn("customer_country", F.lit("Moved away")))
    monkeypatch.setattr(jobs, "read_feed", lambda *_: later)
    got = report(jobs.incremental_warehouse_load(spark, folder, store))
    customers = later.select("sale_customer_id").distinct().count()
    assert got["wh_customers"][1:3] == (0, customers) and got["wh_dates"][1:3] == (1, 0)
    assert got["wh_fact_sales"][1] == 2 and 1 <= got["wh_stores"][1] <= 2
    sales = store.read("wh_fact_sales").where("source_sale_id = 1000000000000")
    names = sales.join(store.read("wh_stores"), "store_key").select("store_name", "date_key").distinct()
    assert [tuple(r) for r in names.collect()] == [("Shop opened later", 20280229)]


@pytest.mark.parametrize("stop_at", ["write", "check", "publish"])
def test_failure_leaves_all_seven_tables(spark, data_dir, store, monkeypatch, stop_at):
    folder = f"{data_dir}/sf0.001"
    before = tables(spark, folder, store)

    def stop(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        if stop_at == "check":
            missing = star.dim_dates
            patch.setattr(star, "dim_dates", lambda staging: missing(staging).where("false"))
        else:
            patch.setattr(Draft, "publish" if stop_at == "publish" else "append", stop)
        with pytest.raises(LoadCheckFailed if stop_at == "check" else OSError):
            jobs.incremental_warehouse_load(spark, folder, store)
    assert tables(spark, folder, store) == before
    jobs.incremental_warehouse_load(spark, folder, store)
    assert len(tables(spark, folder, store)["wh_fact_sales"]) > len(before["wh_fact_sales"])


def test_changed_rows_compare_null_safe(spark):
    schema = "k long, a string, b double"
    stored = spark.createDataFrame([(1, None, 1.0), (2, "x", None), (3, "x", 1.0), (4, "y", 0.0)], schema)
    incoming = spark.createDataFrame([(1, None, 1.0), (2, "X", None), (3, None, 1.0), (5, None, None)], schema)
    got = {r.k: r.is_new for r in incremental.changed_rows(stored, incoming, "k").collect()}
    assert got == {2: False, 3: False, 5: True}


def test_marts_have_declared_types_and_no_scratch_table(spark, data_dir, store):
    jobs.mart_load_from_warehouse(spark, f"{data_dir}/sf0.001", store)
    assert len(store._current()[1]) == 6
    assert quality.check_marts({"best_customers": store.read("best_customers")}).first().passed

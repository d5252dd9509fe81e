"""End-to-end loads and incremental changes: reruns, failures and idempotence."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.model import BUILT_STAR, MART_NAMES
from starmart.plans import pipelines, quality, star, warehouse
from starmart.plans.enriched import Star
from starmart.plans.feed import values_lost_in_staging
from starmart.plans.staging import clean_feed, staging_columns
from starmart.sources.exports import latest_export_versions
from starmart.sources.tables import Draft, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _text(df):
    return sorted(str(r) for r in df.collect())


def test_star_load_reports_and_reruns_identically(spark, data_dir, store):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in jobs.star_load_from_exports(spark, folder, store)
             .collect()}
    assert set(first) == {"mock_data", "dim_customers", "dim_sellers", "dim_products",
                          "dim_stores", "dim_suppliers", "dim_dates", "fact_sales"}
    assert first["mock_data"] == first["fact_sales"] > 0
    fact = _rows(store.read("fact_sales"))
    jobs.star_load_from_exports(spark, folder, store)
    assert _rows(store.read("fact_sales")) == fact


def test_failed_checks_leave_targets_unchanged(spark, data_dir, store):
    folder = f"{data_dir}/sf0.001"
    jobs.star_load_from_exports(spark, folder, store)
    before = _rows(store.read("fact_sales"))
    built = Star.from_tables({n: store.read(n) for n in BUILT_STAR.star_tables()})
    repeated = built.customers.limit(1)
    bad_key = Star(built.fact, built.customers.unionByName(repeated), built.sellers,
                   built.products, built.stores, built.suppliers, built.dates)
    with pytest.raises(pipelines.LoadCheckFailed):
        pipelines.validate_star(bad_key)
    orphan = built.fact.limit(1).withColumn("customer_key", F.lit(-1).cast("long"))
    bad_fact = Star(built.fact.unionByName(orphan), built.customers, built.sellers,
                    built.products, built.stores, built.suppliers, built.dates)
    with pytest.raises(pipelines.LoadCheckFailed):
        pipelines.validate_star(bad_fact)
    no_exports = read_table(spark, folder, "feed_files").where(F.col("path").endswith(".txt"))
    with pytest.raises(FileNotFoundError):
        pipelines.refresh_all(no_exports, store)
    assert _rows(store.read("fact_sales")) == before


def test_failed_refresh_leaves_all_targets_unchanged(spark, data_dir, store, monkeypatch):
    files = read_table(spark, f"{data_dir}/sf0.001", "feed_files")
    names = pipelines.refresh_all(files, store).keys()
    before = {n: _rows(store.read(n)) for n in names}
    fewer = files.where(F.crc32("path") % 2 == 0)
    with monkeypatch.context() as patch:
        build = star.build_dimensions
        patch.setattr(star, "build_dimensions", lambda staging: {
            n: df.union(df) if n == "dim_customers" else df for n, df in build(staging).items()})
        with pytest.raises(pipelines.LoadCheckFailed):
            pipelines.refresh_all(fewer, store)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("the file system is gone")
        patch.setattr(Draft, "publish", stop)
        with pytest.raises(OSError):
            pipelines.refresh_all(fewer, store)
    assert {n: _rows(store.read(n)) for n in names} == before


def test_wrong_column_type_stops_a_load(spark, data_dir, store):
    staging = clean_feed(read_table(spark, f"{data_dir}/sf0.001", "pet_sale_feed"))
    with pytest.raises(TypeError, match="sale_quantity is bigint, not int"):
        pipelines.load_star(staging.withColumn("sale_quantity", F.lit(1).cast("long")), store)
    assert not store.exists("mock_data")


def test_folder_of_csv_files_gives_the_same_star(spark, data_dir, store, tmp_path):
    folder = f"{data_dir}/sf0.001"
    latest = latest_export_versions(read_table(spark, folder, "feed_files"))
    for row in latest.collect():
        file = tmp_path / "exports" / row.path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row.body.encode())
    jobs.star_load_from_exports(spark, folder, store)
    expected = {n: _rows(store.read(n)) for n in ["dim_stores", "dim_products", "fact_sales"]}
    report = jobs.star_load_from_csv_folder(spark, str(tmp_path / "exports"), store)
    assert {n: _rows(store.read(n)) for n in expected} == expected
    money = report.where("table_name = 'fact_sales' AND column_name = 'sale_total_price'").first()
    assert money.data_type == "decimal(14,2)" and money.row_count == len(expected["fact_sales"])


def test_append_twice_adds_nothing_more(spark, data_dir, store):
    folder = f"{data_dir}/sf0.001"
    appended = jobs.append_sales_to_warehouse_fact(spark, folder, store)
    n = appended.count()
    stored = read_table(spark, folder, "wh_fact_sales")
    assert n > 0
    assert appended.agg(F.min("sale_key")).first()[0] == stored.agg(F.max("sale_key")).first()[0] + 1
    again = jobs.append_sales_to_warehouse_fact(spark, folder, store)
    assert again.count() == 0
    assert store.read("wh_fact_sales").count() == stored.count() + n


def test_upsert_and_store_merge_are_idempotent(spark, data_dir):
    folder = f"{data_dir}/odd"
    staging = clean_feed(read_table(spark, folder, "pet_sale_feed"))
    products = read_table(spark, folder, "wh_products")
    once = warehouse.upsert_products(products, staging).cache()
    assert _rows(warehouse.upsert_products(once, staging)) == _rows(once)
    stores = read_table(spark, folder, "wh_stores")
    merged = warehouse.merge_stores(stores, staging).cache()
    assert _rows(warehouse.merge_stores(merged, staging)) == _rows(merged)
    assert merged.select("store_key").distinct().count() == merged.count()


def test_later_feeds_build_on_earlier_merges(spark, data_dir, store, tmp_path):
    feed = read_table(spark, f"{data_dir}/sf0.001", "pet_sale_feed").where(
        "id IS NOT NULL AND sale_product_id IS NOT NULL").limit(1).cache()

    def folder_with(number):
        """A folder whose feed has one sale of a new product in a new store."""
        folder = str(tmp_path / f"feed{number}")
        (feed.withColumn("id", F.lit(10 ** 9 + number).cast(feed.schema["id"].dataType))
         .withColumn("sale_product_id",
                     F.lit(10 ** 9 + number).cast(feed.schema["sale_product_id"].dataType))
         .withColumn("store_name", F.lit(f"New store {number}"))
         .write.parquet(f"{folder}/pet_sale_feed.parquet"))
        for name in ["wh_products", "wh_stores", "wh_suppliers", "wh_fact_sales"]:
            read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{folder}/{name}.parquet")
        return folder

    added = []
    for number in (1, 2):
        folder = folder_with(number)
        jobs.upsert_products_into_warehouse(spark, folder, store)
        jobs.store_dimension_merge(spark, folder, store)
        added += jobs.append_sales_to_warehouse_fact(spark, folder, store).collect()
    products, stores = store.read("wh_products"), store.read("wh_stores")
    assert products.where("product_key > 1000000000").count() == 2
    assert stores.select("store_key").distinct().count() == stores.count()
    keys = {r.store_name: r.store_key for r in stores.where("store_name LIKE 'New store%'").collect()}
    assert [r.store_key for r in added] == [keys["New store 1"], keys["New store 2"]]
    assert added[1].sale_key == added[0].sale_key + 1


def test_stopped_append_loses_and_repeats_nothing(spark, data_dir, store, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    store.write(read_table(spark, folder, "wh_fact_sales"), "wh_fact_sales")
    before = store.read("wh_fact_sales").count()
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("stopped before publishing")
        patch.setattr(Draft, "publish", stop)
        with pytest.raises(OSError):
            jobs.append_sales_to_warehouse_fact(spark, folder, store)
    assert store.read("wh_fact_sales").count() == before
    added = jobs.append_sales_to_warehouse_fact(spark, folder, store).count()
    assert store.read("wh_fact_sales").count() == before + added > before


def test_marts_from_the_stored_join_equal_their_own_queries(spark, data_dir, store):
    folder = f"{data_dir}/sf0.01"
    jobs.mart_load_from_warehouse(spark, folder, store)
    for name in MART_NAMES:
        assert _text(store.read(name)) == _text(getattr(jobs, name)(spark, folder)), name
    report = jobs.check_mart_tables(spark, folder, store).collect()
    assert len(report) == 6 and all(r.repeated_keys == 0 for r in report)


def test_mart_check_finds_repeated_keys_and_missing_values(spark):
    mart = spark.createDataFrame([(1, 5, None), (1, 6, None), (None, None, None), (None, 1, "a")],
                                 "store_key long, total_orders long, store_name string")
    row = quality.check_marts({"store_performance": mart}).first()
    assert (row.row_count, row.repeated_keys, row.required_nulls, row.passed) == (4, 2, 3, False)


def test_values_lost_in_staging_are_listed(spark, data_dir):
    feed = read_table(spark, f"{data_dir}/sf0.001", "pet_sale_feed").limit(3)
    odd = (feed.withColumn("sale_date", F.lit(" 13/45/2020")).withColumn("product_release_date", F.lit("  "))
           .withColumn("sale_total_price", F.lit(float("nan"))).withColumn("product_price", F.lit(1e12))
           .withColumn("product_weight", F.lit(1.5)).withColumn("product_rating", F.lit(99.994))
           .withColumn("product_expiry_date", F.lit("1/2/2024")))
    found = values_lost_in_staging(odd, staging_columns(odd)).collect()
    assert sorted(tuple(map(str, r)) for r in found) == [
        ("product_price", "None", "1000000000000.0", "3"), ("sale_date", " 13/45/2020", "None", "3"),
        ("sale_total_price", "None", "nan", "3")]


def test_mart_load_writes_six_marts(spark, data_dir, store):
    out = {r.mart_name: r.row_count
           for r in jobs.mart_load_from_warehouse(spark, f"{data_dir}/sf0.001", store).collect()}
    assert out["top_products_by_revenue"] == 10 and out["product_rating_insights"] == 2
    assert store.read("monthly_sales_trends").count() == out["monthly_sales_trends"]


def test_refresh_builds_fourteen_tables(spark, data_dir, store):
    out = jobs.exports_to_marts_refresh(spark, f"{data_dir}/sf0.001", store)
    assert out.count() == 14


def test_export_fact_by_month_keeps_every_row(spark, data_dir, store):
    folder = f"{data_dir}/sf0.001"
    report = jobs.export_fact_by_month(spark, folder, store)
    total = report.agg(F.sum("row_count")).first()[0]
    assert total == read_table(spark, folder, "wh_fact_sales").count()
    assert store.read("fact_by_month").count() == total


def test_partitioned_tables_have_one_file_for_each_small_partition(spark, store):
    rows = spark.range(0, 3000, numPartitions=6).selectExpr("id", "id % 5 AS part")
    written = store.write(rows, "parts", partition_by=["part"])
    assert written.count() == 3000 and len(written.inputFiles()) == 5

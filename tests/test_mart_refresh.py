"""Marts updated from stored totals equal a full load of the merged star."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.model import MART_NAMES
from starmart.plans import mart_refresh, marts, pipelines
from starmart.sources.tables import Draft, TableStore, read_table


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def assert_marts_as_loaded_in_full(spark, folder, store, tmp_path):
    other = TableStore(spark, str(tmp_path / f"full-{store._current()[0]}"))
    full = pipelines.load_marts(jobs._latest_star(spark, folder, store), other)
    for name in MART_NAMES:
        assert rows(store.read(name)) == rows(full[name]), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_full_load_and_a_rerun_writes_nothing(spark, data_dir, store, tmp_path, scale):
    folder = f"{data_dir}/{scale}"
    entries = rows(jobs.incremental_mart_refresh(spark, folder, store))
    assert_marts_as_loaded_in_full(spark, folder, store, tmp_path)
    assert len(entries) == sum(store.read(name).count() for name in MART_NAMES)
    version = store._current()
    assert rows(jobs.incremental_mart_refresh(spark, folder, store)) == entries
    assert store._current() == version


def later_feed(spark, folder):
    """Sales made up for the test: new ids on several days, an old product under a new name and
    price, and a date and a product that stored sales refer to but no dimension row has."""
    feed = read_table(spark, folder, "pet_sale_feed").where(
        "id IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL "
        "AND sale_seller_id IS NOT NULL").limit(40)
    n = F.monotonically_increasing_id()
    return (feed.withColumn("id", F.lit(10 ** 12) + n % 15)
            .withColumn("sale_date", F.when(n % 2 == 0, "2/29/2028").when(n % 3 == 0, "3/1/2028")
                        .otherwise("5/5/1999"))
            .withColumn("sale_product_id", F.when(n % 5 == 0, 987654321).otherwise(F.col("sale_product_id")))
            .withColumn("product_name", F.lit("Renamed")).withColumn("product_price", F.lit(3.5))
            .withColumn("customer_country", F.lit("Moved away")))


def test_later_feeds_count_only_new_sales(spark, data_dir, store, tmp_path, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    fact = read_table(spark, folder, "wh_fact_sales")
    lost = (F.col("sale_key") % 7 == 0)
    store.write(fact.withColumns({
        "date_key": F.when(lost, 19990505).otherwise(F.col("date_key")),
        "product_key": F.when(lost, 987654321).otherwise(F.col("product_key"))}), "wh_fact_sales")
    jobs.incremental_mart_refresh(spark, folder, store)
    assert_marts_as_loaded_in_full(spark, folder, store, tmp_path)
    later = later_feed(spark, folder).cache()
    monkeypatch.setattr(jobs, "read_feed", lambda *_: later)
    counted = []
    sum_up = mart_refresh.sum_up
    monkeypatch.setattr(mart_refresh, "sum_up", lambda sales: counted.append(sales.count()) or sum_up(sales))
    before = store.read("wh_fact_sales").count()
    jobs.incremental_mart_refresh(spark, folder, store)
    added = store.read("wh_fact_sales").count() - before
    assert counted == [added] and added > 15
    assert_marts_as_loaded_in_full(spark, folder, store, tmp_path)
    months = {(r.year_num, r.month_num) for r in store.read("monthly_sales_trends").collect()}
    assert {(1999, 5), (2028, 2), (2028, 3)} <= months


def test_sales_appended_by_another_load_are_counted(spark, data_dir, store, tmp_path, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    jobs.incremental_mart_refresh(spark, folder, store)
    later = later_feed(spark, folder).cache()
    monkeypatch.setattr(jobs, "read_feed", lambda *_: later)
    jobs.incremental_warehouse_load(spark, folder, store)
    jobs.incremental_mart_refresh(spark, folder, store)
    assert_marts_as_loaded_in_full(spark, folder, store, tmp_path)


def test_failure_leaves_star_marts_and_totals(spark, data_dir, store, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("stopped")
        patch.setattr(Draft, "publish", stop)
        with pytest.raises(OSError):
            jobs.incremental_mart_refresh(spark, folder, store)
    assert store._current() == (0, {})


def test_empty_star_gives_empty_marts(spark, data_dir, store):
    star = jobs.read_stored_star(spark, f"{data_dir}/sf0.001")
    star.fact = star.fact.where("false")
    built = marts.build_marts(mart_refresh.SummedSales(star, mart_refresh.sum_up(star.fact)))
    assert {name: df.count() for name, df in built.items()} == dict.fromkeys(MART_NAMES, 0)

"""Repair of missing dimension rows, demand forecasts and recommendations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.forecast import customer_value_forecast, product_demand_forecast
from starmart.plans.recommend import recommend_products_to_customers
from starmart.sources.tables import read_table, table_path


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_key_resolves_after_a_repair(spark, data_dir, store, scale):
    folder = f"{data_dir}/{scale}"
    orphans = {r.dimension: r.orphan_keys for r in jobs.check_foreign_keys(spark, folder).collect()}
    before = {t: set(read_table(spark, folder, t).collect()) for t in orphans}
    added = jobs.restore_missing_dimension_rows(spark, folder, store).collect()
    assert {t: sum(r.dimension == t for r in added) for t in orphans} == orphans
    after = jobs._latest_star(spark, folder, store)
    assert jobs.quality.check_foreign_keys(after, jobs.STORED_STAR).where("NOT passed").isEmpty()
    for table, rows in before.items():
        assert rows <= set(after.tables()[table].collect())
    assert jobs.restore_missing_dimension_rows(spark, folder, store).count() == 0


def test_repair_prefers_the_feed_then_the_calendar(spark, data_dir, store, tmp_path):
    for name in ["pet_sale_feed", *jobs.STORED_STAR.star_tables()]:
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        if name == "wh_fact_sales":
            key = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "pet_sale_feed")).agg(
                F.min("sale_product_id")).first()[0]
            table = table.limit(2).withColumns({
                "date_key": F.when(F.col("sale_key") == table.first().sale_key, 20310228).otherwise(20310230),
                "product_key": F.lit(key).cast("long"), "store_key": F.lit(-5).cast("long")})
        elif name in ("wh_products", "wh_stores"):
            table = table.where("false")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.dimension, r.key_value): (r.source, r.fact_rows) for r in
             jobs.restore_missing_dimension_rows(spark, str(tmp_path), store).collect()}
    assert found["wh_dates", 20310228] == ("calendar", 1) and found["wh_dates", 20310230][0] == "placeholder"
    assert found["wh_products", key] == ("feed", 2) and found["wh_stores", -5] == ("placeholder", 2)
    assert store.read("wh_dates").where("date_key = 20310228").first().month_name == "February"
    assert store.read("wh_products").first().sale_product_id == key


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_plain_mean(spark, data_dir, scale):
    got = jobs.product_demand_forecast(spark, f"{data_dir}/{scale}").toPandas()
    assert got["predicted_units"].notna().all() and (got.groupby("product_key").size() == 6).all()
    got["month"] = got["year_num"] * 12 + got["month_num"]
    tested = got[got["actual_units"].notna()]
    sales = read_table(spark, f"{data_dir}/{scale}", "wh_fact_sales").where("product_key IS NOT NULL").join(
        read_table(spark, f"{data_dir}/{scale}", "wh_dates"), "date_key").withColumn(
        "month", F.expr("year_num * 12 + month_num"))
    first = sales.agg(F.min("month")).first()[0]
    start = int(tested["month"].min())
    mean = {r.product_key: (r.units or 0) / (start - first) for r in sales.where(F.col("month") < start)
            .groupBy("product_key").agg(F.sum("sale_quantity").alias("units")).collect()}
    assert set(mean) == set(got["product_key"])
    plain = ((tested["actual_units"] - tested["product_key"].map(mean)) ** 2).sum()
    assert ((tested["actual_units"] - tested["predicted_units"]) ** 2).sum() < 0.9 * plain


def test_test_months_never_change_their_forecasts(spark, data_dir):
    fact = read_table(spark, f"{data_dir}/sf0.01", "wh_fact_sales")
    dates = read_table(spark, f"{data_dir}/sf0.01", "wh_dates")
    changed = fact.withColumn("sale_quantity", F.when(
        F.col("date_key") >= 20241001, F.col("sale_quantity") * 50 + 3).otherwise(F.col("sale_quantity")))

    def tested(rows):
        return sorted((r.product_key, r.month_num, r.predicted_units)
                      for r in product_demand_forecast(rows, dates).where("year_num = 2024").collect())

    assert tested(fact) == tested(changed)
    assert product_demand_forecast(fact.where("false"), dates).count() == 0


def test_customer_values_beat_the_plain_mean_and_ignore_the_test_period(spark, data_dir):
    fact = read_table(spark, f"{data_dir}/sf0.01", "wh_fact_sales")
    dates = read_table(spark, f"{data_dir}/sf0.01", "wh_dates")
    got = customer_value_forecast(fact, dates).toPandas()
    assert got["predicted_revenue"].notna().all() and not got.duplicated(["customer_key", "period"]).any()
    sales = fact.where("customer_key IS NOT NULL").join(dates, "date_key")
    last = sales.agg(F.max("full_date")).first()[0]
    age = F.date_diff(F.lit(last), "full_date")
    known = {r.customer_key: tuple(r)[1:] for r in sales.groupBy("customer_key").agg(
        *[F.sum(F.when((age >= a) & (age < a + 180), F.col("sale_total_price"))) for a in (0, 180)],
        F.max(age)).collect()}
    old = {c: (float(v[0] or 0), float(v[1] or 0)) for c, v in known.items() if v[2] >= 180}
    tested = got[got["period"] == "test"].set_index("customer_key")
    assert set(tested.index) == set(old) and set(got[got["period"] == "next"]["customer_key"]) == set(known)
    assert all(tested["actual_revenue"][c] == pytest.approx(v[0]) for c, v in old.items())
    mean = sum(v[1] for v in old.values()) / len(old)
    missed = ((tested["actual_revenue"] - tested["predicted_revenue"]) ** 2).sum()
    assert missed < 0.9 * sum((v[0] - mean) ** 2 for v in old.values())
    changed = fact.join(dates.where(F.date_diff(F.lit(last), "full_date") < 180).select(
        "date_key", F.lit(9).alias("times")), "date_key", "left").withColumn(
        "sale_total_price", F.expr("sale_total_price * coalesce(times, 1)"))
    again = customer_value_forecast(changed, dates).where("period = 'test'").toPandas()
    again = again.set_index("customer_key")["predicted_revenue"]
    assert all(again[c] == pytest.approx(v) for c, v in tested["predicted_revenue"].items())
    assert customer_value_forecast(fact.where("false"), dates).count() == 0


def test_recommendations_equal_a_plain_search(spark):
    rows = [(c, p) for c in range(40) for p in range(12) if (c * 7 + p * p * 3) % 5 < 2]
    fact = spark.createDataFrame([*rows, *rows[:9], (None, 1), (3, None), (99, 77)],
                                 "customer_key long, product_key long")
    buyers, bought = defaultdict(set), defaultdict(set)
    for c, p in {*rows, (99, 77)}:
        buyers[p].add(c)
        bought[c].add(p)
    similar = {}
    for p in buyers:
        scored = [(len(buyers[p] & buyers[o]) / len(buyers[p] | buyers[o]), len(buyers[p] & buyers[o]), -o)
                  for o in buyers if o != p and buyers[p] & buyers[o]]
        similar[p] = [(j, -o) for j, _, o in sorted(scored, reverse=True)[:5]]
    want = []
    for c, own in bought.items():
        best = {}
        for p in own:
            for j, o in similar[p]:
                if o not in own:
                    best[o] = max(best.get(o, (0, 0)), (j, -p))
        order = sorted(best.items(), key=lambda x: (-x[1][0], x[0]))[:5]
        want += [(c, i + 1, o, j, -p) for i, (o, (j, p)) in enumerate(order)]
    assert sorted(map(tuple, recommend_products_to_customers(fact).collect())) == sorted(want)


def test_recommendations_shuffle_no_product_pairs(spark):
    fact = spark.range(40).selectExpr("id % 4 AS customer_key", "id AS product_key")
    plan = recommend_products_to_customers(fact)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "item_a" not in plan

"""Runnable jobs: each reads its input tables from a folder and returns a DataFrame.

A job takes ``(spark, folder)``, where ``folder`` holds Parquet tables named
``{table}.parquet``. Jobs that write tables take an optional
:class:`~starmart.sources.tables.TableStore`; without one they write to a new
store of their own under the session's warehouse folder, so runs never see
each other's output. A job's result is the table it wrote, read back, or a
report of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import BUILT_STAR, MART_NAMES, STORED_STAR, STORES, SUPPLIERS
from starmart.plans import (
    analytics, clustering, corrections, forecast, history, incremental, mart_refresh, marts, pipelines,
    pricing, quality, recommend, repair, returns, star, variants, warehouse,
)
from starmart.plans import feed as feed_plans
from starmart.plans.enriched import Star
from starmart.plans.enriched import enriched_sales as enriched_sales_plan
from starmart.plans.staging import clean_feed, staging_columns
from starmart.sources import exports
from starmart.sources.tables import TableStore, fresh_store, read_table, table_path

FEED = "pet_sale_feed"
FEED_FILES = "feed_files"


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else fresh_store(spark)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The feed cleaned into staging rows (lazy)."""
    return clean_feed(read_feed(spark, folder))


def read_stored_star(spark: SparkSession, folder: str) -> Star:
    return Star.read(spark, folder, STORED_STAR)


# Staging, dimensions and the fact, built from the flat feed.

def staging_sales(spark: SparkSession, folder: str, store: TableStore | None = None
                  ) -> DataFrame:
    """Clean the feed and write it as the staging table ``mock_data``."""
    return _store(spark, store).write(read_staging(spark, folder), BUILT_STAR.staging)


def _dimension_job(build, name: str):
    def job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
        return _store(spark, store).write(build(read_staging(spark, folder)), name)
    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the cleaned feed and write it."
    return job


dim_customers = _dimension_job(star.dim_customers, "dim_customers")
dim_sellers = _dimension_job(star.dim_sellers, "dim_sellers")
dim_products = _dimension_job(star.dim_products, "dim_products")
dim_stores = _dimension_job(star.dim_stores, "dim_stores")
dim_suppliers = _dimension_job(star.dim_suppliers, "dim_suppliers")
dim_dates = _dimension_job(star.dim_dates, "dim_dates")


def fact_sales(spark: SparkSession, folder: str, store: TableStore | None = None
               ) -> DataFrame:
    """Write the store and supplier dimensions, then the fact keyed against them."""
    store = _store(spark, store)
    staging = read_staging(spark, folder)
    stores = store.write(star.dim_stores(staging), BUILT_STAR.stores)
    suppliers = store.write(star.dim_suppliers(staging), BUILT_STAR.suppliers)
    return store.write(star.fact_sales(staging, stores, suppliers), BUILT_STAR.fact)


# Marts and analyses over the stored star.

def _star_job(build, name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return build(read_stored_star(spark, folder))
    job.__name__ = name
    job.__doc__ = (build.__doc__ or "").strip().split("\n")[0] or name
    return job


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact row once, with the attributes of its six dimensions."""
    return enriched_sales_plan(read_stored_star(spark, folder))


top_products_by_revenue = _star_job(marts.top_products_by_revenue, "top_products_by_revenue")
top_products_by_units = _star_job(marts.top_products_by_units, "top_products_by_units")
top_products_by_rating = _star_job(marts.top_products_by_rating, "top_products_by_rating")
best_customers = _star_job(marts.best_customers, "best_customers")
seller_performance = _star_job(marts.seller_performance, "seller_performance")
store_performance = _star_job(marts.store_performance, "store_performance")
supplier_analysis = _star_job(marts.supplier_analysis, "supplier_analysis")
monthly_sales_trends = _star_job(marts.monthly_sales_trends, "monthly_sales_trends")
yearly_sales_trends = _star_job(marts.yearly_sales_trends, "yearly_sales_trends")
product_review_metrics = _star_job(marts.product_review_metrics, "product_review_metrics")


def product_rating_insights(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_rating_insights(
        marts.product_review_metrics(read_stored_star(spark, folder)))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rating_sales_correlation(
        marts.product_review_metrics(read_stored_star(spark, folder)))


def rating_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rating_sales_regression(
        marts.product_review_metrics(read_stored_star(spark, folder)))


# Checks.

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(read_stored_star(spark, folder), STORED_STAR)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(read_stored_star(spark, folder), STORED_STAR)


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts(read_stored_star(spark, folder).tables(STORED_STAR))


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    staging = clean_feed(feed)
    stores = star.dim_stores(staging)
    suppliers = star.dim_suppliers(staging)
    return quality.reconcile_load(feed, staging,
                                  star.fact_rows(staging, stores, suppliers))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_column_profile(read_feed(spark, folder))


# Analyses over the stored star.


revenue_rollup_country_category = _star_job(analytics.revenue_rollup_country_category,
                                            "revenue_rollup_country_category")
revenue_cube_pet_store_year = _star_job(analytics.revenue_cube_pet_store_year,
                                        "revenue_cube_pet_store_year")
monthly_revenue_by_pet_category = _star_job(analytics.monthly_revenue_by_pet_category,
                                            "monthly_revenue_by_pet_category")
month_over_month_growth = _star_job(analytics.month_over_month_growth,
                                    "month_over_month_growth")
running_revenue_ytd = _star_job(analytics.running_revenue_ytd, "running_revenue_ytd")
product_rank_within_category = _star_job(analytics.product_rank_within_category,
                                         "product_rank_within_category")
top_customer_per_country = _star_job(analytics.top_customer_per_country,
                                     "top_customer_per_country")
top3_products_per_pet_category = _star_job(analytics.top3_products_per_pet_category,
                                           "top3_products_per_pet_category")
customer_rfm_scores = _star_job(analytics.customer_rfm_scores, "customer_rfm_scores")
customer_monthly_cohorts = _star_job(analytics.customer_monthly_cohorts,
                                     "customer_monthly_cohorts")
repeat_purchase_rate = _star_job(analytics.repeat_purchase_rate, "repeat_purchase_rate")
pareto_product_revenue = _star_job(analytics.pareto_product_revenue, "pareto_product_revenue")
customer_lifetime_summary = _star_job(analytics.customer_lifetime_summary,
                                      "customer_lifetime_summary")
customer_seller_country_flow = _star_job(analytics.customer_seller_country_flow,
                                         "customer_seller_country_flow")
weekday_sales_profile = _star_job(analytics.weekday_sales_profile, "weekday_sales_profile")
daily_sales_gap_filled = _star_job(analytics.daily_sales_gap_filled, "daily_sales_gap_filled")
rolling_7day_revenue = _star_job(analytics.rolling_7day_revenue, "rolling_7day_revenue")
supplier_monthly_trend = _star_job(analytics.supplier_monthly_trend, "supplier_monthly_trend")
product_price_elasticity = _star_job(analytics.product_price_elasticity,
                                     "product_price_elasticity")
category_price_elasticity = _star_job(pricing.category_price_elasticity,
                                      "category_price_elasticity")
returns_matched_to_purchases = _star_job(returns.returns_matched_to_purchases,
                                         "returns_matched_to_purchases")
store_category_mix = _star_job(analytics.store_category_mix, "store_category_mix")
seller_category_mix = _star_job(analytics.seller_category_mix, "seller_category_mix")
customer_reorder_interval = _star_job(analytics.customer_reorder_interval,
                                      "customer_reorder_interval")
approx_price_quantiles_by_category = _star_job(analytics.approx_price_quantiles_by_category,
                                               "approx_price_quantiles_by_category")


def product_pairs_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_pairs_bought_together(read_table(spark, folder, "wh_fact_sales"))


def product_pairs_lift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_pairs_lift(read_table(spark, folder, "wh_fact_sales"))


def price_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_band_histogram(read_table(spark, folder, "wh_fact_sales"))


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customers_without_sales(read_table(spark, folder, "wh_customers"),
                                             read_table(spark, folder, "wh_fact_sales"))


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.products_never_sold(read_table(spark, folder, "wh_products"),
                                         read_table(spark, folder, "wh_fact_sales"))


def sales_outside_product_life(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_outside_product_life(read_table(spark, folder, "wh_fact_sales"),
                                                read_table(spark, folder, "wh_products"),
                                                read_table(spark, folder, "wh_dates"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(
        read_table(spark, folder, "wh_fact_sales"), read_table(spark, folder, "wh_dates"))


def approx_top_products_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products_heavy_hitters(read_table(spark, folder, "wh_fact_sales"))


def product_similarity_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_similarity_by_buyers(read_table(spark, folder, "wh_fact_sales"))


def recommend_products_to_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each customer up to five products like those they have bought."""
    return recommend.recommend_products_to_customers(read_table(spark, folder, "wh_fact_sales"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each product's monthly units, with a test on the last three known months."""
    return forecast.product_demand_forecast(read_table(spark, folder, "wh_fact_sales"),
                                            read_table(spark, folder, "wh_dates"))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each customer's revenue for 180 days, with a test on the last 180 known days."""
    return forecast.customer_value_forecast(read_table(spark, folder, "wh_fact_sales"),
                                            read_table(spark, folder, "wh_dates"))


# Feed analyses and checks.

def resolve_store_supplier_variants(spark: SparkSession, folder: str,
                                    store: TableStore | None = None) -> DataFrame:
    """Group the variants under which each store and supplier was entered.

    The two dimensions are written first, so that their keys stay what they are.
    """
    stores = dim_stores(spark, folder, store)
    suppliers = dim_suppliers(spark, folder, store)
    return variants.variant_groups(stores, STORES, "store").unionByName(
        variants.variant_groups(suppliers, SUPPLIERS, "supplier"))


def dedup_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.dedup_feed_rows(read_feed(spark, folder))


def conflicting_entity_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.conflicting_entity_attributes(read_staging(spark, folder))


def quarantine_unusable_sales(spark: SparkSession, folder: str,
                              store: TableStore | None = None) -> DataFrame:
    """Write feed rows that cannot become complete fact rows to ``quarantine_sales``."""
    feed = read_feed(spark, folder)
    flagged = feed_plans.quarantine_unusable_sales(feed, staging_columns(feed))
    return _store(spark, store).write(flagged, "quarantine_sales")


def values_lost_in_staging(spark: SparkSession, folder: str) -> DataFrame:
    """List the dates and amounts of the feed that cleaning turns into NULL."""
    feed = read_feed(spark, folder)
    return feed_plans.values_lost_in_staging(feed, staging_columns(feed))


def store_lookup_concat_key(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return feed_plans.store_lookup_concat_key(staging, star.dim_stores(staging))


def supplier_lookup_plain_equality(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return feed_plans.supplier_lookup_plain_equality(staging, star.dim_suppliers(staging))


def stores_differing_only_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.stores_differing_only_by_state(read_staging(spark, folder))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.price_change_history(read_staging(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str,
                          store: TableStore | None = None) -> DataFrame:
    """Write the type-2 customer history as ``customer_history``."""
    history = feed_plans.customer_history_scd2(read_staging(spark, folder))
    return _store(spark, store).write(history, "customer_history")


def sales_with_customer_at_sale_date(spark: SparkSession, folder: str,
                                     store: TableStore | None = None) -> DataFrame:
    """Every stored sale with its customer's country on the day of sale and now."""
    return history.sales_with_customer_at_sale_date(
        read_table(spark, folder, "wh_fact_sales"), read_table(spark, folder, "wh_dates"),
        customer_history_scd2(spark, folder, store))


# Changes to the stored star. A table is read from the store when an earlier run
# has changed it there, else from ``folder``; the changed table goes to the
# store under the stored name, so that later feeds build on it.

def _latest(spark: SparkSession, folder: str, store: TableStore, name: str) -> DataFrame:
    return store.read(name) if store.exists(name) else read_table(spark, folder, name)


def upsert_products_into_warehouse(spark: SparkSession, folder: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Merge the feed's products into the stored ones and replace the product dimension."""
    store = _store(spark, store)
    merged = warehouse.upsert_products(_latest(spark, folder, store, "wh_products"),
                                       read_staging(spark, folder))
    return store.write(merged, "wh_products")


def store_dimension_merge(spark: SparkSession, folder: str,
                          store: TableStore | None = None) -> DataFrame:
    """Add the feed's new stores to the stored ones and replace the store dimension."""
    store = _store(spark, store)
    merged = warehouse.merge_stores(_latest(spark, folder, store, "wh_stores"),
                                    read_staging(spark, folder))
    return store.write(merged, "wh_stores")


def append_sales_to_warehouse_fact(spark: SparkSession, folder: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Append the feed's new sales to the stored fact.

    The store's ``wh_fact_sales`` begins with the stored fact, which is not
    copied; each run appends only sales whose id it does not hold yet, so a
    rerun or a restart adds nothing twice. Returns the rows this run appended.
    """
    store = _store(spark, store)
    return warehouse.append_fact(store, _latest(spark, folder, store, "wh_fact_sales"),
                                 table_path(folder, "wh_fact_sales"), read_staging(spark, folder),
                                 _latest(spark, folder, store, "wh_stores"),
                                 _latest(spark, folder, store, "wh_suppliers"))


def _latest_star(spark: SparkSession, folder: str, store: TableStore) -> Star:
    return Star.from_tables({name: _latest(spark, folder, store, name)
                             for name in STORED_STAR.star_tables()}, STORED_STAR)


def incremental_warehouse_load(spark: SparkSession, folder: str,
                               store: TableStore | None = None) -> DataFrame:
    """Fold the feed into all seven stored star tables; report what each gained and changed.

    The tables change together or, on a failure, not at all.
    """
    store = _store(spark, store)
    report = incremental.fold_feed(_latest_star(spark, folder, store), read_staging(spark, folder),
                                   store, table_path(folder, "wh_fact_sales"))
    return spark.createDataFrame(
        [(c.table_name, c.rows_before, c.rows_inserted, c.rows_updated, c.rows_after) for c in report],
        "table_name string, rows_before long, rows_inserted long, rows_updated long, rows_after long")


def incremental_mart_refresh(spark: SparkSession, folder: str,
                             store: TableStore | None = None) -> DataFrame:
    """Fold the feed into the stored star and bring the six marts up to date; list their entries.

    Sales that an earlier run has counted aren't read again.
    """
    store = _store(spark, store)
    return mart_refresh.mart_entries(mart_refresh.refresh_marts(
        _latest_star(spark, folder, store), read_staging(spark, folder), store,
        table_path(folder, "wh_fact_sales")))


def restore_missing_dimension_rows(spark: SparkSession, folder: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Add the dimension rows that stored sales refer to but earlier loads lost; report them."""
    store = _store(spark, store)
    return repair.restore_missing_dimension_rows(
        _latest_star(spark, folder, store), read_staging(spark, folder), store,
        lambda name: table_path(folder, name))


def cluster_star_by_key(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the stored star in key order over all files of each table; report the files."""
    store = _store(spark, store)
    return clustering.cluster_star_by_key(_latest_star(spark, folder, store), store)


def export_fact_by_month(spark: SparkSession, folder: str,
                         store: TableStore | None = None) -> DataFrame:
    """Write the stored fact partitioned by sale year and month; report each partition."""
    rows = warehouse.fact_with_month(read_table(spark, folder, "wh_fact_sales"),
                                     read_table(spark, folder, "wh_dates"))
    written = _store(spark, store).write(rows, "fact_by_month",
                                         partition_by=["year_num", "month_num"])
    return warehouse.partition_report(written)


# Export files.

def discover_export_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, FEED_FILES)
    exports.require_export_files(files)
    return exports.discover_export_files(files)


def parse_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.parse_export_files(read_table(spark, folder, FEED_FILES))


def delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Show what every delivered export file changed against the one before it."""
    return corrections.delivery_corrections(read_table(spark, folder, FEED_FILES))


def quarantine_malformed_records(spark: SparkSession, folder: str,
                                 store: TableStore | None = None) -> DataFrame:
    """Write export records that break the fixed schema to ``quarantine_records``."""
    files = exports.latest_export_versions(read_table(spark, folder, FEED_FILES))
    bad = exports.malformed_records(exports.export_records(files))
    return _store(spark, store).write(bad, "quarantine_records")


# End-to-end loads.

def star_load_from_exports(spark: SparkSession, folder: str,
                           store: TableStore | None = None) -> DataFrame:
    """Load staging and the star from the delivered export files; report row counts."""
    staging = pipelines.staging_from_exports(read_table(spark, folder, FEED_FILES))
    return quality.row_counts(pipelines.load_star(staging, _store(spark, store)))


def star_load_from_csv_folder(spark: SparkSession, exports_folder: str,
                              store: TableStore | None = None) -> DataFrame:
    """Load staging and the star from a folder of CSV export files; report every column."""
    files = exports.export_folder_files(spark, exports_folder)
    staging = pipelines.staging_from_exports(files)
    return quality.column_report(pipelines.load_star(staging, _store(spark, store)))


def mart_load_from_warehouse(spark: SparkSession, folder: str,
                             store: TableStore | None = None) -> DataFrame:
    """Build and replace the six marts; report row counts."""
    tables = pipelines.load_marts(read_stored_star(spark, folder), _store(spark, store))
    return quality.row_counts(tables, "mart_name")


def check_mart_tables(spark: SparkSession, folder: str,
                      store: TableStore | None = None) -> DataFrame:
    """Check the stored marts for repeated keys and missing values; load them if there are none."""
    store = _store(spark, store)
    if not store.exists(MART_NAMES[0]):
        pipelines.load_marts(read_stored_star(spark, folder), store)
    return quality.check_marts({name: store.read(name) for name in MART_NAMES})


def exports_to_marts_refresh(spark: SparkSession, folder: str,
                             store: TableStore | None = None) -> DataFrame:
    """Refresh staging, the star and the marts from the export files; report row counts."""
    return quality.row_counts(pipelines.refresh_all(read_table(spark, folder, FEED_FILES),
                                                    _store(spark, store)))

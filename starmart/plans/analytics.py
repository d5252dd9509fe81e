"""Analyses over the stored star: subtotals, calendar series, rankings, customers, baskets.

All run as joins, aggregations and windows whose partitions are bounded:
windows are either confined to small aggregated tables with a fixed bound
(months of a year) or replaced by the range-partitioned operators of
:mod:`starmart.operators.sequence`, so no large group is gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import (
    as_double, exact_ratio_2dp, exact_sum, mean_2dp, share, total_orders, total_revenue,
    total_units,
)
from starmart.operators.pairs import basket_items, cooccurrence_counts, most_similar_items
from starmart.operators.sequence import previous_row, running_totals
from starmart.operators.topk import top_per_group
from starmart.plans.enriched import Star, attach
from starmart.session import checkpoint_dir


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row (a join without a key)."""
    return (df.withColumn("_scalar", F.lit(0))
            .join(one_row.withColumn("_scalar", F.lit(0)), "_scalar").drop("_scalar"))


def _fact_with(star: Star, customers: list[str] = (), products: list[str] = (),
               sellers: list[str] = (), stores: list[str] = (), dates: list[str] = ()
               ) -> DataFrame:
    """Fact rows with only the dimension columns an analysis needs (left joins)."""
    df = star.fact
    for dim, key, cols in ((star.customers, "customer_key", customers),
                           (star.products, "product_key", products),
                           (star.sellers, "seller_key", sellers),
                           (star.stores, "store_key", stores),
                           (star.dates, "date_key", dates)):
        if cols:
            df = df.join(dim.select(key, *cols), key, "left")
    return df


def revenue_rollup_country_category(star: Star) -> DataFrame:
    """Revenue by customer country and product category, with country and grand totals."""
    rows = _fact_with(star, customers=["customer_country"], products=["product_category"])
    agg = rows.rollup("customer_country", "product_category").agg(
        F.grouping_id().alias("_gid"), total_orders().alias("total_orders"),
        total_units().alias("total_units_sold"), total_revenue().alias("total_revenue"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country")
             .otherwise("total"))
    return agg.select("customer_country", "product_category", level.alias("grouping_level"),
                      "total_orders", "total_units_sold", "total_revenue")


def revenue_cube_pet_store_year(star: Star) -> DataFrame:
    """Units and revenue over all subsets of pet category, store country and year."""
    rows = _fact_with(star, products=["pet_category"], stores=["store_country"],
                      dates=["year_num"])
    return rows.cube("pet_category", "store_country", "year_num").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        total_units().alias("total_units_sold"), total_revenue().alias("total_revenue"))


# Pet categories given their own revenue column, in column order.
PET_CATEGORY_COLUMNS = [
    ("Cats", "revenue_cats"), ("Dogs", "revenue_dogs"), ("Birds", "revenue_birds"),
    ("Fish", "revenue_fish"), ("Reptiles", "revenue_reptiles"),
    ("Small Pets", "revenue_small_pets"),
]


def monthly_revenue_by_pet_category(star: Star) -> DataFrame:
    """Monthly revenue pivoted into one column per pet category, plus the rest."""
    rows = _fact_with(star, products=["pet_category"], dates=["year_num", "month_num"])
    cat, price = F.col("pet_category"), F.col("sale_total_price")
    known = [label for label, _ in PET_CATEGORY_COLUMNS]
    cells = [F.coalesce(as_double(F.sum(F.when(cat == label, price))), F.lit(0.0)).alias(name)
             for label, name in PET_CATEGORY_COLUMNS]
    other = F.coalesce(as_double(F.sum(F.when(cat.isNull() | ~cat.isin(*known), price))),
                       F.lit(0.0)).alias("revenue_other")
    return rows.groupBy("year_num", "month_num").agg(*cells, other)


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month with a known date, as exact decimal ``_rev``."""
    rows = _fact_with(star, dates=["year_num", "month_num"])
    return (rows.where(F.col("year_num").isNotNull() & F.col("month_num").isNotNull())
            .groupBy("year_num", "month_num").agg(exact_sum().alias("_rev")))


def with_previous_period(periods: DataFrame, keys: list[str], columns: list[str], value: str
                         ) -> DataFrame:
    """Rows of ``periods`` (one per ``keys`` and integer period ``_idx``) with their
    ``columns`` and ``_prev``, the ``value`` of the same keys' period ``_idx - 1``.

    Each row is sent to its own period and to the next one, and one aggregation
    folds the two together, so the periods are computed once (no self-join
    reading the source twice) and no window orders a key's periods in a task.
    NULL keys form a group of their own.
    """
    fields = [F.col(c) for c in columns]
    sent = periods.select(*keys, F.explode(F.array(
        F.struct(F.col("_idx").alias("_i"), F.lit(True).alias("_own"), *fields),
        F.struct((F.col("_idx") + 1).alias("_i"), F.lit(False).alias("_own"), *fields),
    )).alias("_p"))
    own = F.col("_p._own")
    folded = sent.groupBy(*keys, F.col("_p._i").alias("_idx")).agg(
        F.max(own.cast("int")).alias("_has_own"),
        *[F.max(F.when(own, F.col(f"_p.{c}"))).alias(c) for c in columns],
        F.max(F.when(~own, F.col(f"_p.{value}"))).alias("_prev"))
    return folded.where(F.col("_has_own") == 1).drop("_has_own")


def _growth_pct(current: str, previous: str) -> Column:
    cur, before = F.col(current).cast("decimal(38,2)"), F.col(previous).cast("decimal(38,2)")
    return F.when(before != 0, exact_ratio_2dp((cur - before) * 100, before))


def month_over_month_growth(star: Star) -> DataFrame:
    """Each month's revenue next to the previous calendar month's, with the change in percent."""
    months = monthly_revenue(star).withColumn(
        "_idx", F.col("year_num") * 12 + F.col("month_num") - 1)
    joined = with_previous_period(months, [], ["year_num", "month_num", "_rev"], "_rev")
    return joined.select("year_num", "month_num", as_double("_rev").alias("total_revenue"),
                         as_double("_prev").alias("prev_month_revenue"),
                         _growth_pct("_rev", "_prev").alias("growth_pct"))


def supplier_monthly_trend(star: Star) -> DataFrame:
    """Orders, units and revenue per supplier and calendar month, with the change in
    revenue against the same supplier's previous calendar month.

    Sales without a known date are left out. A NULL or unmatched supplier key
    is a supplier group of its own, as in the marts. The fact is aggregated per
    supplier and month before the previous month is folded in and the supplier
    attributes are joined, so only the small per-month table moves afterwards.
    """
    rows = _fact_with(star, dates=["year_num", "month_num"]).where(
        F.col("year_num").isNotNull() & F.col("month_num").isNotNull())
    months = rows.groupBy("supplier_key", "year_num", "month_num").agg(
        total_orders().alias("total_orders"), total_units().alias("total_units_sold"),
        exact_sum().alias("_rev")).withColumn(
        "_idx", F.col("year_num") * 12 + F.col("month_num") - 1)
    joined = with_previous_period(
        months, ["supplier_key"],
        ["year_num", "month_num", "total_orders", "total_units_sold", "_rev"], "_rev")
    named = attach(joined, star.suppliers, "supplier_key", ["supplier_name", "supplier_country"])
    return named.select(
        "supplier_key", "supplier_name", "supplier_country", "year_num", "month_num",
        "total_orders", "total_units_sold", as_double("_rev").alias("total_revenue"),
        as_double("_prev").alias("prev_month_revenue"),
        _growth_pct("_rev", "_prev").alias("growth_pct"))


def product_price_elasticity(star: Star) -> DataFrame:
    """Units and average unit price per product and calendar month, with the percent
    change of both against the product's previous calendar month and their ratio
    (percent change in units over percent change in price, the price elasticity
    of demand), for pricing reviews.

    Sales without a known date are left out; a NULL or unmatched product key is
    a product group of its own. The average price is revenue over units. The
    price change is taken from exact decimals, ``rev * prev_units - prev_rev *
    units`` over ``prev_rev * units``, so equal prices give exactly zero change
    and no elasticity. The fact is aggregated per product and month first, and
    the previous month is folded in by one aggregation over that small table.
    """
    rows = _fact_with(star, dates=["year_num", "month_num"]).where(
        F.col("year_num").isNotNull() & F.col("month_num").isNotNull())
    months = rows.groupBy("product_key", "year_num", "month_num").agg(
        total_units().alias("total_units_sold"),
        exact_sum().cast("decimal(38,2)").alias("_rev"))
    months = months.select(
        "*", (F.col("year_num") * 12 + F.col("month_num") - 1).alias("_idx"),
        F.struct(F.col("total_units_sold").alias("u"), F.col("_rev").alias("r")).alias("_pv"))
    joined = with_previous_period(
        months, ["product_key"], ["year_num", "month_num", "total_units_sold", "_rev", "_pv"],
        "_pv")
    u, rev = F.col("total_units_sold"), F.col("_rev")
    pu, prev_rev = F.col("_prev.u"), F.col("_prev.r")
    price = F.when(u > 0, as_double(rev) / as_double(u))
    prev_price = F.when(pu > 0, as_double(prev_rev) / as_double(pu))
    units_pct = F.when(pu != 0, as_double(u - pu) * 100 / as_double(pu))
    price_den = prev_rev * u
    price_pct = F.when((u > 0) & (pu > 0) & (price_den != 0),
                       as_double(rev * pu - price_den) * 100 / as_double(price_den))
    measured = joined.select(
        "product_key", "year_num", "month_num", "total_units_sold",
        price.alias("avg_unit_price"), pu.alias("prev_units_sold"),
        prev_price.alias("prev_avg_unit_price"), units_pct.alias("units_change_pct"),
        price_pct.alias("price_change_pct"))
    elasticity = F.when(F.col("price_change_pct") != 0,
                        F.col("units_change_pct") / F.col("price_change_pct"))
    named = attach(measured, star.products, "product_key", ["product_name", "product_category"])
    return named.select(
        "product_key", "product_name", "product_category", "year_num", "month_num",
        "total_units_sold", "avg_unit_price", "prev_units_sold", "prev_avg_unit_price",
        "units_change_pct", "price_change_pct", elasticity.alias("price_elasticity"))


def category_mix(star: Star, key: str, dimension: DataFrame, attributes: list[str]
                 ) -> DataFrame:
    """Orders, units and revenue per ``key`` (a store or seller) and product category,
    with the category's share of that key's revenue.

    Every fact row counts; a NULL or unmatched key, and a NULL category, form
    groups of their own. Totals per key are a window sum over the per-category
    aggregate, whose key partitions hold at most one row per category however
    many sales a key has, so the fact is aggregated once; the share is NULL
    when the key's revenue is not positive.
    """
    rows = _fact_with(star, products=["product_category"])
    cells = rows.groupBy(key, "product_category").agg(
        total_orders().alias("total_orders"), total_units().alias("total_units_sold"),
        exact_sum().alias("_rev"))
    joined = cells.withColumn("_key_rev", F.sum("_rev").over(Window.partitionBy(key)))
    named = attach(joined, dimension, key, attributes)
    share_of_key = F.when(F.col("_key_rev") > 0, as_double("_rev") / as_double("_key_rev"))
    return named.select(
        key, *attributes, "product_category", "total_orders", "total_units_sold",
        as_double("_rev").alias("total_revenue"), share_of_key.alias("revenue_share"))


def store_category_mix(star: Star) -> DataFrame:
    """Each product category's share of every store's revenue, for assortment reviews."""
    return category_mix(star, "store_key", star.stores,
                        ["store_name", "store_city", "store_country"])


def seller_category_mix(star: Star) -> DataFrame:
    """Each product category's share of every seller's revenue, for seller coaching."""
    return category_mix(star, "seller_key", star.sellers,
                        ["seller_first_name", "seller_last_name", "seller_country"])


def running_revenue_ytd(star: Star) -> DataFrame:
    """Monthly revenue with the year-to-date total; a year has at most 12 month rows."""
    months = monthly_revenue(star)
    ytd = Window.partitionBy("year_num").orderBy("month_num").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return months.select("year_num", "month_num", as_double("_rev").alias("total_revenue"),
                         as_double(F.sum("_rev").over(ytd)).alias("ytd_revenue"))


def product_revenue(star: Star, attributes: list[str] = ()) -> DataFrame:
    """Per non-NULL product key: exact revenue ``_rev`` and units, with product attributes."""
    agg = (star.fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
           .agg(exact_sum().alias("_rev"), total_units().alias("total_units_sold")))
    return attach(agg, star.products, "product_key", list(attributes)) if attributes else agg


def rank_within_groups(values: DataFrame, group: str, value: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}rank`` and ``{prefix}dense_rank`` of ``value`` (descending, NULL lowest)
    within ``group``.

    Distinct (group, value) pairs are counted, and running totals over them in
    descending order give, for each value, the rows and the distinct values
    ranked above it.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc_nulls_last()]
    run = running_totals(counted, [group], order,
                         {"_rows_to": F.col("_n"), "_vals_to": F.lit(1)})
    ranks = run.select(group, value,
                       (F.col("_rows_to") - F.col("_n") + 1).cast("int").alias(f"{prefix}rank"),
                       F.col("_vals_to").cast("int").alias(f"{prefix}dense_rank"))
    cond = values[group].eqNullSafe(ranks[group]) & values[value].eqNullSafe(ranks[value])
    return values.join(ranks, cond).drop(ranks[group]).drop(ranks[value])


def product_rank_within_category(star: Star) -> DataFrame:
    products = product_revenue(star, ["product_category"]).select(
        "product_key", "product_category", as_double("_rev").alias("total_revenue"))
    ranked = rank_within_groups(products, "product_category", "total_revenue", "revenue_")
    return ranked.select("product_key", "product_category", "total_revenue",
                         F.col("revenue_rank"), F.col("revenue_dense_rank")
                         .alias("dense_revenue_rank"))


def top_customer_per_country(star: Star) -> DataFrame:
    per_customer = (star.fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                    .agg(total_orders().alias("total_orders"), exact_sum().alias("_rev")))
    named = attach(per_customer, star.customers, "customer_key",
                   ["customer_country", "customer_first_name", "customer_last_name"])
    best = top_per_group(named, ["customer_country"],
                         [F.col("_rev").desc_nulls_last(), F.col("customer_key").asc()], 1)
    return best.select(
        "customer_country", "customer_key",
        F.concat_ws(" ", "customer_first_name", "customer_last_name").alias("customer_name"),
        "total_orders", as_double("_rev").alias("total_revenue"))


def top3_products_per_pet_category(star: Star) -> DataFrame:
    products = product_revenue(star, ["pet_category", "product_name"])
    top = top_per_group(products, ["pet_category"],
                        [F.col("total_units_sold").desc_nulls_last(),
                         F.col("_rev").desc_nulls_last(), F.col("product_key").asc()], 3,
                        "rank_in_category")
    return top.select("pet_category", F.col("rank_in_category").cast("int"), "product_key",
                      "product_name", "total_units_sold",
                      as_double("_rev").alias("total_revenue"))


def _dated_customer_rows(star: Star) -> DataFrame:
    rows = _fact_with(star, dates=["full_date"])
    return rows.where(F.col("customer_key").isNotNull() & F.col("full_date").isNotNull())


def _score(counted: DataFrame, value: str, ascending: bool, n_col: str, name: str
           ) -> DataFrame:
    """Score 1-5 per distinct value: ceil(5 * c / N), where c counts customers whose value
    is at most this one (``ascending``) or at least this one; NULL is below every value."""
    order = [F.col(value).asc_nulls_first()] if ascending else [F.col(value).desc_nulls_last()]
    values = counted.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    run = running_totals(values.withColumn("_all", F.lit(0)), ["_all"], order,
                         {"_c": F.col("_n")})
    return run.select(value, "_c")


def customer_rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores."""
    rows = _dated_customer_rows(star)
    reference = rows.agg(F.max("full_date").alias("_ref"))
    per_customer = rows.groupBy("customer_key").agg(
        F.max("full_date").alias("_last"), total_orders().alias("frequency"),
        exact_sum().alias("_monetary"))
    # One row per customer, read by the three scores and the result: written once
    # to the reliable checkpoint folder instead of aggregating the fact four times.
    checkpoint_dir(per_customer.sparkSession)
    per_customer = with_scalar(per_customer, reference).select(
        "customer_key", F.datediff("_ref", "_last").cast("int").alias("recency_days"),
        "frequency", as_double("_monetary").alias("monetary")).checkpoint(eager=True)
    total = per_customer.agg(F.count(F.lit(1)).alias("_N"))
    scored = per_customer
    for value, asc, name in (("recency_days", False, "r_score"), ("frequency", True, "f_score"),
                             ("monetary", True, "m_score")):
        counts = _score(per_customer, value, asc, "_N", name)
        scored = scored.join(counts.withColumnRenamed(value, f"_{name}_v"),
                             scored[value].eqNullSafe(F.col(f"_{name}_v")), "left") \
            .drop(f"_{name}_v").withColumnRenamed("_c", f"_{name}_c")
    scored = with_scalar(scored, total)
    return scored.select(
        "customer_key", "recency_days", "frequency", "monetary",
        *[F.ceil(F.lit(5) * F.col(f"_{s}_c") / F.col("_N")).cast("int").alias(s)
          for s in ("r_score", "f_score", "m_score")])


def customer_reorder_interval(star: Star) -> DataFrame:
    """Days between each customer's consecutive orders: the mean and the exact median,
    for customers with at least two orders.

    An order is a customer's distinct sale id among fact rows with a known date,
    dated by the earliest date of its lines, and ordered by date and then sale
    id. The mean interval is (last date - first date) / (orders - 1), as the
    consecutive intervals add up to that span. For the median, the previous
    order and each interval's position among the customer's sorted intervals
    come from operators that work on slices of its orders, so a customer with a
    large share of the orders is spread over many tasks; only the one or two
    middle intervals of each customer are then averaged.
    """
    rows = _fact_with(star, dates=["full_date"]).where(
        F.col("customer_key").isNotNull() & F.col("source_sale_id").isNotNull()
        & F.col("full_date").isNotNull())
    orders = rows.groupBy("customer_key", "source_sale_id").agg(
        F.min("full_date").alias("order_date"))
    spans = orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")).where(F.col("orders") >= 2)
    order = [F.col("order_date").asc(), F.col("source_sale_id").asc()]
    prev = previous_row(orders, ["customer_key"], order, ["order_date"],
                        slices=F.col("order_date"))
    intervals = prev.where(F.col("prev_exists")).select(
        "customer_key", "source_sale_id",
        F.datediff("order_date", "prev_order_date").alias("_gap"))
    # Sale ids are distinct, so at most a million of a customer's equal intervals share a slice.
    million = F.floor(F.col("source_sale_id") / 1_000_000)
    ranked = running_totals(intervals, ["customer_key"],
                            [F.col("_gap").asc(), F.col("source_sale_id").asc()],
                            {"_pos": F.lit(1)}, slices=F.struct("_gap", million))
    # With m = orders - 1 intervals, the middle positions are (m + 1) div 2 and m div 2 + 1.
    m = F.col("orders") - 1
    middle = ranked.join(spans.select("customer_key", "orders"), "customer_key").where(
        (F.col("_pos") == F.floor((m + 1) / 2)) | (F.col("_pos") == F.floor(m / 2) + 1))
    medians = middle.groupBy("customer_key").agg(
        F.avg(as_double("_gap")).alias("median_interval_days"))
    return spans.join(medians, "customer_key").select(
        "customer_key", "orders", "first_order_date", "last_order_date",
        (as_double(F.datediff("last_order_date", "first_order_date"))
         / as_double(F.col("orders") - 1)).alias("mean_interval_days"),
        "median_interval_days")


def customer_monthly_cohorts(star: Star) -> DataFrame:
    """Active customers of each first-purchase cohort by months since the first month."""
    rows = _dated_customer_rows(star).select(
        "customer_key", (F.year("full_date") * 12 + F.month("full_date") - 1).alias("_m"))
    active = rows.distinct()
    first = active.groupBy("customer_key").agg(F.min("_m").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_key")
              .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    out = counts.join(sizes, "_cohort")
    cohort_month = (F.floor(F.col("_cohort") / 12) * 100 + F.col("_cohort") % 12 + 1)
    return out.select(cohort_month.cast("int").alias("cohort_month"),
                      F.col("months_since").cast("int"), "active_customers", "cohort_size",
                      share("active_customers", "cohort_size", 4).alias("retention"))


def repeat_purchase_rate(star: Star) -> DataFrame:
    rows = _fact_with(star, dates=["year_num"]).where(
        F.col("customer_key").isNotNull() & F.col("source_sale_id").isNotNull()
        & F.col("year_num").isNotNull())
    per = rows.groupBy("year_num", "customer_key").agg(
        F.count_distinct("source_sale_id").alias("_orders"))
    out = per.groupBy("year_num").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers"))
    return out.select("year_num", "customers", "repeat_customers",
                      share("repeat_customers", "customers", 4).alias("repeat_rate"))


def product_pairs_bought_together(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    pairs = cooccurrence_counts(fact, "source_sale_id", "product_key")
    return pairs.where(F.col("together") >= min_orders).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"))


def product_pairs_lift(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Association measures of the product pairs bought together in at least ``min_orders`` orders.

    An order is a sale id holding at least one product. ``support`` is the
    share of orders holding both products, ``confidence_a_to_b`` the share of
    orders with ``product_a`` that also hold ``product_b`` (and the reverse),
    and ``lift`` the ratio of the observed support to the support expected if
    the two products were bought independently. Order counts per product are
    one grouped aggregate; the total is a one-row aggregate joined on a constant.
    """
    orders = basket_items(fact, "source_sale_id", "product_key")
    per_product = orders.groupBy("_i").agg(F.count(F.lit(1)).alias("_orders"))
    total = orders.select("_b").distinct().agg(F.count(F.lit(1)).alias("_N"))
    pairs = product_pairs_bought_together(fact, min_orders)
    a = per_product.select(F.col("_i").alias("product_a"),
                           F.col("_orders").alias("orders_with_a"))
    b = per_product.select(F.col("_i").alias("product_b"),
                           F.col("_orders").alias("orders_with_b"))
    joined = with_scalar(pairs.join(a, "product_a").join(b, "product_b"), total)
    together, n = as_double("orders_together"), as_double("_N")
    return joined.select(
        "product_a", "product_b", "orders_together", "orders_with_a", "orders_with_b",
        (together / n).alias("support"),
        (together / as_double("orders_with_a")).alias("confidence_a_to_b"),
        (together / as_double("orders_with_b")).alias("confidence_b_to_a"),
        (together * n / (as_double("orders_with_a") * as_double("orders_with_b")))
        .alias("lift"))


def pareto_product_revenue(star: Star) -> DataFrame:
    """ABC classes by cumulative revenue share, products in descending revenue order."""
    products = product_revenue(star).where(F.col("_rev") > 0)
    total = products.agg(F.sum("_rev").alias("_total"))
    run = running_totals(products.withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("_rev").desc(), F.col("product_key").asc()],
                         {"_cum": F.col("_rev"), "revenue_rank": F.lit(1)})
    run = with_scalar(run, total)
    cum, before, total = F.col("_cum"), F.col("_cum") - F.col("_rev"), F.col("_total")
    # Class limits compared exactly, in decimals: share before < 0.80 is
    # revenue before < 0.80 * total.
    abc = (F.when(before < total * F.lit(0.80).cast("decimal(3,2)"), "A")
           .when(before < total * F.lit(0.95).cast("decimal(3,2)"), "B").otherwise("C"))
    return run.select("product_key", as_double("_rev").alias("total_revenue"),
                      F.col("revenue_rank").cast("long"),
                      (cum.cast("double") / total.cast("double")).alias("cumulative_share"),
                      abc.alias("abc_class"))


def customer_lifetime_summary(star: Star) -> DataFrame:
    rows = _fact_with(star, dates=["full_date"]).where(F.col("customer_key").isNotNull())
    return rows.groupBy("customer_key").agg(
        F.min("full_date").alias("first_purchase_date"),
        F.max("full_date").alias("last_purchase_date"),
        F.count_distinct("full_date").alias("active_days"),
        total_orders().alias("total_orders"), total_units().alias("total_units_sold"),
        total_revenue().alias("total_revenue"))


def customer_seller_country_flow(star: Star) -> DataFrame:
    rows = _fact_with(star, customers=["customer_country"], sellers=["seller_country"])
    flows = rows.groupBy("customer_country", "seller_country").agg(
        total_orders().alias("total_orders"), exact_sum().alias("_rev"))
    total = star.fact.agg(F.sum("sale_total_price").alias("_total"))
    joined = with_scalar(flows, total)
    ratio = F.when(F.col("_total") != 0,
                   F.col("_rev").cast("double") / F.col("_total").cast("double"))
    return joined.select("customer_country", "seller_country", "total_orders",
                         as_double("_rev").alias("total_revenue"),
                         ratio.alias("revenue_share"))


def weekday_sales_profile(star: Star) -> DataFrame:
    rows = _fact_with(star, dates=["full_date"]).where(F.col("full_date").isNotNull())
    iso = ((F.dayofweek("full_date") + 5) % 7 + 1).cast("int")
    return rows.groupBy(iso.alias("weekday_num"),
                        F.date_format("full_date", "EEEE").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("sale_lines"), total_orders().alias("total_orders"),
        total_revenue().alias("total_revenue"),
        mean_2dp("sale_total_price").alias("avg_line_value"))


# Price bands of a sale line's value: label and lower bound, upper bound
# excluded; values below 0 are 'negative' and NULL is 'unknown'.
PRICE_BANDS = [("0-10", 0), ("10-25", 10), ("25-50", 25), ("50-100", 50),
               ("100-250", 100), ("250-500", 250), ("500-1000", 500), ("1000+", 1000)]


def price_band(c: Column) -> Column:
    band = F.when(c.isNull(), "unknown").when(c < 0, "negative")
    for (label, low), nxt in zip(PRICE_BANDS, PRICE_BANDS[1:] + [(None, None)]):
        band = band.when(c < nxt[1], label) if nxt[1] is not None else band.otherwise(label)
    return band


def price_band_histogram(fact: DataFrame) -> DataFrame:
    return fact.groupBy(price_band(F.col("sale_total_price")).alias("band")).agg(
        F.count(F.lit(1)).alias("sale_lines"), total_units().alias("total_units_sold"),
        total_revenue().alias("total_revenue"))


def customers_without_sales(customers: DataFrame, fact: DataFrame) -> DataFrame:
    sold = fact.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return customers.join(sold, "customer_key", "left_anti").select(
        "customer_key", "customer_country", "customer_email")


def products_never_sold(products: DataFrame, fact: DataFrame) -> DataFrame:
    sold = fact.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return products.join(sold, "product_key", "left_anti").select(
        "product_key", "product_name", "product_category")


def sales_outside_product_life(fact: DataFrame, products: DataFrame, dates: DataFrame
                               ) -> DataFrame:
    rows = (fact.select("sale_key", "product_key", "date_key")
            .join(products.select("product_key", "product_release_date", "product_expiry_date"),
                  "product_key")
            .join(dates.select("date_key", "full_date"), "date_key"))
    d = F.col("full_date")
    violation = (F.when(d < F.col("product_release_date"), "before_release")
                 .when(d > F.col("product_expiry_date"), "after_expiry"))
    return rows.select("sale_key", "product_key", "full_date", "product_release_date",
                       "product_expiry_date", violation.alias("violation")
                       ).where(F.col("violation").isNotNull())


def _daily(star: Star) -> DataFrame:
    rows = _fact_with(star, dates=["full_date"]).where(F.col("full_date").isNotNull())
    return rows.groupBy(F.col("full_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("sale_lines"), exact_sum().alias("_rev"))


def _day_series(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale day (one row per day)."""
    bounds = daily.agg(F.min("sale_day").alias("_lo"), F.max("sale_day").alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day")))
                         .alias("sale_day"))


def daily_sales_gap_filled(star: Star) -> DataFrame:
    daily = _daily(star)
    days = _day_series(daily).join(daily, "sale_day", "left")
    return days.select("sale_day", F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
                       F.coalesce(as_double("_rev"), F.lit(0.0)).alias("total_revenue"))


def rolling_7day_revenue(star: Star) -> DataFrame:
    """Trailing seven-day sums: each sale day adds its totals to itself and the six days
    after it, then the contributions are summed per day; no ordered window is needed."""
    daily = _daily(star)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "sale_day", "sale_lines", "_rev"
    ).select(F.date_add("sale_day", F.col("_k")).alias("sale_day"), "sale_lines", "_rev")
    sums = spread.groupBy("sale_day").agg(
        F.sum("sale_lines").alias("lines_7d"), F.sum("_rev").alias("_rev7"))
    days = _day_series(daily).join(sums, "sale_day", "left")
    return days.select("sale_day",
                       F.coalesce(as_double("_rev7"), F.lit(0.0)).alias("revenue_7d"),
                       F.coalesce("lines_7d", F.lit(0)).cast("long").alias("lines_7d"))


def approx_distinct_customers_by_month(fact: DataFrame, dates: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    rows = (fact.where(F.col("customer_key").isNotNull())
            .join(dates.select("date_key", "year_num", "month_num"), "date_key"))
    return rows.groupBy("year_num", "month_num").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def approx_price_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    rows = _fact_with(star, products=["product_category"]).where(
        F.col("sale_total_price").isNotNull())
    price = F.col("sale_total_price").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("product_category", "n", *[F.col("_q")[i].alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products_heavy_hitters(fact: DataFrame, share_min: float = 0.01) -> DataFrame:
    """Products holding at least ``share_min`` of sale lines, with their (exact) counts.

    Counting per key is a map-side-combined aggregate, as a sketch would be,
    and gives exact figures.
    """
    rows = fact.where(F.col("product_key").isNotNull())
    counts = rows.groupBy("product_key").agg(F.count(F.lit(1)).alias("_lines"))
    total = counts.agg(F.sum("_lines").alias("_N"))
    return with_scalar(counts, total).where(F.col("_lines") >= F.lit(share_min) * F.col("_N")) \
        .select("product_key", F.col("_lines").cast("double").alias("approx_lines"))


def product_similarity_by_buyers(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest Jaccard similarity of buyers, per product."""
    top = most_similar_items(fact, "customer_key", "product_key", k)
    return top.select(F.col("item").alias("product_key"), F.col("rank").cast("int"),
                      F.col("similar").alias("similar_product_key"),
                      F.col("together").alias("shared_buyers"), "jaccard")

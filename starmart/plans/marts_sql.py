"""Reference SQL (DuckDB) for the marts over the stored star.

Means are computed exactly in integer cents and rounded half away from zero
to 6 and then 2 places, as the Spark plans do with decimals.
"""


def mean_2dp(x: str) -> str:
    """SQL for the mean of a 2-decimal column, rounded to 6 then 2 places, as double."""
    s = f"sum(({x}) * 100)::HUGEINT"
    n = f"count({x})::HUGEINT"
    m6 = (f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
          f"((2 * abs({s}) * 10000 + {n}) // (2 * {n}))")
    return (f"CASE WHEN {n} > 0 THEN ((CASE WHEN {m6} < 0 THEN -1 ELSE 1 END) * "
            f"((abs({m6}) + 5000) // 10000))::DOUBLE / 100 END")


_ATTRIBUTES = {
    "c": ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
          "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
          "customer_pet_breed"],
    "s": ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
          "seller_postal_code"],
    "p": ["product_name", "product_category", "product_price", "product_quantity",
          "pet_category", "product_weight", "product_color", "product_size", "product_brand",
          "product_material", "product_description", "product_rating", "product_reviews",
          "product_release_date", "product_expiry_date"],
    "st": ["store_name", "store_location", "store_city", "store_state", "store_country",
           "store_phone", "store_email"],
    "su": ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
           "supplier_address", "supplier_city", "supplier_country"],
    "d": ["full_date", "day_num", "month_num", "month_name", "quarter_num", "year_num"],
}


def ratio_2dp(cents: str, d: str) -> str:
    """SQL for cents / d / 100 rounded half away from zero to 2 places, when d > 0."""
    return (f"CASE WHEN {d} > 0 THEN ((CASE WHEN {cents} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({cents}) + {d}) // (2 * {d})))::DOUBLE / 100 END")


ENRICHED_SALES = """
SELECT f.*, """ + ", ".join(f"{t}.{c}" for t, cols in _ATTRIBUTES.items() for c in cols) + """,
       concat_ws(' ', c.customer_first_name, c.customer_last_name) AS customer_name,
       concat_ws(' ', s.seller_first_name, s.seller_last_name) AS seller_name
FROM wh_fact_sales f
LEFT JOIN wh_customers c ON f.customer_key = c.customer_key
LEFT JOIN wh_sellers s ON f.seller_key = s.seller_key
LEFT JOIN wh_products p ON f.product_key = p.product_key
LEFT JOIN wh_stores st ON f.store_key = st.store_key
LEFT JOIN wh_suppliers su ON f.supplier_key = su.supplier_key
LEFT JOIN wh_dates d ON f.date_key = d.date_key"""

_MEASURES = """count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_quantity)::BIGINT AS total_units_sold,
       sum(sale_total_price)::DOUBLE AS total_revenue"""

PRODUCT_SALES = f"""
SELECT product_key, product_name, product_category, {_MEASURES},
       {mean_2dp('product_rating')} AS avg_rating,
       max(product_reviews)::BIGINT AS total_reviews
FROM ({ENRICHED_SALES}) e
GROUP BY product_key, product_name, product_category"""

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT * FROM ({PRODUCT_SALES}) t
ORDER BY total_revenue DESC NULLS LAST, total_units_sold DESC NULLS LAST,
         product_key ASC NULLS LAST LIMIT 10"""

TOP_PRODUCTS_BY_UNITS = f"""
SELECT * FROM ({PRODUCT_SALES}) t
ORDER BY total_units_sold DESC NULLS LAST, total_revenue DESC NULLS LAST,
         product_key ASC NULLS LAST LIMIT 10"""

TOP_PRODUCTS_BY_RATING = f"""
SELECT * FROM ({PRODUCT_SALES}) t
ORDER BY avg_rating DESC NULLS LAST, total_revenue DESC NULLS LAST,
         product_key ASC NULLS LAST LIMIT 10"""

BEST_CUSTOMERS = f"""
SELECT customer_key, customer_name, customer_country,
       count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       {mean_2dp('sale_total_price')} AS avg_check
FROM ({ENRICHED_SALES}) e
GROUP BY customer_key, customer_name, customer_country
ORDER BY total_revenue DESC NULLS LAST, total_orders DESC NULLS LAST,
         customer_key ASC NULLS LAST LIMIT 10"""

SELLER_PERFORMANCE = f"""
SELECT seller_key, seller_name, seller_country, {_MEASURES},
       {mean_2dp('sale_total_price')} AS avg_check
FROM ({ENRICHED_SALES}) e
GROUP BY seller_key, seller_name, seller_country
ORDER BY total_revenue DESC NULLS LAST, total_orders DESC NULLS LAST,
         seller_key ASC NULLS LAST LIMIT 10"""

STORE_PERFORMANCE = f"""
SELECT store_key, store_name, store_city, store_country,
       count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       {mean_2dp('sale_total_price')} AS avg_check
FROM ({ENRICHED_SALES}) e
GROUP BY store_key, store_name, store_city, store_country
ORDER BY total_revenue DESC NULLS LAST, total_orders DESC NULLS LAST,
         store_key ASC NULLS LAST LIMIT 5"""

SUPPLIER_ANALYSIS = f"""
SELECT supplier_key, supplier_name, supplier_country,
       count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       {mean_2dp('product_price')} AS avg_product_price,
       sum(sale_quantity)::BIGINT AS total_units_sold
FROM ({ENRICHED_SALES}) e
GROUP BY supplier_key, supplier_name, supplier_country
ORDER BY total_revenue DESC NULLS LAST, total_orders DESC NULLS LAST,
         supplier_key ASC NULLS LAST LIMIT 5"""

MONTHLY_SALES_TRENDS = f"""
SELECT year_num::INTEGER AS year_num, quarter_num::INTEGER AS quarter_num,
       month_num::INTEGER AS month_num, month_name, {_MEASURES},
       {mean_2dp('sale_total_price')} AS avg_order_value
FROM ({ENRICHED_SALES}) e
GROUP BY year_num, quarter_num, month_num, month_name
ORDER BY year_num NULLS FIRST, month_num NULLS FIRST"""

YEARLY_SALES_TRENDS = f"""
SELECT year_num::INTEGER AS year_num, {_MEASURES},
       {mean_2dp('sale_total_price')} AS avg_order_value
FROM ({ENRICHED_SALES}) e
GROUP BY year_num ORDER BY year_num NULLS FIRST"""

PRODUCT_REVIEW_METRICS = f"""
SELECT product_key, product_name, {mean_2dp('product_rating')} AS product_rating,
       max(product_reviews)::BIGINT AS product_reviews,
       sum(sale_quantity)::BIGINT AS total_units_sold,
       count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       {ratio_2dp('sum(sale_total_price * 100)::HUGEINT', 'max(product_reviews)::HUGEINT')}
         AS revenue_per_review
FROM ({ENRICHED_SALES}) e
GROUP BY product_key, product_name"""

PRODUCT_RATING_INSIGHTS = f"""
WITH m AS ({PRODUCT_REVIEW_METRICS})
(SELECT *, 'highest' AS rating_rank FROM m
 ORDER BY product_rating DESC NULLS LAST, product_key ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT *, 'lowest' AS rating_rank FROM m WHERE product_rating IS NOT NULL
 ORDER BY product_rating ASC, product_key ASC NULLS LAST LIMIT 1)"""

RATING_SALES_CORRELATION = f"""
WITH m AS (SELECT * FROM ({PRODUCT_REVIEW_METRICS}) t WHERE product_rating IS NOT NULL)
SELECT count(*) AS rated_products,
       round(CASE WHEN count(total_units_sold) >= 2
                   AND stddev_pop(product_rating) * stddev_pop(total_units_sold) > 0
             THEN covar_pop(product_rating, total_units_sold)
                  / (stddev_pop(product_rating) * stddev_pop(total_units_sold)) END, 6)
         AS corr_rating_units,
       round(CASE WHEN count(total_revenue) >= 2
                   AND stddev_pop(product_rating) * stddev_pop(total_revenue) > 0
             THEN covar_pop(product_rating, total_revenue)
                  / (stddev_pop(product_rating) * stddev_pop(total_revenue)) END, 6)
         AS corr_rating_revenue
FROM m"""

RATING_SALES_REGRESSION = f"""
WITH m AS (SELECT product_rating AS x, total_units_sold::DOUBLE AS y
           FROM ({PRODUCT_REVIEW_METRICS}) t
           WHERE product_rating IS NOT NULL AND total_units_sold IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN power(corr(x, y), 2) END AS r_squared
FROM m"""

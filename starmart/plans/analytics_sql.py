"""Reference SQL (DuckDB) for the analyses over the stored star."""

from starmart.plans.marts_sql import ENRICHED_SALES, mean_2dp

_E = f"({ENRICHED_SALES}) e"

REVENUE_ROLLUP_COUNTRY_CATEGORY = f"""
SELECT customer_country, product_category,
       CASE grouping(customer_country, product_category) WHEN 0 THEN 'detail'
            WHEN 1 THEN 'country' ELSE 'total' END AS grouping_level,
       count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_quantity)::BIGINT AS total_units_sold,
       sum(sale_total_price)::DOUBLE AS total_revenue
FROM {_E} GROUP BY ROLLUP (customer_country, product_category)"""

REVENUE_CUBE_PET_STORE_YEAR = f"""
SELECT pet_category, store_country, year_num::INTEGER AS year_num,
       grouping(pet_category, store_country, year_num)::INTEGER AS grouping_id,
       sum(sale_quantity)::BIGINT AS total_units_sold,
       sum(sale_total_price)::DOUBLE AS total_revenue
FROM {_E} GROUP BY CUBE (pet_category, store_country, year_num)"""

MONTHLY_REVENUE_BY_PET_CATEGORY = f"""
SELECT year_num::INTEGER AS year_num, month_num::INTEGER AS month_num,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Cats'), 0)::DOUBLE AS revenue_cats,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Dogs'), 0)::DOUBLE AS revenue_dogs,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Birds'), 0)::DOUBLE
    AS revenue_birds,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Fish'), 0)::DOUBLE AS revenue_fish,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Reptiles'), 0)::DOUBLE
    AS revenue_reptiles,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category = 'Small Pets'), 0)::DOUBLE
    AS revenue_small_pets,
  coalesce(sum(sale_total_price) FILTER (WHERE pet_category IS NULL OR pet_category NOT IN
    ('Cats', 'Dogs', 'Birds', 'Fish', 'Reptiles', 'Small Pets')), 0)::DOUBLE AS revenue_other
FROM {_E} GROUP BY year_num, month_num"""

_MONTHS = f"""
SELECT year_num, month_num, sum(sale_total_price) AS rev
FROM {_E} WHERE year_num IS NOT NULL AND month_num IS NOT NULL GROUP BY year_num, month_num"""

MONTH_OVER_MONTH_GROWTH = f"""
WITH m AS ({_MONTHS})
SELECT a.year_num::INTEGER AS year_num, a.month_num::INTEGER AS month_num,
       a.rev::DOUBLE AS total_revenue, b.rev::DOUBLE AS prev_month_revenue,
       CASE WHEN b.rev <> 0 THEN round((a.rev - b.rev)::DECIMAL(38,2) * 100 / b.rev, 2)::DOUBLE
       END AS growth_pct
FROM m a LEFT JOIN m b
  ON b.year_num * 12 + b.month_num = a.year_num * 12 + a.month_num - 1"""

SUPPLIER_MONTHLY_TREND = f"""
WITH m AS (SELECT supplier_key, year_num, month_num,
                  count(DISTINCT source_sale_id) AS orders, sum(sale_quantity) AS units,
                  sum(sale_total_price) AS rev
           FROM {_E} WHERE year_num IS NOT NULL AND month_num IS NOT NULL
           GROUP BY supplier_key, year_num, month_num),
l AS (SELECT *, lag(rev) OVER (PARTITION BY supplier_key ORDER BY year_num, month_num) AS lrev,
             lag(year_num * 12 + month_num) OVER (PARTITION BY supplier_key
                                                  ORDER BY year_num, month_num) AS lidx
      FROM m),
r AS (SELECT *, CASE WHEN lidx = year_num * 12 + month_num - 1 THEN lrev END AS prev FROM l)
SELECT r.supplier_key, su.supplier_name, su.supplier_country,
       r.year_num::INTEGER AS year_num, r.month_num::INTEGER AS month_num,
       r.orders AS total_orders, r.units::BIGINT AS total_units_sold,
       r.rev::DOUBLE AS total_revenue, r.prev::DOUBLE AS prev_month_revenue,
       CASE WHEN r.prev <> 0 THEN round((r.rev - r.prev)::DECIMAL(38,2) * 100 / r.prev, 2)::DOUBLE
       END AS growth_pct
FROM r LEFT JOIN wh_suppliers su ON su.supplier_key = r.supplier_key"""

PRODUCT_PRICE_ELASTICITY = f"""
WITH m AS (SELECT product_key, year_num, month_num, sum(sale_quantity) AS units,
                  sum(sale_total_price)::DECIMAL(38,2) AS rev
           FROM {_E} WHERE year_num IS NOT NULL AND month_num IS NOT NULL
           GROUP BY product_key, year_num, month_num),
l AS (SELECT *, lag(units) OVER w AS lu, lag(rev) OVER w AS lr,
             lag(year_num * 12 + month_num) OVER w AS lidx
      FROM m WINDOW w AS (PARTITION BY product_key ORDER BY year_num, month_num)),
r AS (SELECT *, CASE WHEN lidx = year_num * 12 + month_num - 1 THEN lu END AS pu,
             CASE WHEN lidx = year_num * 12 + month_num - 1 THEN lr END AS pr FROM l),
c AS (SELECT *,
             CASE WHEN pu <> 0 THEN (units - pu)::DOUBLE * 100 / pu::DOUBLE END AS units_pct,
             CASE WHEN units > 0 AND pu > 0 AND pr * units <> 0
                  THEN (rev * pu - pr * units)::DOUBLE * 100 / (pr * units)::DOUBLE
             END AS price_pct
      FROM r)
SELECT c.product_key, p.product_name, p.product_category,
       c.year_num::INTEGER AS year_num, c.month_num::INTEGER AS month_num,
       c.units::BIGINT AS total_units_sold,
       CASE WHEN c.units > 0 THEN c.rev::DOUBLE / c.units::DOUBLE END AS avg_unit_price,
       c.pu::BIGINT AS prev_units_sold,
       CASE WHEN c.pu > 0 THEN c.pr::DOUBLE / c.pu::DOUBLE END AS prev_avg_unit_price,
       c.units_pct AS units_change_pct, c.price_pct AS price_change_pct,
       CASE WHEN c.price_pct <> 0 THEN c.units_pct / c.price_pct END AS price_elasticity
FROM c LEFT JOIN wh_products p ON p.product_key = c.product_key"""

def _category_mix(key: str, dim: str, attributes: list[str]) -> str:
    """SQL for revenue per key and product category with the share of the key's revenue."""
    named = ", ".join(f"k.{a}" for a in attributes)
    return f"""
WITH c AS (SELECT {key}, product_category, count(DISTINCT source_sale_id) AS orders,
                  sum(sale_quantity) AS units, sum(sale_total_price) AS rev
           FROM {_E} GROUP BY {key}, product_category),
t AS (SELECT {key}, sum(rev) AS key_rev FROM c GROUP BY {key})
SELECT c.{key}, {named}, c.product_category,
       c.orders AS total_orders, c.units::BIGINT AS total_units_sold,
       c.rev::DOUBLE AS total_revenue,
       CASE WHEN t.key_rev > 0 THEN c.rev::DOUBLE / t.key_rev::DOUBLE END AS revenue_share
FROM c JOIN t ON c.{key} IS NOT DISTINCT FROM t.{key}
LEFT JOIN {dim} k ON k.{key} = c.{key}"""


STORE_CATEGORY_MIX = _category_mix("store_key", "wh_stores",
                                   ["store_name", "store_city", "store_country"])

SELLER_CATEGORY_MIX = _category_mix("seller_key", "wh_sellers",
                                    ["seller_first_name", "seller_last_name", "seller_country"])

CUSTOMER_REORDER_INTERVAL = f"""
WITH o AS (SELECT customer_key, source_sale_id, min(full_date) AS d FROM {_E}
           WHERE customer_key IS NOT NULL AND source_sale_id IS NOT NULL
             AND full_date IS NOT NULL
           GROUP BY customer_key, source_sale_id),
g AS (SELECT customer_key,
             d - lag(d) OVER (PARTITION BY customer_key ORDER BY d, source_sale_id) AS gap
      FROM o)
SELECT customer_key, count(*) + 1 AS orders,
       (SELECT min(d) FROM o WHERE o.customer_key = g.customer_key) AS first_order_date,
       (SELECT max(d) FROM o WHERE o.customer_key = g.customer_key) AS last_order_date,
       avg(gap)::DOUBLE AS mean_interval_days, median(gap)::DOUBLE AS median_interval_days
FROM g WHERE gap IS NOT NULL GROUP BY customer_key"""

RUNNING_REVENUE_YTD = f"""
WITH m AS ({_MONTHS})
SELECT year_num::INTEGER AS year_num, month_num::INTEGER AS month_num,
       rev::DOUBLE AS total_revenue,
       (sum(rev) OVER (PARTITION BY year_num ORDER BY month_num))::DOUBLE AS ytd_revenue
FROM m"""

PRODUCT_RANK_WITHIN_CATEGORY = f"""
WITH p AS (SELECT product_key, product_category, sum(sale_total_price)::DOUBLE AS total_revenue
           FROM {_E} WHERE product_key IS NOT NULL GROUP BY product_key, product_category)
SELECT product_key, product_category, total_revenue,
       rank() OVER w::INTEGER AS revenue_rank, dense_rank() OVER w::INTEGER AS dense_revenue_rank
FROM p WINDOW w AS (PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST)"""

TOP_CUSTOMER_PER_COUNTRY = f"""
WITH c AS (SELECT customer_key, customer_country, customer_name,
                  count(DISTINCT source_sale_id) AS total_orders,
                  sum(sale_total_price)::DOUBLE AS total_revenue
           FROM {_E} WHERE customer_key IS NOT NULL
           GROUP BY customer_key, customer_country, customer_name)
SELECT customer_country, customer_key, customer_name, total_orders, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_country
            ORDER BY total_revenue DESC NULLS LAST, customer_key) AS rn FROM c) t
WHERE rn = 1"""

TOP3_PRODUCTS_PER_PET_CATEGORY = f"""
WITH p AS (SELECT product_key, pet_category, product_name,
                  sum(sale_quantity)::BIGINT AS total_units_sold,
                  sum(sale_total_price)::DOUBLE AS total_revenue
           FROM {_E} WHERE product_key IS NOT NULL
           GROUP BY product_key, pet_category, product_name)
SELECT pet_category, rn::INTEGER AS rank_in_category, product_key, product_name,
       total_units_sold, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY pet_category ORDER BY total_units_sold DESC NULLS
         LAST, total_revenue DESC NULLS LAST, product_key) AS rn FROM p) t
WHERE rn <= 3"""

CUSTOMER_RFM_SCORES = f"""
WITH r AS (SELECT * FROM {_E} WHERE customer_key IS NOT NULL AND full_date IS NOT NULL),
c AS (SELECT customer_key, (SELECT max(full_date) FROM r) - max(full_date) AS recency_days,
             count(DISTINCT source_sale_id) AS frequency,
             sum(sale_total_price)::DOUBLE AS monetary
      FROM r GROUP BY customer_key),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_key, recency_days::INTEGER AS recency_days, frequency, monetary,
  ceil(5 * (SELECT count(*) FROM c c2 WHERE c2.recency_days >= c.recency_days)
       / n.n)::INTEGER AS r_score,
  ceil(5 * (SELECT count(*) FROM c c2 WHERE c2.frequency <= c.frequency) / n.n)::INTEGER
    AS f_score,
  ceil(5 * (SELECT count(*) FROM c c2 WHERE c2.monetary IS NULL OR c2.monetary <= c.monetary
            OR (c.monetary IS NULL AND c2.monetary IS NULL)
            ) / n.n)::INTEGER AS m_score
FROM c, n"""

CUSTOMER_MONTHLY_COHORTS = f"""
WITH a AS (SELECT DISTINCT customer_key, year(full_date) * 12 + month(full_date) - 1 AS m
           FROM {_E} WHERE customer_key IS NOT NULL AND full_date IS NOT NULL),
f AS (SELECT customer_key, min(m) AS cohort FROM a GROUP BY customer_key),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT ((f.cohort // 12) * 100 + f.cohort % 12 + 1)::INTEGER AS cohort_month,
       (a.m - f.cohort)::INTEGER AS months_since, count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size,
       round(count(*)::DECIMAL(38,10) / any_value(s.cohort_size), 4)::DOUBLE AS retention
FROM a JOIN f USING (customer_key) JOIN s USING (cohort)
GROUP BY f.cohort, a.m - f.cohort"""

REPEAT_PURCHASE_RATE = f"""
WITH y AS (SELECT year_num, customer_key, count(DISTINCT source_sale_id) AS o FROM {_E}
           WHERE customer_key IS NOT NULL AND source_sale_id IS NOT NULL
             AND year_num IS NOT NULL GROUP BY year_num, customer_key)
SELECT year_num::INTEGER AS year_num, count(*) AS customers,
       count(*) FILTER (WHERE o >= 2) AS repeat_customers,
       round((count(*) FILTER (WHERE o >= 2))::DECIMAL(38,10) / count(*), 4)::DOUBLE
         AS repeat_rate
FROM y GROUP BY year_num"""

PRODUCT_PAIRS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT source_sale_id, product_key FROM wh_fact_sales
           WHERE source_sale_id IS NOT NULL AND product_key IS NOT NULL)
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_together
FROM b x JOIN b y ON x.source_sale_id = y.source_sale_id AND x.product_key < y.product_key
GROUP BY 1, 2 HAVING count(*) >= 2"""

PRODUCT_PAIRS_LIFT = """
WITH b AS (SELECT DISTINCT source_sale_id, product_key FROM wh_fact_sales
           WHERE source_sale_id IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY product_key),
t AS (SELECT count(DISTINCT source_sale_id) AS total FROM b),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.source_sale_id = y.source_sale_id AND x.product_key < y.product_key
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.together AS orders_together,
       na.orders AS orders_with_a, nb.orders AS orders_with_b,
       p.together::DOUBLE / t.total AS support,
       p.together::DOUBLE / na.orders AS confidence_a_to_b,
       p.together::DOUBLE / nb.orders AS confidence_b_to_a,
       p.together::DOUBLE * t.total / (na.orders::DOUBLE * nb.orders) AS lift
FROM p JOIN n na ON na.product_key = p.product_a JOIN n nb ON nb.product_key = p.product_b,
     t"""

PRODUCT_SIMILARITY_BY_BUYERS = """
WITH b AS (SELECT DISTINCT product_key, customer_key FROM wh_fact_sales
           WHERE product_key IS NOT NULL AND customer_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS buyers FROM b GROUP BY product_key),
p AS (SELECT x.product_key, y.product_key AS similar_product_key, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.product_key <> y.product_key
      GROUP BY 1, 2),
j AS (SELECT p.*, p.shared_buyers / (nx.buyers + ny.buyers - p.shared_buyers) AS jaccard
      FROM p JOIN n nx ON nx.product_key = p.product_key
      JOIN n ny ON ny.product_key = p.similar_product_key),
r AS (SELECT *, row_number() OVER (PARTITION BY product_key
                                   ORDER BY jaccard DESC, shared_buyers DESC,
                                            similar_product_key) AS rank FROM j)
SELECT product_key, rank::INTEGER AS rank, similar_product_key, shared_buyers, jaccard
FROM r WHERE rank <= 5"""

RECOMMEND_PRODUCTS_TO_CUSTOMERS = f"""
WITH similar_products AS ({PRODUCT_SIMILARITY_BY_BUYERS}),
bought AS (SELECT DISTINCT customer_key, product_key FROM wh_fact_sales
           WHERE product_key IS NOT NULL AND customer_key IS NOT NULL),
offers AS (SELECT customer_key, similar_product_key AS recommended_product_key, jaccard AS score,
                  product_key AS based_on_product_key,
                  row_number() OVER (PARTITION BY customer_key, similar_product_key
                                     ORDER BY jaccard DESC, product_key) AS choice
           FROM bought JOIN similar_products USING (product_key)),
ranked AS (SELECT o.*, row_number() OVER (PARTITION BY customer_key
                                          ORDER BY score DESC, recommended_product_key) AS rank
           FROM offers o WHERE choice = 1 AND NOT EXISTS (
               SELECT 1 FROM bought b WHERE b.customer_key = o.customer_key
                                        AND b.product_key = o.recommended_product_key))
SELECT customer_key, rank::INTEGER AS rank, recommended_product_key, score, based_on_product_key
FROM ranked WHERE rank <= 5"""

PARETO_PRODUCT_REVENUE = f"""
WITH p AS (SELECT product_key, sum(sale_total_price) AS rev FROM {_E}
           WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(sale_total_price) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, product_key) AS revenue_rank,
             sum(rev) OVER (ORDER BY rev DESC, product_key) AS cum,
             sum(rev) OVER () AS total FROM p)
SELECT product_key, rev::DOUBLE AS total_revenue, revenue_rank::BIGINT AS revenue_rank,
       cum::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN cum - rev < total * 0.80 THEN 'A' WHEN cum - rev < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r"""

CUSTOMER_LIFETIME_SUMMARY = f"""
SELECT customer_key, min(full_date) AS first_purchase_date, max(full_date) AS last_purchase_date,
       count(DISTINCT full_date) AS active_days, count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_quantity)::BIGINT AS total_units_sold,
       sum(sale_total_price)::DOUBLE AS total_revenue
FROM {_E} WHERE customer_key IS NOT NULL GROUP BY customer_key"""

CUSTOMER_SELLER_COUNTRY_FLOW = f"""
SELECT customer_country, seller_country, count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       sum(sale_total_price)::DOUBLE
         / (SELECT sum(sale_total_price) FROM wh_fact_sales)::DOUBLE AS revenue_share
FROM {_E} GROUP BY customer_country, seller_country"""

WEEKDAY_SALES_PROFILE = f"""
SELECT isodow(full_date)::INTEGER AS weekday_num, strftime(full_date, '%A') AS weekday_name,
       count(*) AS sale_lines, count(DISTINCT source_sale_id) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       {mean_2dp('sale_total_price')} AS avg_line_value
FROM {_E} WHERE full_date IS NOT NULL GROUP BY 1, 2"""

PRICE_BAND_HISTOGRAM = """
SELECT CASE WHEN sale_total_price IS NULL THEN 'unknown' WHEN sale_total_price < 0 THEN 'negative'
            WHEN sale_total_price < 10 THEN '0-10' WHEN sale_total_price < 25 THEN '10-25'
            WHEN sale_total_price < 50 THEN '25-50' WHEN sale_total_price < 100 THEN '50-100'
            WHEN sale_total_price < 250 THEN '100-250' WHEN sale_total_price < 500 THEN '250-500'
            WHEN sale_total_price < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       count(*) AS sale_lines, sum(sale_quantity)::BIGINT AS total_units_sold,
       sum(sale_total_price)::DOUBLE AS total_revenue
FROM wh_fact_sales GROUP BY 1"""

CUSTOMERS_WITHOUT_SALES = """
SELECT customer_key, customer_country, customer_email FROM wh_customers c
WHERE NOT EXISTS (SELECT 1 FROM wh_fact_sales f WHERE f.customer_key = c.customer_key)"""

PRODUCTS_NEVER_SOLD = """
SELECT product_key, product_name, product_category FROM wh_products p
WHERE NOT EXISTS (SELECT 1 FROM wh_fact_sales f WHERE f.product_key = p.product_key)"""

SALES_OUTSIDE_PRODUCT_LIFE = """
SELECT f.sale_key, f.product_key, d.full_date, p.product_release_date, p.product_expiry_date,
       CASE WHEN d.full_date < p.product_release_date THEN 'before_release'
            ELSE 'after_expiry' END AS violation
FROM wh_fact_sales f JOIN wh_products p USING (product_key) JOIN wh_dates d USING (date_key)
WHERE d.full_date < p.product_release_date OR d.full_date > p.product_expiry_date"""

_DAILY = f"""
SELECT full_date AS sale_day, count(*) AS sale_lines, sum(sale_total_price) AS rev
FROM {_E} WHERE full_date IS NOT NULL GROUP BY full_date"""

DAILY_SALES_GAP_FILLED = f"""
WITH d AS ({_DAILY}),
s AS (SELECT unnest(generate_series((SELECT min(sale_day) FROM d),
                                    (SELECT max(sale_day) FROM d), INTERVAL 1 DAY))::DATE
             AS sale_day)
SELECT s.sale_day, coalesce(d.sale_lines, 0) AS sale_lines,
       coalesce(d.rev, 0)::DOUBLE AS total_revenue
FROM s LEFT JOIN d USING (sale_day)"""

ROLLING_7DAY_REVENUE = f"""
WITH g AS ({DAILY_SALES_GAP_FILLED})
SELECT a.sale_day, sum(b.total_revenue)::DOUBLE AS revenue_7d, sum(b.sale_lines)::BIGINT AS lines_7d
FROM g a JOIN g b ON b.sale_day BETWEEN a.sale_day - 6 AND a.sale_day
GROUP BY a.sale_day"""

CATEGORY_PRICE_ELASTICITY = """
WITH p AS (SELECT f.product_key, d.year_num, d.month_num, sum(f.sale_quantity) AS units,
                  sum(f.sale_total_price)::DOUBLE AS rev
           FROM wh_fact_sales f JOIN wh_dates d ON d.date_key = f.date_key
           WHERE f.product_key IS NOT NULL AND f.sale_quantity > 0 AND f.sale_total_price > 0
           GROUP BY ALL),
m AS (SELECT w.product_category, p.year_num, p.month_num, sum(p.units) AS units,
             round((sum(p.rev * (p.rev / p.units)) / sum(p.rev))::DECIMAL(38,10), 4)::DOUBLE AS price
      FROM p LEFT JOIN wh_products w ON w.product_key = p.product_key GROUP BY ALL),
c AS (SELECT a.*, 100 * (a.units - b.units)::DOUBLE / nullif(b.units, 0)::DOUBLE AS units_pct,
             100 * (a.price - b.price) / nullif(b.price, 0) AS price_pct
      FROM m a LEFT JOIN m b ON a.product_category IS NOT DISTINCT FROM b.product_category
        AND a.year_num * 12 + a.month_num = b.year_num * 12 + b.month_num + 1)
SELECT product_category, year_num::INTEGER AS year_num, month_num::INTEGER AS month_num,
       units::BIGINT AS total_units_sold, price AS avg_unit_price,
       units_pct AS units_change_pct, price_pct AS price_change_pct,
       units_pct / nullif(price_pct, 0) AS price_elasticity
FROM c"""

RETURNS_MATCHED_TO_PURCHASES = """
WITH l AS (SELECT f.sale_key, f.customer_key, f.product_key, f.sale_quantity, d.full_date
           FROM wh_fact_sales f LEFT JOIN wh_dates d ON d.date_key = f.date_key),
m AS (SELECT r.*, (SELECT max({'day': p.full_date, 'sale': p.sale_key}) FROM l p
                   WHERE p.sale_quantity > 0 AND p.customer_key = r.customer_key
                     AND p.product_key = r.product_key AND p.full_date <= r.full_date) AS bought
      FROM l r WHERE r.sale_quantity < 0)
SELECT sale_key AS return_sale_key, customer_key, product_key, full_date AS return_date,
       bought.sale AS purchase_sale_key,
       date_diff('day', bought.day, full_date)::INTEGER AS days_to_return
FROM m"""

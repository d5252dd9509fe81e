"""Reference SQL (DuckDB) for the checks of the stored star, the load and the feed."""

from starmart.model import EXPORT_NAMES
from starmart.plans.star_sql import FACT_SALES, STAGING_SALES

_STAR_KEYS = [("wh_fact_sales", "sale_key"), ("wh_customers", "customer_key"),
              ("wh_sellers", "seller_key"), ("wh_products", "product_key"),
              ("wh_stores", "store_key"), ("wh_suppliers", "supplier_key"),
              ("wh_dates", "date_key")]

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE {k} IS NOT NULL AND n > 1) AS duplicate_key_values,
       coalesce(sum(n - 1) FILTER (WHERE {k} IS NOT NULL AND n > 1), 0)::BIGINT AS excess_rows,
       coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0) = 0
         AND count(*) FILTER (WHERE {k} IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}) g""" for t, k in _STAR_KEYS)

_FOREIGN = [("date_key", "wh_dates"), ("customer_key", "wh_customers"),
            ("seller_key", "wh_sellers"), ("product_key", "wh_products"),
            ("store_key", "wh_stores"), ("supplier_key", "wh_suppliers")]

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
SELECT '{c}' AS fk_column, '{d}' AS dimension,
       count(*) FILTER (WHERE f.{c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{c} IS NOT NULL AND d.{c} IS NULL) AS orphan_rows,
       count(DISTINCT f.{c}) FILTER (WHERE f.{c} IS NOT NULL AND d.{c} IS NULL) AS orphan_keys,
       count(*) FILTER (WHERE f.{c} IS NOT NULL AND d.{c} IS NULL) = 0 AS passed
FROM wh_fact_sales f LEFT JOIN (SELECT DISTINCT {c} FROM {d}) d ON f.{c} = d.{c}"""
                                        for c, d in _FOREIGN)

AUDIT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t, _ in _STAR_KEYS)

_FEED_TYPES = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
  WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END"""

# One block per feed column, read from the catalog so that every stored column
# is profiled; numbers never count as blank because their text is never empty.
FEED_COLUMN_PROFILE = f"""
SELECT c.column_name, {_FEED_TYPES} AS data_type,
       p.null_count, p.blank_count, p.distinct_count
FROM information_schema.columns c
JOIN (""" + " UNION ALL ".join(f"""
  SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS null_count,
         count(*) FILTER (WHERE trim(CAST({name} AS VARCHAR), ' ') = '') AS blank_count,
         count(DISTINCT {name}) AS distinct_count
  FROM pet_sale_feed""" for name in EXPORT_NAMES) + """
) p ON p.column_name = c.column_name
WHERE c.table_name = 'pet_sale_feed'"""

_RECONCILE_CHECKS = [
    ("feed_vs_staging_rows", "(SELECT count(*) FROM pet_sale_feed)", "(SELECT count(*) FROM s)"),
    ("staging_vs_fact_rows", "(SELECT count(*) FROM s)", "(SELECT count(*) FROM f)"),
    ("staging_vs_fact_quantity", "(SELECT sum(sale_quantity) FROM s)",
     "(SELECT sum(sale_quantity) FROM f)"),
    ("staging_vs_fact_revenue", "(SELECT sum(sale_total_price) FROM s)",
     "(SELECT sum(sale_total_price) FROM f)"),
    ("fact_null_store_key", "(SELECT count(*) FROM f WHERE store_key IS NULL)", "0"),
    ("fact_null_supplier_key", "(SELECT count(*) FROM f WHERE supplier_key IS NULL)", "0"),
]

RECONCILE_LOAD = f"""
WITH s AS ({STAGING_SALES}),
f AS ({FACT_SALES}),
v AS (""" + " UNION ALL ".join(f"""
  SELECT '{name}' AS check_name, CAST({left} AS DECIMAL(38,2)) AS left_value,
         CAST({right} AS DECIMAL(38,2)) AS right_value"""
                                        for name, left, right in _RECONCILE_CHECKS) + """
)
SELECT check_name, left_value, right_value, left_value IS NOT DISTINCT FROM right_value AS passed
FROM v"""

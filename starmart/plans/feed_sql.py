"""Reference SQL (DuckDB) for the feed analyses and checks."""

from starmart.model import STAGING_NAMES
from starmart.plans.star_sql import (
    DIM_PRODUCTS, DIM_STORES, DIM_SUPPLIERS, STAGING_SALES, _CUSTOMER, _FACT_ORDER, _PRODUCT,
    _SELLER, _STORE, _SUPPLIER, _null_safe,
)

_S = f"({STAGING_SALES}) s"

DEDUP_FEED_ROWS = "SELECT DISTINCT " + ", ".join(
    "id" if c == "sale_id" else c for c in STAGING_NAMES) + " FROM pet_sale_feed"


def _conflicts(entity: str, source_id: str, attributes: list[str]) -> str:
    attrs = ", ".join(attributes)
    return f"""
SELECT '{entity}' AS entity, {source_id} AS entity_id, count(*) AS variants,
       sum(n)::BIGINT AS rows
FROM (SELECT {source_id}, {attrs}, count(*) AS n FROM {_S}
      WHERE {source_id} IS NOT NULL GROUP BY ALL) v
GROUP BY {source_id} HAVING count(*) >= 2"""


CONFLICTING_ENTITY_ATTRIBUTES = " UNION ALL ".join([
    _conflicts("customer", "sale_customer_id", _CUSTOMER),
    _conflicts("seller", "sale_seller_id", _SELLER),
    _conflicts("product", "sale_product_id", _PRODUCT),
])

QUARANTINE_UNUSABLE_SALES = f"""
SELECT f.id AS sale_id, f.sale_date AS raw_sale_date, f.sale_customer_id, f.sale_seller_id,
       f.sale_product_id,
       list_filter([
         CASE WHEN s.sale_id IS NULL THEN 'null_sale_id' END,
         CASE WHEN s.sale_date IS NULL THEN 'bad_sale_date' END,
         CASE WHEN s.sale_customer_id IS NULL THEN 'null_customer_id' END,
         CASE WHEN s.sale_seller_id IS NULL THEN 'null_seller_id' END,
         CASE WHEN s.sale_product_id IS NULL THEN 'null_product_id' END,
         CASE WHEN s.sale_quantity IS NULL THEN 'null_quantity' END,
         CASE WHEN s.sale_total_price IS NULL THEN 'null_total' END], lambda x: x IS NOT NULL)
         AS reasons
FROM (SELECT *, row_number() OVER () AS rid FROM pet_sale_feed) f
JOIN (SELECT *, row_number() OVER () AS rid FROM ({STAGING_SALES}) x) s USING (rid)
WHERE len(reasons) > 0"""

_SIX = [c for c in _STORE if c != "store_state"]
_TEXT_KEY = " || '||' || ".join(f"coalesce({{t}}.{c}, '')" for c in _SIX)

STORE_LOOKUP_CONCAT_KEY = f"""
SELECT s.sale_id, s.store_name, s.store_state, d.store_key, s.sale_total_price
FROM {_S} LEFT JOIN ({DIM_STORES}) d
  ON {_TEXT_KEY.format(t='s')} = {_TEXT_KEY.format(t='d')}"""

SUPPLIER_LOOKUP_PLAIN_EQUALITY = f"""
SELECT s.sale_id, s.supplier_name, s.supplier_phone, d.supplier_key
FROM {_S} LEFT JOIN ({DIM_SUPPLIERS}) d
  ON {" AND ".join(f"s.{c} = d.{c}" for c in _SUPPLIER)}"""

STORES_DIFFERING_ONLY_BY_STATE = f"""
WITH t AS (SELECT {", ".join(_STORE)}, count(*) AS n FROM {_S} GROUP BY ALL)
SELECT {", ".join(_SIX)},
       list_sort(list(store_state), 'ASC', 'NULLS FIRST') AS states, sum(n)::BIGINT AS sale_lines
FROM t GROUP BY {", ".join(_SIX)} HAVING count(*) >= 2"""

PRICE_CHANGE_HISTORY = f"""
SELECT sale_product_id, product_price, min(sale_date) AS first_seen, max(sale_date) AS last_seen,
       count(*) AS sale_lines
FROM {_S}
WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL AND sale_date IS NOT NULL
GROUP BY sale_product_id, product_price"""

_TRACKED = ["customer_first_name", "customer_last_name", "customer_email", "customer_country",
            "customer_postal_code"]
_TRACKED_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["sale_date", "sale_id", *_TRACKED])

CUSTOMER_HISTORY_SCD2 = f"""
WITH r AS (SELECT sale_customer_id, sale_date, sale_id, {", ".join(_TRACKED)} FROM {_S}
           WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS rn,
             {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)}
      FROM r WINDOW w AS (PARTITION BY sale_customer_id ORDER BY {_TRACKED_ORDER})),
v AS (SELECT * FROM l WHERE rn = 1 OR NOT ({" AND ".join(
    f"{c} IS NOT DISTINCT FROM p_{c}" for c in _TRACKED)})),
n AS (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY {_TRACKED_ORDER})
               ::INTEGER AS version FROM v)
SELECT sale_customer_id, version, {", ".join(_TRACKED)}, sale_date AS valid_from,
       lead(sale_date) OVER (PARTITION BY sale_customer_id ORDER BY version) AS valid_to,
       lead(sale_date) OVER (PARTITION BY sale_customer_id ORDER BY version) IS NULL
         AS is_current
FROM n"""

UPSERT_PRODUCTS_INTO_WAREHOUSE = f"""
WITH i AS ({DIM_PRODUCTS})
SELECT * FROM i
UNION ALL
SELECT * FROM wh_products w WHERE w.product_key NOT IN (SELECT product_key FROM i)"""

STORE_DIMENSION_MERGE = f"""
WITH t AS (SELECT DISTINCT {", ".join(_STORE)} FROM {_S}),
n AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM wh_stores w WHERE
      {" AND ".join(f"w.{c} IS NOT DISTINCT FROM t.{c}" for c in _STORE)}))
SELECT store_key, {", ".join(_STORE)} FROM wh_stores
UNION ALL
SELECT (SELECT coalesce(max(store_key), 0) FROM wh_stores)
       + row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _STORE)}),
       {", ".join(_STORE)} FROM n"""

APPEND_SALES_TO_WAREHOUSE_FACT = f"""
WITH rows AS (
  SELECT s.sale_id AS source_sale_id,
         (year(s.sale_date) * 10000 + month(s.sale_date) * 100 + day(s.sale_date))::INTEGER
           AS date_key,
         s.sale_customer_id AS customer_key, s.sale_seller_id AS seller_key,
         s.sale_product_id AS product_key, st.store_key, su.supplier_key,
         s.sale_quantity, s.sale_total_price
  FROM {_S}
  LEFT JOIN wh_stores st ON {_null_safe('s', 'st', _STORE)}
  LEFT JOIN wh_suppliers su ON {_null_safe('s', 'su', _SUPPLIER)}
  WHERE s.sale_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_fact_sales w WHERE w.source_sale_id = s.sale_id)
)
SELECT ((SELECT coalesce(max(sale_key), 0) FROM wh_fact_sales)
        + row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _FACT_ORDER)}))
         ::BIGINT AS sale_key, *
FROM rows"""

EXPORT_FACT_BY_MONTH = """
SELECT d.year_num, d.month_num, count(*) AS row_count,
       sum(f.sale_total_price)::DOUBLE AS total_revenue
FROM wh_fact_sales f LEFT JOIN wh_dates d ON d.date_key = f.date_key
GROUP BY 1, 2"""


def _missing(table: str, key: str, source: str) -> str:
    return f"""
SELECT '{table}' AS dimension, {key}::BIGINT AS key_value, {source} AS source, count(*) AS fact_rows
FROM wh_fact_sales WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {table}
                                                             WHERE {key} IS NOT NULL)
GROUP BY {key}"""


def _from_feed(entity: str) -> str:
    return _missing(f"wh_{entity}s", f"{entity}_key", f"""
CASE WHEN {entity}_key IN (SELECT sale_{entity}_id FROM pet_sale_feed WHERE sale_{entity}_id IS NOT NULL)
     THEN 'feed' ELSE 'placeholder' END""")


RESTORE_MISSING_DIMENSION_ROWS = " UNION ALL ".join([
    _from_feed("customer"), _from_feed("seller"), _from_feed("product"),
    _missing("wh_stores", "store_key", "'placeholder'"),
    _missing("wh_suppliers", "supplier_key", "'placeholder'"),
    _missing("wh_dates", "date_key", """
CASE WHEN try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL THEN 'placeholder' ELSE 'calendar' END"""),
])

SALES_WITH_CUSTOMER_AT_SALE_DATE = f"""
WITH history AS ({CUSTOMER_HISTORY_SCD2}),
sales AS (SELECT sale_key, customer_key, full_date AS sale_date
          FROM wh_fact_sales LEFT JOIN wh_dates USING (date_key)),
days AS (SELECT customer_key, sale_date,
                coalesce(max(version) FILTER (WHERE valid_from <= sale_date), 1) AS customer_version
         FROM (SELECT DISTINCT customer_key, sale_date FROM sales WHERE sale_date IS NOT NULL)
         JOIN history ON sale_customer_id = customer_key GROUP BY ALL)
SELECT s.sale_key, s.customer_key, s.sale_date, d.customer_version,
       h.customer_country AS country_at_sale, c.customer_country AS current_country
FROM sales s LEFT JOIN days d ON d.customer_key = s.customer_key AND d.sale_date = s.sale_date
LEFT JOIN history h ON h.sale_customer_id = s.customer_key AND h.version = d.customer_version
LEFT JOIN history c ON c.sale_customer_id = s.customer_key AND c.is_current"""

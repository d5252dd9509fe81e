"""Reference SQL (DuckDB) for staging, the dimensions and the fact.

Each constant is a complete query over tables registered as views under
their own names; tests compare the Spark plans with them.
"""

from starmart.model import EXPORT_COLUMNS, STAGING_NAMES

_DATES = ("sale_date", "product_release_date", "product_expiry_date")
_MONEY = ("product_price", "sale_total_price", "product_weight")
_TYPES = dict(EXPORT_COLUMNS)


def _clean(name: str) -> str:
    source = "id" if name == "sale_id" else name
    if name in _DATES:
        text = f"nullif(trim({source}, ' '), '')"
        return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN try_strptime({text}, '%m/%d/%Y')::DATE END AS {name}")
    if name in _MONEY or name == "product_rating":
        target = "DECIMAL(4,2)" if name == "product_rating" else "DECIMAL(14,2)"
        return (f"TRY_CAST(round(TRY_CAST(CAST({source} AS VARCHAR) AS DECIMAL(38,24)), 2) "
                f"AS {target}) AS {name}")
    if _TYPES[source].simpleString() == "string":
        return f"nullif(trim({source}, ' '), '') AS {name}"
    return f"{source} AS {name}"


STAGING_SALES = "SELECT " + ",\n  ".join(_clean(n) for n in STAGING_NAMES) + \
    "\nFROM pet_sale_feed"


def _natural_dimension(key: str, source_id: str, attributes: list[str]) -> str:
    attrs = ", ".join(attributes)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["sale_id"] + attributes)
    return f"""
SELECT {source_id} AS {key}, {source_id}, {attrs}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {source_id} ORDER BY {order}) AS rn
  FROM ({STAGING_SALES}) s
  WHERE {source_id} IS NOT NULL
) t WHERE rn = 1"""


def _tuple_dimension(key: str, attributes: list[str]) -> str:
    attrs = ", ".join(attributes)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in attributes)
    return f"""
SELECT row_number() OVER (ORDER BY {order})::BIGINT AS {key}, {attrs}
FROM (SELECT DISTINCT {attrs} FROM ({STAGING_SALES}) s) t"""


_CUSTOMER = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
             "customer_country", "customer_postal_code", "customer_pet_type",
             "customer_pet_name", "customer_pet_breed"]
_SELLER = ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
           "seller_postal_code"]
_PRODUCT = ["product_name", "product_category", "product_price", "product_quantity",
            "pet_category", "product_weight", "product_color", "product_size", "product_brand",
            "product_material", "product_description", "product_rating", "product_reviews",
            "product_release_date", "product_expiry_date"]
_STORE = ["store_name", "store_location", "store_city", "store_state", "store_country",
          "store_phone", "store_email"]
_SUPPLIER = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
             "supplier_address", "supplier_city", "supplier_country"]

DIM_CUSTOMERS = _natural_dimension("customer_key", "sale_customer_id", _CUSTOMER)
DIM_SELLERS = _natural_dimension("seller_key", "sale_seller_id", _SELLER)
DIM_PRODUCTS = _natural_dimension("product_key", "sale_product_id", _PRODUCT)
DIM_STORES = _tuple_dimension("store_key", _STORE)
DIM_SUPPLIERS = _tuple_dimension("supplier_key", _SUPPLIER)

DIM_DATES = f"""
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key, d AS full_date,
       day(d)::INTEGER AS day_num, month(d)::INTEGER AS month_num,
       strftime(d, '%B') AS month_name, quarter(d)::INTEGER AS quarter_num,
       year(d)::INTEGER AS year_num
FROM (SELECT DISTINCT sale_date AS d FROM ({STAGING_SALES}) s WHERE sale_date IS NOT NULL) t"""


def _null_safe(left: str, right: str, columns: list[str]) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)


_FACT_ORDER = ["source_sale_id", "date_key", "customer_key", "seller_key", "product_key",
               "store_key", "supplier_key", "sale_quantity", "sale_total_price"]

FACT_SALES = f"""
WITH s AS ({STAGING_SALES}),
st AS ({DIM_STORES}),
su AS ({DIM_SUPPLIERS}),
rows AS (
  SELECT s.sale_id AS source_sale_id,
         (year(s.sale_date) * 10000 + month(s.sale_date) * 100 + day(s.sale_date))::INTEGER
           AS date_key,
         s.sale_customer_id AS customer_key, s.sale_seller_id AS seller_key,
         s.sale_product_id AS product_key, st.store_key, su.supplier_key,
         s.sale_quantity, s.sale_total_price
  FROM s
  LEFT JOIN st ON {_null_safe('s', 'st', _STORE)}
  LEFT JOIN su ON {_null_safe('s', 'su', _SUPPLIER)}
)
SELECT row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _FACT_ORDER)})
         ::BIGINT AS sale_key, *
FROM rows"""

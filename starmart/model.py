"""Declarative model of the sales warehouse: every table's columns, types and keys.

Each table is declared once here; readers, cleaning, the star builders and the
marts take their column lists from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATING = T.DecimalType(4, 2)

# The 50 columns of the sales export, in export order, with the types a
# fixed-schema read delivers.
EXPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DoubleType()),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DoubleType()),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DoubleType()),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DoubleType()),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]
EXPORT_NAMES = [name for name, _ in EXPORT_COLUMNS]
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])
NUMERIC_EXPORT_COLUMNS = [n for n, t in EXPORT_COLUMNS if not isinstance(t, T.StringType)]

# Columns cleaned and typed on the way into staging.
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]
MONEY_COLUMNS = ["product_price", "sale_total_price", "product_weight"]
RATING_COLUMNS = ["product_rating"]

CUSTOMER_ATTRIBUTES = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRIBUTES = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRIBUTES = [
    "product_name", "product_category", "product_price", "product_quantity", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
]
STORE_ATTRIBUTES = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_ATTRIBUTES = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

# Staging: the export columns with id renamed sale_id, grouped by entity.
STAGING_NAMES = (
    ["sale_id", "sale_date", "sale_customer_id"] + CUSTOMER_ATTRIBUTES
    + ["sale_seller_id"] + SELLER_ATTRIBUTES
    + ["sale_product_id"] + PRODUCT_ATTRIBUTES
    + ["sale_quantity", "sale_total_price"]
    + STORE_ATTRIBUTES + SUPPLIER_ATTRIBUTES
)


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension of the star: its name, key, source id and attributes."""

    name: str
    key: str
    attributes: list[str]
    source_id: str | None = None  # natural-key dimensions copy the key from this id
    fact_key: str | None = None   # the fact column that refers to the key

    @property
    def columns(self) -> list[str]:
        lead = [self.key] + ([self.source_id] if self.source_id else [])
        return lead + list(self.attributes)


CUSTOMERS = DimensionSpec("dim_customers", "customer_key", CUSTOMER_ATTRIBUTES,
                          "sale_customer_id", "customer_key")
SELLERS = DimensionSpec("dim_sellers", "seller_key", SELLER_ATTRIBUTES,
                        "sale_seller_id", "seller_key")
PRODUCTS = DimensionSpec("dim_products", "product_key", PRODUCT_ATTRIBUTES,
                         "sale_product_id", "product_key")
STORES = DimensionSpec("dim_stores", "store_key", STORE_ATTRIBUTES, None, "store_key")
SUPPLIERS = DimensionSpec("dim_suppliers", "supplier_key", SUPPLIER_ATTRIBUTES, None,
                          "supplier_key")
DATE_ATTRIBUTES = ["full_date", "day_num", "month_num", "month_name", "quarter_num",
                   "year_num"]
DATES = DimensionSpec("dim_dates", "date_key", DATE_ATTRIBUTES, None, "date_key")

ALL_DIMENSIONS = [CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS, DATES]

FACT_COLUMNS = [
    "sale_key", "source_sale_id", "date_key", "customer_key", "seller_key", "product_key",
    "store_key", "supplier_key", "sale_quantity", "sale_total_price",
]


#: Types of the staging and star columns that aren't text.
COLUMN_TYPES = {
    **dict.fromkeys(["sale_id", "sale_key", "source_sale_id", "customer_key", "seller_key",
                     "product_key", "store_key", "supplier_key", "sale_customer_id",
                     "sale_seller_id", "sale_product_id"], "bigint"),
    **dict.fromkeys(["date_key", "customer_age", "product_quantity", "product_reviews",
                     "sale_quantity", "day_num", "month_num", "quarter_num", "year_num"], "int"),
    **dict.fromkeys(MONEY_COLUMNS, "decimal(14,2)"),
    **dict.fromkeys(RATING_COLUMNS, "decimal(4,2)"),
    **dict.fromkeys([*DATE_COLUMNS, "full_date"], "date"),
}


@dataclass(frozen=True)
class StarNames:
    """Table names of one stored star: staging, six dimensions and the fact."""

    fact: str = "fact_sales"
    customers: str = "dim_customers"
    sellers: str = "dim_sellers"
    products: str = "dim_products"
    stores: str = "dim_stores"
    suppliers: str = "dim_suppliers"
    dates: str = "dim_dates"
    staging: str = "mock_data"

    def dimension(self, spec: DimensionSpec) -> str:
        return {
            "customer_key": self.customers, "seller_key": self.sellers,
            "product_key": self.products, "store_key": self.stores,
            "supplier_key": self.suppliers, "date_key": self.dates,
        }[spec.key]

    def star_tables(self) -> list[str]:
        return [self.customers, self.sellers, self.products, self.stores, self.suppliers,
                self.dates, self.fact]


# Names a freshly built star is written under, and the names of a star stored
# by an earlier load that the mart job reads.
BUILT_STAR = StarNames()
STORED_STAR = StarNames(
    fact="wh_fact_sales", customers="wh_customers", sellers="wh_sellers",
    products="wh_products", stores="wh_stores", suppliers="wh_suppliers", dates="wh_dates",
)

MART_NAMES = [
    "top_products_by_revenue", "best_customers", "monthly_sales_trends",
    "store_performance", "supplier_analysis", "product_rating_insights",
]

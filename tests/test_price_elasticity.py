"""Month-over-month price elasticity on a few hand-built sales with known answers."""

from decimal import Decimal

import pytest

from starmart.plans.analytics import product_price_elasticity
from starmart.plans.enriched import Star

FACT_SCHEMA = ("sale_key long, source_sale_id long, date_key int, customer_key long, "
               "seller_key long, product_key long, store_key long, supplier_key long, "
               "sale_quantity int, sale_total_price decimal(14,2)")


def _sale(key, date_key, product_key, units, price):
    return (key, key, date_key, 1, 1, product_key, 1, 1, units, Decimal(price))


@pytest.fixture(scope="module")
def result(spark):
    fact = spark.createDataFrame([
        _sale(1, 20240110, 1, 2, "20.00"),    # Jan: price 10
        _sale(2, 20240210, 1, 4, "40.00"),    # Feb: price 10, units +100 %
        _sale(3, 20240310, 1, 1, "15.00"),    # Mar: two equal sales, price 15, units -50 %
        _sale(4, 20240310, 1, 1, "15.00"),
        _sale(5, 20240510, 1, 1, "15.00"),    # May follows a month without sales
        _sale(6, None, 1, 9, "1.00"),         # no date: left out
        _sale(7, 20240110, None, 1, "5.00"),  # NULL product: a group of its own
        _sale(8, 20240210, None, 1, "10.00"),
    ], FACT_SCHEMA)
    dates = spark.createDataFrame(
        [(20240110, 2024, 1), (20240210, 2024, 2), (20240310, 2024, 3), (20240510, 2024, 5)],
        "date_key int, year_num int, month_num int")
    products = spark.createDataFrame([(1, "Chew toy", "Toys")],
                                     "product_key long, product_name string, "
                                     "product_category string")
    unused = spark.createDataFrame([], "k long")
    star = Star(fact=fact, customers=unused, sellers=unused, products=products,
                stores=unused, suppliers=unused, dates=dates)
    return {(r.product_key, r.month_num): r for r in product_price_elasticity(star).collect()}


def test_rows_per_product_and_dated_month(result):
    assert sorted(result, key=lambda k: (k[0] is None, k)) == [
        (1, 1), (1, 2), (1, 3), (1, 5), (None, 1), (None, 2)]
    assert result[(1, 1)].total_units_sold == 2
    assert result[(1, 1)].product_name == "Chew toy"
    assert result[(None, 1)].product_name is None


def test_first_month_and_gap_have_no_previous(result):
    for key in [(1, 1), (1, 5), (None, 1)]:
        row = result[key]
        assert row.prev_units_sold is None
        assert row.units_change_pct is None
        assert row.price_elasticity is None


def test_equal_price_has_zero_change_and_no_elasticity(result):
    row = result[(1, 2)]
    assert row.avg_unit_price == pytest.approx(10.0)
    assert row.prev_avg_unit_price == pytest.approx(10.0)
    assert row.units_change_pct == pytest.approx(100.0)
    assert row.price_change_pct == 0.0
    assert row.price_elasticity is None


def test_elasticity_is_ratio_of_changes(result):
    march = result[(1, 3)]
    assert march.total_units_sold == 2
    assert march.avg_unit_price == pytest.approx(15.0)
    assert march.units_change_pct == pytest.approx(-50.0)
    assert march.price_change_pct == pytest.approx(50.0)
    assert march.price_elasticity == pytest.approx(-1.0)
    unknown = result[(None, 2)]
    assert unknown.price_change_pct == pytest.approx(100.0)
    assert unknown.price_elasticity == pytest.approx(0.0)

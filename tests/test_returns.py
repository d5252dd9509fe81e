"""Returned lines and the purchases they undo, on a few sales that are made up for the test."""

import datetime as dt

from starmart.plans.enriched import Star
from starmart.plans.returns import returns_matched_to_purchases


def test_latest_purchase_up_to_the_day_of_return(spark):
    fact = spark.createDataFrame([
        (1, 1, 7, 7, 5), (2, 2, 7, 7, 1), (3, 2, 7, 7, 1),  # two purchases on day 2
        (4, 2, 7, 7, -1),         # the same day: the larger key
        (5, 4, 7, 7, -1),         # two days later
        (6, 1, 7, 8, -1), (7, 4, 7, 8, 1),  # only a later purchase
        (8, None, 7, 7, -1), (9, 4, None, 7, -1), (10, 4, 7, 7, 0),
    ], "sale_key long, date_key int, customer_key long, product_key long, sale_quantity int")
    dates = spark.createDataFrame([(d, dt.date(2024, 1, d)) for d in (1, 2, 4)],
                                  "date_key int, full_date date")
    star = Star(fact, fact, fact, fact, fact, fact, dates)
    got = {r.return_sale_key: (r.purchase_sale_key, r.days_to_return)
           for r in returns_matched_to_purchases(star).collect()}
    assert got == {4: (3, 0), 5: (3, 2), 6: (None, None), 8: (None, None), 9: (None, None)}

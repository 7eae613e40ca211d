"""Small invented tables with results worked out by hand: ties, nulls and repeated lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans import messages, retail, shop

LINES = "line_id long, order_id long, customer_id long, product_id int, quantity int"


def test_association_rules(spark):
    # baskets: 1 {7, 8}, 2 {7, 8, 9}, 3 {7}, 4 {9}; line 2 is there twice
    rows = [(1, 1, 1, 7, 5), (2, 1, 1, 8, 1), (2, 1, 1, 8, 1), (3, 2, 1, 7, 5), (4, 2, 1, 8, 1),
            (5, 2, 1, 9, None), (6, 3, 2, 7, 5), (7, 4, 3, 9, 1)]
    rules = shop.association_rules(spark.createDataFrame(rows, LINES), top=1, both_directions=True, all_baskets=True)
    found = {(r.product_a, r.product_b): (r.occurrences, r.support, r.confidence, r.lift) for r in rules.collect()}
    assert found == {(7, 8): (2, Decimal("0.50"), Decimal("0.67"), Decimal("1.33")),
                     (7, 9): (1, Decimal("0.25"), Decimal("0.33"), Decimal("0.67"))}


def test_co_purchases(spark):
    # customer 1 bought 7 twice and 8 once, customer 2 bought 7 and 9; a line without customer
    rows = [(1, 1, 1, 7, 1), (2, 2, 1, 7, 1), (3, 2, 1, 8, 1), (4, 3, 2, 7, 1), (5, 3, 2, 9, 1), (6, 4, None, 9, 1)]
    catalog = spark.createDataFrame([(7, "kettle"), (8, None), (9, "lamp")], "product_id int, product_name string")
    found = shop.co_purchase_recommendations(spark.createDataFrame(rows, LINES), catalog, top=1, n=3).collect()
    assert [tuple(r) for r in found] == [(7, "kettle", [8, 9], [None, "lamp"], [2, 1])]


def test_latest_stock(spark):
    day, early, late = dt.date(2024, 2, 1), dt.datetime(2024, 2, 2, 3), dt.datetime(2024, 2, 5, 3)
    rows = [(1, 10, early, None, 50), (1, 10, late, None, 7), (1, 10, late, early, 4), (1, 10, late, early, 4),
            (2, 10, early, None, None)]
    stock = spark.createDataFrame(rows, "store_id int, item_id int, load_ts timestamp, updated_ts timestamp, on_hand int")
    found = retail.latest_stock(stock.withColumn("business_date", F.lit(day)).withColumn("company", F.lit("C"))).collect()
    assert {(r.store_id, r.on_hand, r.versions) for r in found} == {(1, 4, 4), (2, None, 1)}


def test_top_category(spark):
    # lamps and pans tie at 5.00 once line 2 is counted once; the smaller name wins
    day = dt.date(2024, 2, 1)
    rows = [(1, 1, 10, day, "5.00"), (2, 1, 11, day, "5.00"), (2, 1, 11, day, "5.00"), (3, 1, 11, day, None)]
    sales = (spark.createDataFrame(rows, "scan_id long, store_id int, item_id int, visit_date date, amount string")
             .withColumn("amount", F.col("amount").cast("decimal(9,2)")))
    items = spark.createDataFrame([(10, "lamps"), (11, "pans")], "item_id int, category string")
    stores = spark.createDataFrame([(1, "North")], "store_id int, store_name string")
    found = retail.top_category_per_store_day(sales, items, stores).collect()
    assert [tuple(r) for r in found] == [(1, "North", day, "lamps", Decimal("5.00"))]


def test_unusable_messages(spark):
    """The messages are made up; some are cut off or lack the needed value."""
    rows = [("posts", '{"id": 1}', None), ("posts", '{"id": null}', "missing_value"), ("posts", '{"id": 1', "not_json"),
            ("prices", "[]", "missing_value"), ("prices", '[{"ts": "x"}]', None), ("surveys", '{"records": []}', None),
            ("experiments", 'INFO {"user": "u"}', None), ("experiments", "heartbeat", "not_json"),
            ("Posts", '{"id": 1}', "unknown_topic"), ("posts", None, "not_json")]
    found = spark.createDataFrame(rows, "topic string, value string, expected string").withColumn("reason", messages.unusable_reason())
    assert [r.reason for r in found.collect()] == [r[2] for r in rows]

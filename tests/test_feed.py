"""Parsing landed order lines; every line lands in exactly one output."""

import datetime as dt
from decimal import Decimal

from promolens.schema import PURCHASE_FEED
from promolens.sources.feed import split_feed

TS = dt.datetime(2025, 3, 2, 10, 0, 0)

# Made-up feed lines: a clean one, padded and ".0" ids, odd prices and
# percents, and lines whose id or date cannot be read (one is a header).
LINES = [
    ("7001", "9001", "4001", "2025-03-01", "Shoes", "100.00", "10", "90.00", "2140.0", "a.csv", TS),
    (" 7002.0 ", "9002", "4002", "2025-03-01", " Pantry ", "1,200.00", "10.5", "abc", "nan", "a.csv", TS),
    ("7003", "9003", "4003", "2025-03-01", "", " 12.5 ", "NaN", "-3.25", "", "a.csv", TS),
    ("7004", "9004", "4004", "2025-02-30", "Shoes", "1", "1", "1", "1", "a.csv", TS),
    ("7005", "9005", "4005", "01-03-2025", "Shoes", "1", "1", "1", "1", "a.csv", TS),
    ("7006", "9006", "4006", "2025/03/01", "Shoes", "1", "1", "1", "1", "a.csv", TS),
    ("order_id", "customer_id", "product_id", "order_date", "category", "original_price",
     "discount_percent", "final_price", "campaign_id", "b.csv", TS),
    ("", "9008", "4008", "2025-03-01", "Shoes", "1", "1", "1", "1", "b.csv", TS),
    ("70.5", "9009", "4009", "2025-03-01", "Shoes", "1.234", "50.0", "1", "2140.5", "b.csv", TS),
    ("7010", "x", "4010", " 2025-03-04 ", "Shoes", "+5", "-7", "5.1", "2141", "b.csv", TS),
]


def test_split(spark):
    feed = spark.createDataFrame(LINES, PURCHASE_FEED)
    good, bad = split_feed(feed)
    good_rows = {r["order_id"]: r for r in good.collect()}
    bad_rows = bad.collect()
    assert set(good_rows) == {7001, 7002, 7003, 7010}
    assert len(good_rows) + len(bad_rows) == len(LINES)
    first = good_rows[7001]
    assert (first["campaign_id"], first["final_price"], first["order_date"]) == (
        2140, Decimal("90.00"), dt.date(2025, 3, 1))
    second = good_rows[7002]
    assert second["category"] == "Pantry"
    assert second["original_price"] is None and second["final_price"] is None
    assert second["discount_percent"] is None and second["campaign_id"] is None
    third = good_rows[7003]
    assert third["category"] is None and third["original_price"] == Decimal("12.50")
    assert third["final_price"] == Decimal("-3.25") and third["discount_percent"] is None
    last = good_rows[7010]
    assert last["customer_id"] is None and last["original_price"] == Decimal("5.00")
    assert last["discount_percent"] == -7 and last["order_date"] == dt.date(2025, 3, 4)
    reasons = {r["order_id"]: r["reason"] for r in bad_rows}
    assert reasons["7004"] == reasons["7005"] == reasons["7006"] == "unreadable_order_date"
    assert reasons["order_id"] == reasons[""] == reasons["70.5"] == "unreadable_order_id"
    assert all(r["source_file"] in ("a.csv", "b.csv") for r in bad_rows)


def test_whole_feed_split_is_a_partition(spark, sf001):
    from promolens.sources.tables import purchase_feed
    feed = purchase_feed(spark, sf001)
    good, bad = split_feed(feed)
    assert good.count() + bad.count() == feed.count()

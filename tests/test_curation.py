"""Feed merges, cleaning and daily totals on made-up orders, and their laws on table folders."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from promolens.operators import curation, reports
from promolens.operators.filters import Filters, apply_filters
from promolens.plans.curation import CURATED_ORDERS_SQL, merge_feed_into
from promolens.schema import PURCHASE_FEED, PURCHASES
from promolens.session import run_dir
from promolens.sources import tables as src
from promolens.sources.feed import parse_feed
from promolens.sources.versions import publish, read_published, version_path

from .compare import assert_same, duck, rows_of_duck, rows_of_spark

DAY, NEXT = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def order(number, category="Shoes", price="90.00", day=DAY):
    return (number, 5, 6, day, category, Decimal("100.00"), 10, Decimal(price), None)


def line(number, price, loaded, file="a.csv", day="2025-03-01"):
    """A landed line, made up for the test."""
    return (str(number), "5", "6", day, "Shoes", "100.00", "10", price, "", file, dt.datetime(2025, 4, loaded))


@pytest.fixture(scope="module")
def merged(spark):
    purchases = spark.createDataFrame([order(1), order(1, price="80.00"), order(2), order(2), order(3)], PURCHASES)
    feed = spark.createDataFrame([
        line(1, "70.00", 1), line(1, "71.00", 2), line("1.0", "", 2, "b.csv"), line(3, "90.00", 1, day="2025-03-02"),
        line(4, "60.00", 1), line(4, "9.00", 1), line("x", "1.00", 3), line(2, "1.00", 3, day="never")], PURCHASE_FEED)
    return purchases, feed


def test_newest_line_of_an_order_replaces_all_its_rows(spark, merged):
    purchases, feed = merged
    out = run_dir(spark, "test_merge")
    once = merge_feed_into(purchases, feed, f"{out}/orders", f"{out}/quarantine")
    # The last file wins order 1, though it has no price; "9.00" comes after "60.00" as text.
    assert sorted((r.order_id, r.order_date, r.final_price) for r in once.collect() if r.order_id != 1) == [
        (2, DAY, Decimal("90.00")), (2, DAY, Decimal("90.00")), (3, NEXT, Decimal("90.00")), (4, DAY, Decimal("9.00"))]
    assert [r.final_price for r in once.collect() if r.order_id == 1] == [None]
    assert once.schema == PURCHASES
    twice = merge_feed_into(once, feed, f"{out}/orders", f"{out}/quarantine")
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))
    bad = read_published(spark, f"{out}/quarantine").collect()
    assert {(r.order_id, r.reason) for r in bad} == {("x", "unreadable_order_id"), ("2", "unreadable_order_date")}


def test_restated_days_and_the_stored_rollup(spark, merged):
    purchases, feed = merged
    newest = curation.newest_feed_orders(parse_feed(feed))
    days = {r.order_date: tuple(r)[1:] for r in curation.restated_days(purchases, newest).collect()}
    assert days == {DAY: (5, 4, Decimal("440.00"), Decimal("189.00"), 1, 1, 1), NEXT: (0, 1, Decimal(0), Decimal("90.00"), 1, 0, 0)}
    after = curation.merge_feed(purchases, newest)
    assert curation.restated_days(after, newest).count() == 0
    updated = curation.updated_rollup(curation.daily_sales_rollup(purchases), after, curation.restated_days(purchases, newest))
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, curation.daily_sales_rollup(after).collect()))


def test_merge_keeps_the_stored_rollup_in_line(spark, merged):
    purchases, feed = merged
    out = run_dir(spark, "test_rollup")
    after = merge_feed_into(purchases, feed, f"{out}/orders", f"{out}/bad", f"{out}/rollup")
    stored = read_published(spark, f"{out}/rollup")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, curation.daily_sales_rollup(after).collect()))


def test_readers_keep_their_version_and_never_see_an_unfinished_one(spark):
    path = run_dir(spark, "test_versions")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    reader = read_published(spark, path)
    for size in (4, 5, 6):
        publish(spark.range(size), path)
    os.makedirs(version_path(path, 5))               # a write that was stopped
    assert reader.count() == 3 and read_published(spark, path).count() == 6
    assert publish(read_published(spark, path).limit(2), path).count() == 2
    assert read_published(spark, path).count() == 2


def test_category_takes_its_usual_spelling(spark):
    texts = ["Home Décor"] * 2 + ["home decor", "HOME  DECOR ", "Home Décor", "Food &amp; Drink", "food & drink", None, " "]
    rows = [order(k, text) for k, text in enumerate(texts)] + [order(0, "HOME DECOR"), order(1, "Home Décor", "1.00")]
    cleaned = curation.curated_orders(spark.createDataFrame(rows, PURCHASES))
    found = Counter((r.order_id, r.category, r.conflicting) for r in cleaned.collect())
    home, food = "Home Décor", "Food &amp; Drink"
    assert found == Counter({(0, home, False): 1, (1, home, True): 2, (2, home, False): 1, (3, home, False): 1,
                             (4, home, False): 1, (5, food, False): 1, (6, food, False): 1, (7, None, False): 1, (8, " ", False): 1})
    again = curation.curated_orders(cleaned)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, cleaned.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_orders_equal_their_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of_spark(curation.curated_orders(src.purchases(spark, path)))
    assert Counter(got) == Counter(rows_of_duck(duck(path), CURATED_ORDERS_SQL))


@pytest.mark.parametrize("filters", [None, Filters("2025-03-01", "2025-06-30", ("Shoes", "Pantry"), (2140, 2141)),
                                     Filters(campaign_ids=(2140,), keep_unattributed=False), Filters("2030-01-01")])
def test_rollup_answers_filtered_reports(spark, odd, filters):
    purchases = src.purchases(spark, odd)
    kept = apply_filters(purchases, filters) if filters else purchases
    rollup = curation.daily_sales_rollup(purchases)
    for from_rollup, report in ((curation.bracket_metrics_of_rollup, reports.bracket_metrics), (curation.kpis_of_rollup, reports.kpis)):
        assert_same(rows_of_spark(from_rollup(rollup, filters)), rows_of_spark(report(kept)))

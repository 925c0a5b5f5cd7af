"""Filtered reports, campaign attribution and data checks over the hand-sized tables."""

import datetime as dt
from decimal import Decimal

import pytest

from promolens.operators import campaigns, dashboards, experiments, reports
from promolens.operators.filters import Filters, filter_exposures
from promolens.plans.feed import feed_quarantine_summary
from promolens.schema import EXPOSURES, PURCHASE_FEED

from .fixtures import d, tables


@pytest.fixture(scope="module")
def data(spark):
    return tables(spark)


def listed(df, *columns):
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, v) for v in r])


def test_orders_with_bracket(data):
    got = listed(reports.with_bracket(data[0]), "order_id", "discount_bracket", "discount_amount")
    assert got == [(1, "0%", Decimal("0.00")), (2, "1-10%", Decimal("20.00")),
                   (3, "11-20%", Decimal("11.00")), (4, "11-20%", Decimal("60.00")),
                   (5, "21-30%", Decimal("21.00")), (6, "21-30%", Decimal("60.00")),
                   (7, "31-50%", Decimal("31.00")), (8, "31-50%", Decimal("200.00"))]


def test_rounded_bracket_metrics(data):
    # 11-20%: (164.5 - 35.5) / 35.5 = 3.633...; 21-30%: 69 / 40.5; 31-50%: 19 / 115.5.
    got = listed(reports.rounded_bracket_metrics(data[0]), "discount_bracket", "orders", "discount_cost",
                 "discount_per_order", "gmv_per_order", "roi_proxy")
    assert got == [("0%", 1, Decimal("0.00"), 0.0, 100.0, None),
                   ("1-10%", 1, Decimal("20.00"), 20.0, 180.0, 8.0),
                   ("11-20%", 2, Decimal("71.00"), 35.5, 164.5, 3.63),
                   ("21-30%", 2, Decimal("81.00"), 40.5, 109.5, 1.7),
                   ("31-50%", 2, Decimal("231.00"), 115.5, 134.5, 0.16)]


def test_filtered_bracket_metrics(data):
    # Beauty in March, of campaign 1 or none: orders 2, 4 and 8.
    state = Filters("2024-03-01", "2024-03-31", ["Beauty"], [1])
    got = listed(dashboards.filtered_bracket_metrics(data[0], state), "discount_bracket", "orders", "gmv", "roi_proxy")
    assert got == [("1-10%", 1, Decimal("180.00"), 8.0), ("11-20%", 1, Decimal("240.00"), 3.0),
                   ("31-50%", 1, Decimal("200.00"), 0.0)]


def test_database_dashboard_leaves_out_orders_without_campaign(data):
    # Orders 2 and 4: 420 of 500 paid.
    row, = dashboards.database_dashboard_report(data[0], "2024-03-01", "2024-03-31", ["Beauty"], [1]).collect()
    assert (row["orders"], row["gmv"], row["aov"]) == (2, Decimal("420.00"), 210.0)
    assert row["avg_discount_pct"] == pytest.approx(16.0)
    assert (row["best_bracket"], row["best_roi"]) == ("1-10%", 8.0)


def test_filtered_exposures(data):
    assert listed(filter_exposures(data[2], [2]), "discount_bracket", "impressions") == [
        ("0%", 400), ("21-30%", 0), ("31-50%", 500)]
    assert filter_exposures(data[2], []).count() == 6


def test_attributed_campaign_metrics(data):
    # On 8 and 10 March both campaigns run: order 3 takes the second, order 4 the first.
    assert listed(campaigns.attribute_campaigns(data[0], data[1]), "order_id", "attributed_campaign_id") == [
        (1, None), (2, 1), (3, 2), (4, 1), (5, 2), (6, None), (7, None), (8, None)]
    assert listed(campaigns.attributed_campaign_metrics(data[0], data[1])) == [
        (None, None, 4, Decimal("509.00"), 27.75), (1, "Festival", 2, Decimal("420.00"), 15.0),
        (2, "Payday", 2, Decimal("168.00"), 16.0)]


def test_exposures_against_campaigns(spark, data):
    # Made up: a right copy, one with an old type and a wrong end, and an unknown campaign.
    exposures = spark.createDataFrame([
        (1, "Festival", "0%", 10, 1, d("2024-03-01"), d("2024-03-10")),
        (1, "festival", "0%", 20, 2, d("2024-03-01"), d("2024-03-11")),
        (9, "Gone", "0%", 30, 3, None, None)], EXPOSURES)
    assert listed(campaigns.enrich_exposures(exposures, data[1]),
                  "impressions", "campaign_id", "campaign_type", "start_date", "end_date") == [
        (10, 1, "Festival", d("2024-03-01"), d("2024-03-10")),
        (20, 1, "Festival", d("2024-03-01"), d("2024-03-10")), (30, 9, None, None, None)]
    assert listed(experiments.exposure_copy_mismatches(exposures, data[1])) == [
        (1, 2, True, 1, 0, 1), (9, 1, False, 1, 0, 0)]


def test_feed_quarantine_summary(spark, tmp_path):
    # Made-up feed lines: two without a readable id, one with an impossible day, one good.
    loaded = dt.datetime(2025, 1, 2)
    lines = [(order, "1", "1", day, "Beauty", "10.00", "0", "10.00", "", file, loaded) for order, day, file in [
        ("x", "2025-01-01", "a.csv"), ("", "no day", "a.csv"), ("7", "2025-02-30", "b.csv"), ("8.0", "2025-01-01", "b.csv")]]
    spark.createDataFrame(lines, PURCHASE_FEED).write.parquet(f"{tmp_path}/purchase_feed.parquet")
    assert listed(feed_quarantine_summary(spark, str(tmp_path))) == [
        ("unreadable_order_date", "b.csv", 1), ("unreadable_order_id", "a.csv", 2)]

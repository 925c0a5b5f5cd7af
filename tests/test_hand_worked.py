"""Reports over the hand-sized tables, with answers worked out by hand, row order included."""

from decimal import Decimal

import pytest

from promolens.operators import reports

from .fixtures import d, tables


@pytest.fixture(scope="module")
def orders(spark):
    return tables(spark)[0]


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_filter_choices(spark, orders):
    assert listed(reports.date_bounds(orders)) == [(d("2024-02-29"), d("2024-03-31"))]
    assert listed(reports.distinct_categories(orders)) == [("Beauty",), ("Grocery",)]
    assert listed(reports.campaign_ids_from_orders(orders)) == [(1,), (2,)]
    assert listed(reports.campaign_ids_from_campaigns(tables(spark)[1])) == [(1,), (2,), (3,)]


def test_discount_histogram(orders):
    assert listed(reports.discount_histogram(orders)) == [
        (0, 1), (10, 1), (11, 1), (20, 1), (21, 1), (30, 1), (31, 1), (50, 1)]


def test_campaign_gmv_is_sorted_by_gmv(orders):
    # No campaign: 100 + 140 + 69 + 200; campaign 1: 180 + 240; campaign 2: 89 + 79.
    assert listed(reports.campaign_gmv(orders)) == [
        (None, Decimal("509.00"), 4), (1, Decimal("420.00"), 2), (2, Decimal("168.00"), 2)]


def test_category_gmv_is_sorted_by_gmv(orders):
    assert listed(reports.category_gmv(orders)) == [
        ("Beauty", 1, Decimal("240.00")), ("Grocery", 1, Decimal("89.00"))]


def test_bracket_summary_is_in_label_order(orders):
    assert listed(reports.bracket_summary(orders)) == [
        ("0%", 1, Decimal("100.00"), 100.0), ("1-10%", 1, Decimal("180.00"), 180.0),
        ("11-20%", 2, Decimal("329.00"), 164.5), ("21-30%", 2, Decimal("219.00"), 109.5),
        ("31-50%", 2, Decimal("269.00"), 134.5)]


def test_campaign_revenue_lists_campaigns_without_orders_last(spark, orders):
    got = [(r["campaign_id"], r["orders"], r["gmv"], float(r["avg_discount_pct"] or 0))
           for r in reports.campaign_revenue(tables(spark)[1], orders).collect()]
    assert got == [(1, 2, Decimal("420.00"), 15.0), (2, 2, Decimal("168.00"), 16.0), (3, 0, None, 0.0)]

"""Physical plans: what the optimizer must do for the reports to scale."""

import re

import pytest

from promolens.operators import campaigns as camp_ops
from promolens.operators import filters, reports
from promolens.plans import campaigns, dashboards, experiments, feed, orders
from promolens.sources import tables as src


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("plan", [orders.bracket_metrics, orders.kpis, orders.bracket_roi,
                                  feed.lenient_brackets, campaigns.attribute_campaigns, campaigns.campaign_revenue,
                                  experiments.ab_significance, dashboards.dashboard_report,
                                  experiments.assign_variants])
def test_no_python_in_plans(spark, sf0001, capsys, plan):
    text = plan_text(plan(spark, sf0001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_attribution_is_a_broadcast_equi_join(spark, sf0001, capsys):
    text = plan_text(campaigns.attribute_campaigns(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in text
    assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_order_side_never_shuffled_for_campaign_lookup(spark, sf0001, capsys):
    tx, camp = src.purchases(spark, sf0001), src.campaigns(spark, sf0001)
    text = plan_text(camp_ops.with_campaign(tx, camp), capsys)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_filters_reach_the_scan(spark, sf0001, capsys):
    tx = src.purchases(spark, sf0001)
    df = filters.filter_dates(filters.filter_discount(tx), "2025-03-01", "2025-03-31")
    text = plan_text(df, capsys)
    assert "PushedFilters" in text and "order_date" in text.split("PushedFilters")[1].split("\n")[0]
    assert "discount_percent" in text.split("PushedFilters")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(reports.category_gmv(src.purchases(spark, sf0001)), capsys)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "customer_id" not in read_schema and "product_id" not in read_schema
    assert "category" in read_schema and "final_price" in read_schema


def test_aggregation_is_partial_before_shuffle(spark, sf0001, capsys):
    text = plan_text(reports.campaign_gmv(src.purchases(spark, sf0001)), capsys)
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text


def test_batch_scans_orders_once(spark, sf0001, capsys):
    from promolens.operators.reports import bracket_and_campaign_totals
    text = plan_text(bracket_and_campaign_totals(src.purchases(spark, sf0001)), capsys)
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1 and "Expand" in text


def test_campaign_orders_never_shuffles_orders(spark, sf0001, capsys):
    tx, camp = src.purchases(spark, sf0001), src.campaigns(spark, sf0001)
    text = plan_text(camp_ops.campaign_orders(camp, tx), capsys)
    assert "BroadcastHashJoin" in text
    # Only distinct campaign ids cross a shuffle; no exchange carries order rows.
    sections = re.split(r"\n(?=\(\d+\) )", text)
    exchanged = [sec for sec in sections if re.match(r"\(\d+\) Exchange", sec)]
    assert exchanged and not any("order_id" in sec.split("Arguments")[0] for sec in exchanged)


def test_dashboard_reads_each_table_once(spark, sf0001, capsys):
    from promolens.operators import dashboards
    from promolens.operators.filters import Filters
    tx, exp = src.purchases(spark, sf0001), src.exposures(spark, sf0001)
    report = dashboards.dashboard_report(tx, exp, Filters(start="2025-03-01", end="2025-06-30"))
    text = plan_text(report, capsys)
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    locations = [line for line in text.splitlines() if line.startswith("Location:")]
    assert len(scans) == 2
    assert sum("purchases" in line for line in locations) == 1
    assert sum("exposures" in line for line in locations) == 1

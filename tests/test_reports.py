"""Report operators on hand-sized tables with known answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolens.operators import campaigns as camp_ops
from promolens.operators import filters, quality, reports
from promolens.operators.filters import Filters

from .fixtures import tables


@pytest.fixture(scope="module")
def data(spark):
    return tables(spark)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_kpis(data):
    tx, _, _ = data
    row = reports.kpis(tx).collect()[0]
    assert row["orders"] == 8
    assert row["gmv"] == Decimal("1097.00")
    assert row["aov"] == pytest.approx(137.125)
    assert row["avg_discount_pct"] == pytest.approx(26.8667, abs=1e-4)


def test_kpis_of_no_rows(data):
    tx, _, _ = data
    row = reports.kpis(tx.where(F.lit(False))).collect()[0]
    assert (row["orders"], row["gmv"], row["aov"], row["avg_discount_pct"]) == (0, Decimal("0.00"), None, 0.0)


def test_bracket_metrics_roi(data):
    tx, _, _ = data
    m = by_key(reports.bracket_metrics(tx), "discount_bracket")
    assert m["0%"]["roi_proxy"] is None
    assert m["0%"]["discount_cost"] == Decimal("0.00")
    assert m["1-10%"]["roi_proxy"] == pytest.approx(8.0)
    assert m["11-20%"]["roi_proxy"] == pytest.approx(3.6338, abs=1e-4)
    assert m["21-30%"]["roi_proxy"] == pytest.approx(1.7037, abs=1e-4)
    assert m["31-50%"]["roi_proxy"] == pytest.approx(0.1645, abs=1e-4)


def test_brackets_add_up_to_kpis(data):
    tx, _, _ = data
    m = reports.bracket_metrics(tx).agg(F.sum("orders"), F.sum("gmv")).collect()[0]
    k = reports.kpis(tx).collect()[0]
    assert (m[0], m[1]) == (k["orders"], k["gmv"])


def test_best_bracket_rules(data):
    tx, _, _ = data
    assert reports.best_bracket(reports.bracket_metrics(tx)).collect()[0]["discount_bracket"] == "1-10%"
    best = reports.best_bracket_infinite_zero(reports.bracket_metrics_lenient(tx)).collect()[0]
    assert best["discount_bracket"] == "0%" and best["roi_proxy"] == float("inf")


def test_best_bracket_tie_goes_to_first_label(spark):
    # Made-up bracket rows with a tie on ROI.
    metrics = spark.createDataFrame([("21-30%", 2.0, 1), ("1-10%", 2.0, 5), ("0%", None, 3)],
                                    "discount_bracket string, roi_proxy double, orders bigint")
    assert reports.best_bracket(metrics).collect()[0]["discount_bracket"] == "1-10%"
    assert reports.best_bracket(metrics.where("roi_proxy IS NULL")).count() == 0


def test_campaign_metrics_has_null_group(data):
    tx, camp, _ = data
    m = by_key(reports.campaign_metrics(tx, camp), "campaign_id")
    assert (m[1]["orders"], m[1]["gmv"], m[1]["avg_discount_pct"]) == (2, Decimal("420.00"), 15.0)
    assert (m[2]["orders"], m[2]["gmv"], m[2]["avg_discount_pct"]) == (2, Decimal("168.00"), 16.0)
    assert (m[None]["orders"], m[None]["gmv"], m[None]["avg_discount_pct"]) == (4, Decimal("509.00"), 27.75)
    assert m[None]["campaign_type"] is None and 3 not in m


def test_campaign_revenue_keeps_empty_campaigns(data):
    tx, camp, _ = data
    m = by_key(reports.campaign_revenue(camp, tx), "campaign_id")
    assert set(m) == {1, 2, 3}
    assert (m[3]["orders"], m[3]["gmv"], m[3]["avg_discount_pct"]) == (0, None, None)
    assert m[1]["avg_discount_pct"] == 15.0


def test_campaign_revenue_rounds_half_away_from_zero(spark):
    from promolens.functions.money import half_up_2
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (-2, 3), (0, 5), (5, 0)], "s bigint, n bigint")
    got = [r[0] for r in df.select(half_up_2(F.col("s"), F.col("n"))).collect()]
    assert got == [0.13, -0.13, 0.67, -0.67, 0.0, None]


def test_category_gmv(data):
    tx, _, _ = data
    m = by_key(reports.category_gmv(tx), "category")
    assert set(m) == {"Beauty", "Grocery"}
    assert (m["Beauty"]["orders"], m["Beauty"]["gmv"]) == (1, Decimal("240.00"))
    assert (m["Grocery"]["orders"], m["Grocery"]["gmv"]) == (1, Decimal("89.00"))


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_filters(data):
    tx, _, _ = data
    assert ids(filters.filter_dates(tx, "2024-03-01", "2024-03-10")) == [2, 3, 4]
    assert ids(filters.filter_dates(tx, "2024-03-10", "2024-03-01")) == []
    assert ids(filters.filter_categories(tx, ["Beauty", "Grocery"])) == [1, 2, 3, 4, 5, 6, 8]
    assert ids(filters.filter_categories(tx, [])) == []
    assert ids(filters.filter_categories(tx, None)) == list(range(1, 9))
    assert ids(filters.filter_campaigns(tx, [1])) == [1, 2, 4, 6, 7, 8]
    assert ids(filters.filter_campaigns(tx, [])) == list(range(1, 9))
    assert ids(filters.filter_campaigns_strict(tx, [1])) == [2, 4]
    assert ids(filters.filter_discount(tx)) == [3, 4]


def test_filter_state_combines_all_parts(data):
    tx, _, _ = data
    state = Filters(start="2024-03-01", end="2024-03-31", categories=["Beauty"], campaign_ids=[1])
    assert ids(filters.apply_filters(tx, state)) == [2, 4, 8]
    strict = Filters(start="2024-03-01", end="2024-03-31", categories=["Beauty"], campaign_ids=[1],
                     keep_unattributed=False)
    assert ids(filters.apply_filters(tx, strict)) == [2, 4]


def test_attribution_reproduces_campaigns(data):
    tx, camp, _ = data
    rows = camp_ops.attribute_campaigns(tx, camp).collect()
    assert len(rows) == 8
    assert all(r["attributed_campaign_id"] == r["campaign_id"] for r in rows)


def test_calendar_skips_bad_dates(spark):
    from .fixtures import CAMPAIGN_ROWS, d
    from promolens.schema import CAMPAIGNS
    # Made-up campaigns with a missing end, reversed dates and a one-day run.
    bad = CAMPAIGN_ROWS + [(4, "Flash", d("2024-03-05"), None, None),
                           (5, "Flash", d("2024-03-09"), d("2024-03-07"), None),
                           (6, "Flash", d("2024-03-09"), d("2024-03-09"), None)]
    cal = by_key(camp_ops.active_campaigns_by_day(spark.createDataFrame(bad, CAMPAIGNS)), "day")
    assert cal[d("2024-03-09")]["campaign_ids"] == [1, 2, 6]
    assert cal[d("2024-03-09")]["active"] == 3
    assert cal[d("2024-03-05")]["campaign_ids"] == [1]
    assert len(cal) == 10 + 5 + 8
    problems = by_key(camp_ops.campaign_date_problems(spark.createDataFrame(bad, CAMPAIGNS)), "campaign_id")
    assert {k: v["problem"] for k, v in problems.items()} == {4: "missing_date", 5: "reversed_dates"}


def test_reprice_reproduces_final_prices(data):
    tx, _, _ = data
    rows = quality.reprice_orders(tx).collect()
    assert all(r["repriced_price"] == r["final_price"] for r in rows)
    assert quality.reprice_check(tx).count() == 0


def test_reprice_rounds_half_away_from_zero(spark):
    # Made-up orders whose repriced value ends in exactly half a cent.
    df = spark.createDataFrame([(1, Decimal("0.05"), 50, Decimal("0.02")), (2, Decimal("10.00"), -5, Decimal("10.50")),
                                (3, Decimal("0.15"), 50, None)],
                               "order_id bigint, original_price decimal(12,2), discount_percent int, "
                               "final_price decimal(12,2)")
    got = {r["order_id"]: r for r in quality.reprice_orders(df).collect()}
    assert got[1]["repriced_price"] == Decimal("0.03")
    assert got[2]["repriced_price"] == Decimal("10.50")
    assert got[3]["repriced_price"] == Decimal("0.08")
    check = quality.reprice_check(df).collect()
    assert [(r["order_id"], r["difference"]) for r in check] == [(1, Decimal("-0.01"))]


def test_orders_with_campaign_keeps_every_order(data):
    tx, camp, _ = data
    out = camp_ops.with_campaign(tx, camp)
    assert out.count() == 8
    m = by_key(out, "order_id")
    assert m[2]["campaign_type"] == "Festival" and m[1]["campaign_type"] is None
    assert m[3]["name"] is None


def test_campaign_names_and_labels(data):
    _, camp, _ = data
    names = by_key(camp_ops.campaign_names(camp), "campaign_id")
    assert names[1]["derived_name"] == "1-Festival-Mar2024" and names[1]["duration_days"] == 9
    labels = by_key(camp_ops.campaign_labels(camp), "campaign_id")
    assert labels[2]["label"] == "2" and labels[1]["label"] == "1-Festival-Mar2024"


def test_repartitioning_changes_nothing(data):
    tx, _, _ = data
    a = sorted(reports.bracket_metrics(tx).collect())
    b = sorted(reports.bracket_metrics(tx.repartition(5)).collect())
    assert a == b


def test_campaign_schedule_derives_end_and_name(spark):
    from .fixtures import d
    plans = spark.createDataFrame([(7, "Payday", d("2025-03-30"), 9), (8, "Flash Sale", d("2025-12-31"), 0)],
                                  "campaign_id int, campaign_type string, start_date date, duration_days int")
    got = by_key(camp_ops.campaign_schedule(plans), "campaign_id")
    assert got[7]["end_date"] == d("2025-04-08") and got[7]["name"] == "7-Payday-Mar2025"
    assert got[8]["end_date"] == d("2025-12-31") and got[8]["name"] == "8-Flash Sale-Dec2025"
    names = by_key(camp_ops.campaign_names(camp_ops.campaign_schedule(plans)), "campaign_id")
    assert names[7]["duration_days"] == 9 and names[7]["derived_name"] == "7-Payday-Mar2025"


def test_bracket_tables_agree_without_null_prices(data):
    tx, _, _ = data
    sums = by_key(reports.bracket_metrics(tx), "discount_bracket")
    means = by_key(reports.bracket_roi(tx), "bracket")
    for label, row in sums.items():
        assert means[label]["gmv_per_order"] == pytest.approx(row["gmv_per_order"])
        if row["roi_proxy"] is None:
            assert means[label]["roi_proxy"] is None
        else:
            assert means[label]["roi_proxy"] == pytest.approx(row["roi_proxy"])


def test_conform_turns_nan_ids_into_null(spark):
    from pyspark.sql.types import StructType
    from promolens.schema import PURCHASES, conform
    raw = spark.createDataFrame([(1.0, 3.0, 10.0), (2.0, float("nan"), float("nan"))],
                                "order_id double, campaign_id double, discount_percent double")
    declared = StructType([PURCHASES[c] for c in raw.columns])
    rows = sorted(conform(raw, declared).collect())
    assert [tuple(r) for r in rows] == [(1, 3, 10), (2, None, None)]


def test_display_text(spark):
    from promolens.functions.display import grouped_whole, percent_text, roi_text
    df = spark.createDataFrame([(1234567.5, 0.01515, 8.0), (2.5, 0.0, float("inf"))], "v double, r double, roi double")
    got = df.select(grouped_whole(F.col("v")), percent_text(F.col("r")), roi_text(F.col("roi"))).collect()
    assert [tuple(r) for r in got] == [("1,234,568", "1.52%", "8.00x"), ("2", "0.00%", "infx")]


def test_campaign_orders_keeps_every_campaign(data):
    tx, camp, _ = data
    rows = camp_ops.campaign_orders(camp, tx).collect()
    by_campaign = {}
    for r in rows:
        by_campaign.setdefault(r["campaign_id"], []).append(r["order_id"])
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in by_campaign.items()} == {
        1: [2, 4], 2: [3, 5], 3: [None]}
    assert camp_ops.campaign_orders(camp, tx).columns[:5] == camp.columns


def test_dashboard_frames_agree_with_the_report(data):
    from promolens.operators import dashboards
    tx, _, exp = data
    state = Filters(start="2024-03-01", end="2024-03-31", campaign_ids=[1, 2])
    frames = dashboards.dashboard_frames(tx, exp, state)
    report = dashboards.dashboard_report(tx, exp, state).collect()[0]
    assert frames["kpis"].collect()[0]["orders"] == report["orders"] == frames["orders"].count()
    best = frames["best"].collect()[0]
    assert (best["discount_bracket"], best["roi_proxy"]) == (report["best_bracket"], report["best_roi"])
    assert frames["ab"].collect()[0]["p_value"] == pytest.approx(report["p_value"])

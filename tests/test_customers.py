"""Customer scores, bundles, forecasts, genuine discounts, regional figures and event exposures on small tables."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.operators import customers
from promolens.operators.customers import bundle_candidates, customer_scores, values_at_ranks
from promolens.operators.events import exposures_from_events
from promolens.operators.forecast import sales_forecast
from promolens.operators.quality import genuine_discounts
from promolens.operators.reports import bracket_metrics, regional_discount_report
from promolens.schema import PURCHASES
from promolens.sources.tables import purchases

from .test_effects import START, order


def test_values_at_ranks_equal_a_sort(spark):
    rng = np.random.default_rng(5)
    a = [int(v) for v in rng.integers(-2 ** 62, 2 ** 62, 300)] + [7] * 100
    b = [int(v) for v in rng.integers(-3, 200_000, 400)]
    df = spark.createDataFrame(list(zip(a, b)), "a bigint, b bigint")
    ranks = [1, 80, 200, 201, 400]
    assert values_at_ranks(df, ["a", "b"], ranks) == {c: [sorted(v)[r - 1] for r in ranks] for c, v in (("a", a), ("b", b))}


def test_customer_scores_count_who_does_worse(spark):
    rows = [order(1, 0, 1), order(1, 0, 1), order(2, 9, 2, percent=0), order(2, 9, 2, percent=5, price="10.00"),
            order(3, 5, 3, percent=None, price=None), order(4, 5, 4), order(5, 5, 4), order(6, 2, 5, percent=0)]
    got = {r.customer_id: tuple(r)[1:] for r in customer_scores(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert got == {1: (9, 1, Decimal(90), 1.0, 1, 1, 2), 2: (0, 1, Decimal(100), 0.5, 5, 1, 4), 3: (4, 1, Decimal(0), None, 3, 1, 1),
                   4: (4, 2, Decimal(180), 1.0, 3, 5, 5), 5: (7, 1, Decimal(90), 0.0, 2, 1, 2)}
    assert customer_scores(spark.createDataFrame([], PURCHASES)).collect() == []


def planned_tasks(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)]


def test_more_orders_are_scored_by_more_tasks(spark, monkeypatch):
    """The rows that one task groups stay as many, however large the table is."""
    plans = []
    monkeypatch.setattr(customers, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(customers, "staged", lambda df, job: plans.append(df) or df)
    for n in (400, 800):
        customer_scores(spark.createDataFrame([order(k, 0, k) for k in range(n)], PURCHASES))
    assert [planned_tasks(df) for df in plans] == [[40], [80]]


@pytest.mark.parametrize("least", [1, 3, 5])
def test_bundles_equal_counting_all_pairs(spark, least):
    """Some customers buy nearly everything; their pairs count like any other."""
    rng = np.random.default_rng(1)
    baskets = {c: {int(p) for p in rng.integers(0, 12, 40 if c < 4 else 3)} for c in range(30)}
    rows = [order(n, 0, c, p) for n, (c, p) in enumerate((c, p) for c, b in baskets.items() for p in b)]
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    sold = Counter(p for b in baskets.values() for p in b)
    want = {(a, b, sold[a], sold[b], n, round(n * 30 / (sold[a] * sold[b]), 9)) for (a, b), n in pairs.items() if n >= least}
    got = [(*r[:5], round(r.lift, 9)) for r in bundle_candidates(spark.createDataFrame(rows + rows[:9], PURCHASES), least).collect()]
    assert len(got) == len(want) and set(got) == want


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    """The largest basket makes no pairs; each of the others makes ten."""
    monkeypatch.setattr(customers, "ROWS_PER_TASK", 10)
    for n in (40, 80):
        rows = [order(c * 10 + p, 0, c, p) for c in range(n + 1) for p in range(5 if c else 9)]
        assert planned_tasks(bundle_candidates(spark.createDataFrame(rows, PURCHASES), 2)) == [n, n]


def test_forecast_repeats_weekday_averages(spark):
    """Two weeks of history: three orders each first weekday, one more on a single day."""
    rows = [order(n, day) for n, day in enumerate((0, 0, 0, 7, 7, 7, 8))] + [order(9, 13, category=None, price=None)]
    got = {(r.category, r.order_date): (r.orders, r.gmv) for r in
           sales_forecast(spark.createDataFrame(rows, PURCHASES), horizon=8).collect()}
    day = lambda k: START + dt.timedelta(k)
    assert set(got) == {(c, day(14 + k)) for c in ("Shoes", None) for k in range(8)}
    assert got["Shoes", day(14)] == got["Shoes", day(21)] == (3, 270) and got["Shoes", day(15)] == (0.5, 45)
    assert got["Shoes", day(16)] == (0, 0) and got[None, day(20)] == (0.5, 0)
    assert sales_forecast(spark.createDataFrame([], PURCHASES)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, request, folder):
    rows = purchases(spark, request.getfixturevalue(folder))
    cut = rows.agg(F.max("order_date")).first()[0] - dt.timedelta(28)
    known = rows.where(F.col("order_date") <= F.lit(cut))
    daily = lambda df: {(r.category, r.order_date): (r.n, float(r.gmv or 0)) for r in df.groupBy("category", "order_date").agg(
        F.count("*").alias("n"), F.sum("final_price").alias("gmv")).collect()}
    actual, before = daily(rows), daily(known)
    forecast = {(r.category, r.order_date): (r.orders, r.gmv) for r in sales_forecast(known).collect()}
    errors = defaultdict(float)
    for category in {c for c, _ in forecast}:
        for k in range(28):
            day = cut + dt.timedelta(1 + k)
            true = actual.get((category, day), (0, 0))
            last_week = before.get((category, cut - dt.timedelta(6 - k % 7)), (0, 0))
            for i in range(2):
                errors[i, "forecast"] += (forecast[category, day][i] - true[i]) ** 2
                errors[i, "last week"] += (last_week[i] - true[i]) ** 2
    assert all(errors[i, "forecast"] <= 0.8 * errors[i, "last week"] for i in range(2))


def test_genuine_discounts_look_thirty_days_back(spark):
    rows = [order(1, 0, price="80.00"), order(2, 30, price="85.00"), order(3, 31, price="80.00"), order(4, 31, price="50.00"),
            order(5, 90), order(6, 90, price="100.00"), order(7, 91, price=None), order(8, 92, price="45.00"), order(9, 0, product=2)]
    got = {r.order_id: tuple(r)[6:] for r in genuine_discounts(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 8, 9}
    assert got[1] == (None, pytest.approx(20), None, None) and got[9][0] is None and got[5][0] is None
    assert got[2] == (Decimal(80), pytest.approx(15), pytest.approx(-6.25), False)
    assert got[3][0] == Decimal(85) and got[3][3] and got[4][2] == pytest.approx(100 * 35 / 85)
    assert got[8] == (Decimal(90), pytest.approx(55), pytest.approx(50), True)


def test_regional_figures_add_up(spark):
    rows = [order(1, 0, 1), order(2, 0, 2, percent=20, price="80.00"), order(3, 0, 2), order(4, 0, 3), order(5, 0, 4)]
    orders = spark.createDataFrame(rows, PURCHASES)
    nation = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 2)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(1, "North"), (2, "South")], "r_regionkey int, r_name string")
    report = regional_discount_report(orders.withColumn("nation_key", F.col("customer_id")), nation, region).collect()
    got = {tuple(r)[:3]: r for r in report}
    assert len(got) == len(report) == 5 + 4 + 4 + 3 + 2 + 1
    assert got["North", None, None].orders == 3 and got["North", None, "1-10%"].gmv == 180
    assert got["North", "B", None].discount_cost == 30 and got["North", "B", None].avg_discount_pct == pytest.approx(15)
    assert got["Unknown", "Unknown", None].orders == 1 and got[None, None, None].orders == 5
    for r in bracket_metrics(orders).collect():
        assert got[None, None, r.discount_bracket].roi_proxy == pytest.approx(r.roi_proxy)
    assert regional_discount_report(orders.withColumn("nation_key", F.lit(1)).limit(0), nation, region).collect() == []


def test_purchases_credit_the_latest_impression(spark):
    at = lambda hours: dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)
    view = lambda number, hours, user=1, campaign=7, variant="0%": (number, at(hours), user, "view", campaign, variant)
    buy = lambda number, hours, user=1: (number, at(hours), user, "purchase", None, None)
    rows = [view(1, 0), view(2, 10, campaign=8), view(2, 10, campaign=8), buy(3, 11), buy(4, 34),     # both credit event 2
            view(5, 50), buy(6, 74.5),                                                                # half an hour too late
            view(7, 100, campaign=9), view(8, 100, campaign=7, variant="1-10%"), buy(9, 100),         # at once: the higher id
            buy(10, 5, user=2), view(11, 6, user=2), view(12, 7, user=2, campaign=None),
            (13, None, 1, "view", 7, "0%"), (14, at(3), None, "purchase", None, None), (15, at(1), 1, None, 7, "0%")]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp, user_id bigint, event_type string, "
                                         "campaign_id int, discount_bracket string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in exposures_from_events(events).collect()}
    assert got == {(7, "0%"): (3, 0), (8, "0%"): (1, 1), (9, "0%"): (1, 0), (7, "1-10%"): (1, 1)}
    assert exposures_from_events(events.limit(0)).collect() == []

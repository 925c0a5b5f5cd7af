"""Uplift, retention, elasticity, margins and adjusted odds against hand-worked and dense solutions."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from promolens.operators import effects
from promolens.operators.odds import campaign_adjusted_odds
from promolens.schema import CAMPAIGNS, EXPOSURES, PURCHASES

START = dt.date(2025, 1, 1)


def order(number, day, customer=1, product=1, percent=10, price="90.00", category="Shoes", campaign=None, original="100.00"):
    money = lambda v: None if v is None else Decimal(v)
    return (number, customer, product, START + dt.timedelta(day), category, money(original), percent, money(price), campaign)


def campaign(number, first, last, kind="Festival"):
    day = lambda k: None if k is None else START + dt.timedelta(k)
    return (number, kind, day(first), day(last), None)


def shown(number, variant, impressions, conversions):
    return (number, None, variant, impressions, conversions, None, None)


def test_campaign_uplift_counts_both_periods(spark):
    orders = [order(k, k) for k in range(10)] + [order(10, 5), order(11, 6, price=None)]
    campaigns = [campaign(1, 4, 6), campaign(2, 0, 1), campaign(3, 8, 30), campaign(4, 6, 4), campaign(5, None, 3), campaign(6, 90, 99)]
    got = {r.campaign_id: tuple(r)[1:] for r in effects.campaign_uplift(
        spark.createDataFrame(campaigns, CAMPAIGNS), spark.createDataFrame(orders, PURCHASES)).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[1] == (3, 3, 5, 3, Decimal(360), Decimal(270), pytest.approx(5 / 3 - 1), pytest.approx(1 / 3))
    assert got[2] == (2, 0, 2, 0, Decimal(180), Decimal(0), None, None)
    assert got[3][:4] == (2, 8, 2, 10) and got[3][6] == pytest.approx(2 / 2 / (10 / 8) - 1)
    assert got[6] == (0, 0, 0, 0, Decimal(0), Decimal(0), None, None)
    none = effects.campaign_uplift(spark.createDataFrame(campaigns, CAMPAIGNS), spark.createDataFrame([], PURCHASES)).collect()
    assert {tuple(r)[1:5] for r in none} == {(0, 0, 0, 0)}


def test_retention_counts_later_orders_once(spark):
    orders = [order(1, 0, 1, percent=5), order(2, 0, 1, percent=40), order(3, 0, 1, percent=None),
              order(4, 1, 1), order(4, 90, 1, price="10.00"), order(5, 91, 1),          # the last one comes too late
              order(6, 10, 2, percent=None), order(7, 10, 2, percent=None),             # never returns
              order(8, 50, 3), order(9, 120, 3)]                                        # its window is not over
    got = {r.discount_bracket: tuple(r)[1:] for r in
           effects.retention_by_first_discount(spark.createDataFrame(orders, PURCHASES)).collect()}
    assert got == {"31-50%": (1, 1, 1.0, 1, Decimal("100.00")), "Unknown": (1, 0, 0.0, 0, Decimal(0))}


def test_elasticity_ignores_differences_between_products(spark):
    """Orders double when the price halves: -1, at whatever level a product sells."""
    orders, number = [], 0
    for product, level in ((1, 1), (2, 10)):
        for week, (price, times) in enumerate((("100.00", 1), ("50.00", 2), ("25.00", 4))):
            for _ in range(level * times):
                number += 1
                orders.append(order(number, 7 * week, product=product, price=price))
    orders += [order(900, 0, product=3, category="Toys"), order(901, 7, product=3, category="Toys", price="9.00", original="10.00"),
               order(902, 7, price="0.00")]
    got = {r.category: tuple(r)[1:] for r in effects.price_elasticity(spark.createDataFrame(orders, PURCHASES)).collect()}
    assert got["Shoes"] == (2, 6, pytest.approx(-1))
    assert got["Toys"] == (1, 2, None)


def test_margin_curve(spark):
    orders = [order(1, 0), order(2, 0), order(3, 0, percent=None, price="0.00"), order(4, 0, price=None)]
    got = {r.discount_percent: tuple(r)[1:] for r in effects.margin_curve(spark.createDataFrame(orders, PURCHASES)).collect()}
    assert got[10] == (2, Decimal(180), Decimal(150), Decimal(30), pytest.approx(100 / 6), pytest.approx(50 / 30 - 1))
    assert got[None] == (1, Decimal(0), Decimal(75), Decimal(-75), None, None)


def test_incremental_roi_and_recommendation(spark):
    exposures = spark.createDataFrame([shown(1, "0%", 100, 10), shown(1, "1-10%", 100, 20), shown(2, "1-10%", 100, 20)], EXPOSURES)
    orders = spark.createDataFrame([order(1, 0, percent=0, price="100.00", campaign=1), order(2, 0, campaign=1), order(3, 0, campaign=2)],
                                   PURCHASES)
    got = {r.campaign_id: r for r in effects.incremental_roi(exposures, orders).collect()}
    # 20% of 90 against 10% of 100 brings 8 an impression and costs 20% of 10.
    assert got[1].lift == pytest.approx(1) and got[1].incremental_gmv == pytest.approx(8)
    assert got[1].discount_spent == pytest.approx(2) and got[1].incremental_roi == pytest.approx(3)
    assert got[2].baseline_cr is None and got[2].incremental_roi is None and got[2].discount_spent == pytest.approx(2)
    campaigns = spark.createDataFrame([campaign(1, 0, 1, "Festival "), campaign(2, 0, 1, "FESTIVAL")], CAMPAIGNS)
    best = effects.recommended_discount(campaigns, exposures, orders).orderBy("position").collect()
    assert [(r.campaign_type, r.discount_bracket, r.position) for r in best] == [("festival", "1-10%", 1), ("festival", "0%", 2)]
    assert [r.expected_margin for r in best] == [pytest.approx(3000), pytest.approx(2500)]


def dense_odds(cells, campaigns, variants):
    """Newton's method on the whole design matrix, one column per effect."""
    rows = np.zeros((len(cells), campaigns + variants))
    for i, (c, v, _, _) in enumerate(cells):
        rows[i, c] = 1
        rows[i, campaigns + v] = 1
    design = np.delete(rows, campaigns, axis=1)
    n, y = np.array([c[2:] for c in cells], float).T
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ (design * (n * p * (1 - p))[:, None])
        beta += np.linalg.solve(information, design.T @ (y - n * p))
    return beta[campaigns:], np.sqrt(np.diag(np.linalg.inv(information)))[campaigns:]


def test_adjusted_odds_equal_a_dense_solution(spark):
    names, rng = ["0%", "1-10%", "11-20%"], np.random.default_rng(3)
    cells = [(c, v, 500 * (c + 1), int(rng.integers(20, 300))) for c in range(4) for v in range(3) if (c, v) != (2, 1)]
    rows = [shown(c, names[v], n, y) for c, v, n, y in cells]
    rows += [shown(7, "0%", 50, 0), shown(7, "1-10%", 50, 0), shown(8, "never", 90, 0), shown(0, "never", 90, 0), shown(9, "apart", 10, 5),
             shown(1, None, 5, 1), shown(1, "0%", 5, 6), shown(1, "0%", None, 1)]
    got = {r.discount_bracket: r for r in campaign_adjusted_odds(spark.createDataFrame(rows, EXPOSURES)).collect()}
    effect, error = dense_odds(cells, 4, 3)
    assert set(got) == {"1-10%", "11-20%", "never", "apart"}
    for name, b, e in zip(names[1:], effect, error):
        assert got[name].log_odds == pytest.approx(b, abs=1e-7) and got[name].std_error == pytest.approx(e, rel=1e-6)
        assert got[name].odds_ratio == pytest.approx(np.exp(b))
    assert got["never"].log_odds is None and got["never"].impressions == 180 and got["apart"].std_error is None

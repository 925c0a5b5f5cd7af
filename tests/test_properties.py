"""Column helpers against plain Python versions on generated inputs.

Each property draws a whole batch of values and checks it with one Spark
job, so a few examples cover thousands of values.
"""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolens.functions.brackets import discount_bracket, discount_bracket_from_text
from promolens.functions.money import half_up_2, money_sum, reprice
from promolens.functions.text import plain_decimal, whole_number

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_bracket(w):
    if w == 0:
        return "0%"
    for low, high, label in ((1, 10, "1-10%"), (11, 20, "11-20%"), (21, 30, "21-30%")):
        if low <= w <= high:
            return label
    return "31-50%"


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=300))
def test_half_up_2_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, n bigint")
    got = [r[0] for r in df.select(half_up_2(F.col("s"), F.col("n"))).collect()]
    for (s, n), g in zip(pairs, got):
        exact = Decimal(s) / Decimal(n)
        assert g == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), (s, n)


cents = st.integers(-10**9, 10**11).map(lambda c: Decimal(c).scaleb(-2))


@SETTINGS
@given(st.lists(st.tuples(cents, st.integers(-100, 150)), min_size=1, max_size=300))
def test_reprice_matches_decimal(spark, rows):
    df = spark.createDataFrame(rows, "price decimal(12,2), pct int")
    got = [r[0] for r in df.select(reprice(F.col("price"), F.col("pct"))).collect()]
    for (price, pct), g in zip(rows, got):
        want = (price * (100 - pct) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == (want if abs(want) < Decimal("1e10") else None), (price, pct)


@SETTINGS
@given(st.lists(st.one_of(st.none(), cents), min_size=0, max_size=400))
def test_money_sum_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    got = df.agg(money_sum(F.col("v"))).collect()[0][0]
    present = [v for v in values if v is not None]
    assert got == (sum(present, Decimal("0.00")) if present else None)


def py_whole(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\x0c\r ")
    if re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        v = int(t.split(".")[0])
        return v if -2**63 <= v < 2**63 else None
    return None


def py_decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\x0c\r ")
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", t):
        v = Decimal(t).quantize(Decimal("0.01"))
        return v if abs(v) < Decimal("1e10") else None
    return None


field_text = st.one_of(st.none(), st.text(alphabet="0123456789.+-e , na", max_size=14))


@SETTINGS
@given(st.lists(field_text, min_size=1, max_size=300))
def test_field_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(whole_number(F.col("t")), plain_decimal(F.col("t"))).collect()
    for t, row in zip(texts, got):
        assert row[0] == py_whole(t), t
        assert row[1] == py_decimal(t), t


@SETTINGS
@given(st.lists(st.decimals(min_value=-120, max_value=120, places=2, allow_nan=False), min_size=1,
                max_size=300))
def test_text_brackets_truncate(spark, values):
    df = spark.createDataFrame([(str(v), float(v)) for v in values], "t string, x double")
    got = df.select(discount_bracket_from_text(F.col("t")),
                    discount_bracket(F.col("x").cast("bigint"))).collect()
    for v, row in zip(values, got):
        assert row[0] == py_bracket(int(v)) == row[1], v


def py_ztest(na, xa, nb, xb):
    cr_a = xa / na if na else 0.0
    cr_b = xb / nb if nb else 0.0
    p_pool = (xa + xb) / (na + nb) if na + nb else None
    se = None
    if na and nb:
        var = p_pool * (1 - p_pool) * (1 / na + 1 / nb)
        se = math.sqrt(var) if var >= 0 else None
    z = (cr_a - cr_b) / se if se else None
    p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
    return cr_a, cr_b, z, p


counts = st.tuples(st.integers(0, 5000), st.integers(0, 400))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["0%", "1-10%", "11-20%"]), counts), min_size=1, max_size=60))
def test_ab_significance_matches_python(spark, rows):
    from promolens.operators.experiments import ab_significance
    from promolens.schema import EXPOSURES
    # Made-up exposure rows: variant, impressions and conversions per row.
    data = [(1, None, b, n, min(x, n), None, None) for b, (n, x) in rows]
    got = ab_significance(spark.createDataFrame(data, EXPOSURES), "0%", "1-10%").collect()[0]
    na = sum(r[3] for r in data if r[2] == "0%")
    xa = sum(r[4] for r in data if r[2] == "0%")
    nb = sum(r[3] for r in data if r[2] == "1-10%")
    xb = sum(r[4] for r in data if r[2] == "1-10%")
    cr_a, cr_b, z, p = py_ztest(na, xa, nb, xb)
    assert (got["impressions_a"], got["conversions_a"], got["impressions_b"], got["conversions_b"]) == (na, xa, nb, xb)
    assert got["cr_a"] == pytest.approx(cr_a) and got["cr_b"] == pytest.approx(cr_b)
    if z is None:
        assert got["z"] is None and got["p_value"] is None
    else:
        assert got["z"] == pytest.approx(z, rel=1e-9, abs=1e-12)
        assert abs(got["p_value"] - p) < 1e-6


order_rows = st.tuples(
    st.one_of(st.none(), st.integers(-10, 95)),
    st.one_of(st.none(), cents.filter(lambda c: abs(c) < 10**6)),
    st.one_of(st.none(), cents.filter(lambda c: abs(c) < 10**6)))


@SETTINGS
@given(st.lists(order_rows, min_size=1, max_size=200))
def test_bracket_metrics_match_python(spark, rows):
    from promolens.operators.reports import bracket_metrics
    from promolens.schema import PURCHASES
    import datetime as dt
    # Made-up orders: percent, list price and paid price, any of them missing.
    data = [(i, 1, 1, dt.date(2025, 1, 1), "x", o, p, f, None) for i, (p, o, f) in enumerate(rows)]
    got = {r["discount_bracket"]: r for r in bracket_metrics(spark.createDataFrame(data, PURCHASES)).collect()}
    groups = {}
    for _, _, _, _, _, o, p, f, _ in data:
        groups.setdefault(py_bracket(p) if p is not None else "31-50%", []).append((o, f))
    assert set(got) == set(groups)
    for label, members in groups.items():
        finals = [f for _, f in members if f is not None]
        originals = [o for o, _ in members if o is not None]
        costs = [o - f for o, f in members if o is not None and f is not None]
        row = got[label]
        assert row["orders"] == len(members)
        assert row["gmv"] == (sum(finals) if finals else None)
        assert row["original"] == (sum(originals) if originals else None)
        assert row["discount_cost"] == (sum(costs) if costs else None)
        if not costs or sum(costs) == 0:
            assert row["roi_proxy"] is None


day_offsets = st.integers(0, 40)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), day_offsets), st.one_of(st.none(), st.integers(-3, 12))),
                min_size=1, max_size=12),
       st.lists(st.tuples(st.integers(-10**6, 10**6), st.one_of(st.none(), st.integers(-2, 55))),
                min_size=1, max_size=150))
def test_attribution_matches_python(spark, campaign_specs, orders):
    import datetime as dt
    from promolens.operators.campaigns import attribute_campaigns
    from promolens.schema import CAMPAIGNS, PURCHASES
    base = dt.date(2025, 1, 1)
    # Made-up campaigns: a start offset (or none) and a length (negative = reversed dates).
    campaigns = []
    for cid, (start, length) in enumerate(campaign_specs, start=100):
        start_date = base + dt.timedelta(days=start) if start is not None else None
        end_date = (start_date + dt.timedelta(days=length)
                    if start_date is not None and length is not None else None)
        campaigns.append((cid, "Flash", start_date, end_date, None))
    # Made-up orders: an id and an order day offset (or none).
    rows = [(oid, 1, 1, base + dt.timedelta(days=d) if d is not None else None, "x", None, 0, None, None)
            for oid, d in orders]
    got = attribute_campaigns(spark.createDataFrame(rows, PURCHASES),
                              spark.createDataFrame(campaigns, CAMPAIGNS)).collect()
    assert len(got) == len(rows)

    def expected(order_id, day):
        if day is None:
            return None
        active = sorted(c for c, s, e in ((c[0], c[2], c[3]) for c in campaigns)
                        if s is not None and e is not None and s <= e and s <= day <= e)
        return active[order_id % len(active)] if active else None

    want = sorted((r[0], str(r[3]), expected(r[0], r[3])) for r in rows)
    have = sorted((r["order_id"], str(r["order_date"]), r["attributed_campaign_id"]) for r in got)
    assert have == want


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), cents.filter(lambda c: abs(c) < 10**6)),
                          st.one_of(st.none(), cents.filter(lambda c: abs(c) < 10**6))),
                min_size=0, max_size=200))
def test_kpis_match_python(spark, prices):
    import datetime as dt
    from promolens.operators.reports import kpis
    from promolens.schema import PURCHASES
    # Made-up orders: list and paid price, either possibly missing.
    data = [(i, 1, 1, dt.date(2025, 1, 1), "x", o, 0, f, None) for i, (o, f) in enumerate(prices)]
    got = kpis(spark.createDataFrame(data, PURCHASES)).collect()[0]
    finals = [f for _, f in prices if f is not None]
    originals = [o for o, _ in prices if o is not None]
    s_f = sum(finals, Decimal("0.00"))
    s_o = sum(originals, Decimal("0.00")) if originals else None
    assert got["orders"] == len(prices)
    assert got["gmv"] == s_f
    assert got["aov"] == (pytest.approx(float(s_f) / len(finals)) if finals else None)
    want = 100.0 * (1.0 - float(s_f) / float(s_o)) if s_o is not None and s_o > 0 else 0.0
    assert got["avg_discount_pct"] == pytest.approx(want, rel=1e-9, abs=1e-9)


filter_rows = st.tuples(st.one_of(st.none(), st.integers(0, 30)),
                        st.one_of(st.none(), st.sampled_from(["Shoes", "shoes", " Shoes", "Pantry"])),
                        st.one_of(st.none(), st.integers(1, 5)))


@SETTINGS
@given(st.lists(filter_rows, min_size=1, max_size=150),
       st.one_of(st.none(), st.lists(st.sampled_from(["Shoes", "Pantry", "shoes"]), max_size=3)),
       st.lists(st.integers(1, 6), max_size=3), st.booleans(),
       st.integers(0, 30), st.integers(0, 30))
def test_filter_state_matches_python(spark, rows, categories, campaign_ids, keep, start, end):
    import datetime as dt
    from promolens.operators.filters import Filters, apply_filters
    from promolens.schema import PURCHASES
    base = dt.date(2025, 1, 1)
    # Made-up orders: day offset, category text and campaign, any possibly missing.
    data = [(i, 1, 1, base + dt.timedelta(days=d) if d is not None else None, c, None, 0, None, k)
            for i, (d, c, k) in enumerate(rows)]
    lo, hi = base + dt.timedelta(days=start), base + dt.timedelta(days=end)
    state = Filters(start=lo, end=hi, categories=categories, campaign_ids=campaign_ids,
                    keep_unattributed=keep)
    got = sorted(r["order_id"] for r in apply_filters(spark.createDataFrame(data, PURCHASES), state).collect())

    def kept(day, category, campaign):
        if day is None or not lo <= day <= hi:
            return False
        if categories is not None and category not in categories:
            return False
        if campaign_ids and campaign not in campaign_ids and not (keep and campaign is None):
            return False
        return True

    assert got == [r[0] for r in data if kept(r[3], r[4], r[8])]

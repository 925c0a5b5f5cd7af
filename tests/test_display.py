"""Display tiles against Python's own formatting of the same numbers."""

from decimal import ROUND_HALF_EVEN, Decimal

from promolens.operators import experiments as exp_ops
from promolens.operators import reports
from promolens.plans import experiments, orders
from promolens.sources import tables as src


def half_even(value, places):
    return Decimal(repr(float(value))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)


def test_kpi_tiles(spark, sf001):
    k = reports.kpis(src.purchases(spark, sf001)).collect()[0]
    tiles = orders.formatted_kpis(spark, sf001).collect()[0]
    assert tiles["orders_text"] == f"{k['orders']:,}"
    assert tiles["gmv_text"] == f"{int(half_even(k['gmv'], 0)):,}"
    assert tiles["aov_text"] == f"{int(half_even(k['aov'], 0)):,}"
    assert tiles["avg_discount_text"] == f"{half_even(k['avg_discount_pct'], 1)}%"


def test_ab_tiles(spark, sf001):
    sig = exp_ops.ab_significance(src.exposures(spark, sf001)).collect()[0]
    tiles = experiments.formatted_ab_result(spark, sf001).collect()[0]
    assert (tiles["bracket_a"], tiles["bracket_b"]) == (sig["bracket_a"], sig["bracket_b"])
    assert tiles["cr_a_text"] == f"{half_even(sig['cr_a'] * 100, 2)}%"
    assert tiles["cr_b_text"] == f"{half_even(sig['cr_b'] * 100, 2)}%"
    if sig["p_value"] is None:
        assert tiles["p_value_text"] == "N/A" and tiles["verdict"] is None
    else:
        assert tiles["p_value_text"] == f"{half_even(sig['p_value'], 4)}"
        assert tiles["verdict"] == ("significant" if sig["p_value"] < 0.05 else "not significant")


def test_ab_tiles_without_p_value(spark):
    from .fixtures import tables
    from promolens.functions.display import fixed_text
    from pyspark.sql import functions as F
    exposures = tables(spark)[2]
    row = exp_ops.ab_significance(exposures, "31-50%", "31-50%").select(
        F.coalesce(fixed_text(F.col("p_value"), 4), F.lit("N/A")).alias("t")).collect()[0]
    assert row["t"] == "N/A"


def test_best_bracket_banner(spark, sf001):
    best = reports.best_bracket_infinite_zero(
        reports.bracket_metrics_lenient(src.purchases(spark, sf001))).collect()[0]
    banner = orders.formatted_best_bracket(spark, sf001).collect()[0]
    roi = best["roi_proxy"]
    want = "infx" if roi == float("inf") else f"{half_even(roi, 2)}x"
    assert (banner["discount_bracket"], banner["roi_text"], banner["orders_text"]) == (
        best["discount_bracket"], want, str(best["orders"]))


def test_best_bracket_banner_without_free_bracket(spark):
    from pyspark.sql import functions as F
    from promolens.functions.display import roi_text
    from .fixtures import tables
    tx = tables(spark)[0].where("discount_percent > 0")
    best = reports.best_bracket_infinite_zero(reports.bracket_metrics_lenient(tx))
    row = best.select("discount_bracket", roi_text(F.col("roi_proxy"))).collect()[0]
    assert tuple(row) == ("1-10%", "8.00x")

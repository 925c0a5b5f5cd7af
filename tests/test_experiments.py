"""A/B statistics on hand-sized exposures, and the normal tail itself."""

import math

import pytest
from pyspark.sql import functions as F

from promolens.functions.stats import two_sided_p
from promolens.operators import experiments as exp_ops

from .fixtures import tables


@pytest.fixture(scope="module")
def exposures(spark):
    return tables(spark)[2]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_significant_difference(exposures):
    r = one(exp_ops.ab_significance(exposures, "0%", "11-20%"))
    assert r["z"] == pytest.approx(-2.1027, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.0355, abs=1e-4)
    assert r["significant"] is True


def test_not_significant(exposures):
    r = one(exp_ops.ab_significance(exposures, "0%", "1-10%"))
    assert r["z"] == pytest.approx(-0.7294, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.4657, abs=1e-4)
    assert r["significant"] is False


def test_same_variant(exposures):
    r = one(exp_ops.ab_significance(exposures, "0%", "0%"))
    assert r["z"] == 0.0 and r["p_value"] == pytest.approx(1.0, abs=1e-7)


def test_no_impressions_gives_nulls(exposures):
    r = one(exp_ops.ab_significance(exposures, "0%", "21-30%"))
    assert r["cr_b"] == 0.0 and r["se"] is None and r["z"] is None and r["p_value"] is None
    assert r["significant"] is None


def test_zero_variance_gives_nulls(exposures):
    r = one(exp_ops.ab_significance(exposures, "31-50%", "31-50%"))
    assert r["se"] == 0.0 and r["z"] is None and r["p_value"] is None


def test_swapping_negates_z(exposures):
    ab = one(exp_ops.ab_significance(exposures, "1-10%", "11-20%"))
    ba = one(exp_ops.ab_significance(exposures, "11-20%", "1-10%"))
    assert ab["z"] == pytest.approx(-ba["z"]) and ab["p_value"] == pytest.approx(ba["p_value"])


def test_default_pair_and_campaign_filter(exposures):
    r = one(exp_ops.ab_ztest(exposures))
    assert (r["bracket_a"], r["bracket_b"]) == ("0%", "1-10%")
    only_two = one(exp_ops.ab_ztest(exposures, campaign_ids=[2]))
    assert (only_two["bracket_a"], only_two["bracket_b"]) == ("0%", "21-30%")
    assert exp_ops.ab_ztest(exposures, campaign_ids=[99]).count() == 0


def test_conversion_rate_is_null_without_impressions(exposures):
    rows = {(r["campaign_id"], r["discount_bracket"]): r
            for r in exp_ops.conversion_by_campaign_bracket(exposures).collect()}
    assert rows[(2, "21-30%")]["cr"] is None
    assert rows[(1, "1-10%")]["cr"] == pytest.approx(0.11)


def test_variant_conversion_uses_zero(exposures):
    rows = {r["discount_bracket"]: r for r in exp_ops.variant_conversion(exposures).collect()}
    assert rows["21-30%"]["cr"] == 0.0 and rows["0%"]["impressions"] == 1000


def test_all_pairs_laws(exposures):
    rows = {(r["bracket_a"], r["bracket_b"]): r for r in exp_ops.ab_all_pairs(exposures).collect()}
    assert len(rows) == 5 * 4
    for (a, b), r in rows.items():
        other = rows[(b, a)]
        if r["z"] is None:
            assert other["z"] is None
        else:
            assert r["z"] == pytest.approx(-other["z"]) and r["p_value"] == pytest.approx(other["p_value"])


def test_by_campaign(exposures):
    rows = {r["campaign_id"]: r for r in exp_ops.ab_by_campaign(exposures, "0%", "1-10%").collect()}
    assert rows[2]["impressions_b"] == 0 and rows[2]["z"] is None and rows[2]["significant"] is None
    assert rows[1]["impressions_a"] == 600 and rows[1]["z"] is not None


def test_violation_rules(spark):
    from promolens.schema import CAMPAIGNS, EXPOSURES
    from .fixtures import CAMPAIGN_ROWS
    # Made-up exposure rows, each breaking one or more rules.
    exp = spark.createDataFrame([
        (1, None, "0%", None, 5, None, None),
        (1, None, "1–10%", 10, None, None, None),
        (9, None, None, -1, 20, None, None),
        (2, None, "11-20%", 10, 20, None, None),
    ], EXPOSURES)
    camp = spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS)
    got = {r["rule"]: r["violating_rows"] for r in exp_ops.exposure_count_violations(exp, camp).collect()}
    assert got == {"null_impressions": 1, "null_conversions": 1, "negative_counts": 1,
                   "conversions_above_impressions": 2, "unknown_bracket": 2, "unknown_campaign": 1}


@pytest.mark.parametrize("z", [0.0, 0.1, 0.5, 1.0, 1.2931, 1.96, 2.5, 3.0341, 4.0, 6.0, -2.0])
def test_two_sided_p_against_erfc(spark, z):
    got = spark.range(1).select(F.lit(z).alias("z")).select(two_sided_p("z").alias("p")).collect()[0]["p"]
    assert got == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-7)


def test_assigned_variants_follow_weights(spark):
    ids = spark.range(0, 200_000).select(F.col("id").alias("order_id"))
    out = exp_ops.assign_variants(ids.union(ids))
    assert out.count() == 200_000
    shares = {r["discount_bracket"]: r["count"] / 200_000 for r in out.groupBy("discount_bracket").count().collect()}
    for label, weight in zip(("0%", "1-10%", "11-20%", "21-30%", "31-50%"), exp_ops.VARIANT_WEIGHTS):
        assert abs(shares[label] - weight / 100) < 0.01
    bounds = out.groupBy("discount_bracket").agg(F.min("discount_percent"), F.max("discount_percent"))
    got = {r[0]: (r[1], r[2]) for r in bounds.collect()}
    assert got == {"0%": (0, 0), "1-10%": (1, 10), "11-20%": (11, 20), "21-30%": (21, 30), "31-50%": (31, 50)}
    per_percent = (out.where("discount_bracket = '31-50%'").groupBy("discount_percent").count()
                   .select(F.min("count"), F.max("count"), F.sum("count")).collect()[0])
    assert (per_percent[1] - per_percent[0]) / per_percent[2] < 0.02


def test_assigned_variants_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).select(F.col("id").alias("order_id"))
    a = sorted(exp_ops.assign_variants(ids).collect())
    b = sorted(exp_ops.assign_variants(ids.repartition(7)).collect())
    assert a == b

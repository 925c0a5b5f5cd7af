"""A/B conversion reports over exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.display import fixed_text, percent_text
from promolens.functions.stats import ERFC_COEFFICIENTS
from promolens.operators import experiments as exp_ops
from promolens.operators.events import exposures_from_events
from promolens.plans.state import EXAMPLE_VARIANTS
from promolens.sources import tables as src
from promolens.sources.versions import publish


def p_value_sql(z: str) -> str:
    """erfc(|z| / sqrt 2) with the same Chebyshev fit as the Spark code."""
    x = f"(abs({z}) / sqrt(2.0))"
    t = f"(1.0 / (1.0 + 0.5 * {x}))"
    poly = repr(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({c!r} + {t} * {poly})"
    return f"({t} * exp(-{x} * {x} + {poly}))"


def _ztest_sql(counts: str, keys: str) -> str:
    """The z-test columns over a relation ``counts`` with n_a, x_a, n_b, x_b."""
    return f"""
SELECT {keys}, n_a AS impressions_a, x_a AS conversions_a, n_b AS impressions_b,
       x_b AS conversions_b, cr_a, cr_b, p_pool, se,
       CASE WHEN se > 0 THEN (cr_a - cr_b) / se END AS z
FROM (
  SELECT *, CASE WHEN var >= 0 THEN sqrt(var) END AS se
  FROM (
    SELECT *, CASE WHEN n_a <> 0 AND n_b <> 0 THEN
                p_pool * (1.0 - p_pool) * (1.0 / n_a::DOUBLE + 1.0 / n_b::DOUBLE) END AS var
    FROM (
      SELECT *, CASE WHEN n_a <> 0 THEN x_a::DOUBLE / n_a ELSE 0.0 END AS cr_a,
                CASE WHEN n_b <> 0 THEN x_b::DOUBLE / n_b ELSE 0.0 END AS cr_b,
                CASE WHEN n_a + n_b <> 0 THEN (x_a + x_b)::DOUBLE / (n_a + n_b) END AS p_pool
      FROM ({counts}) c0) c1) c2) c3"""


def _significance_sql(ztest: str, alpha: float = 0.05) -> str:
    return f"""
SELECT *, {p_value_sql('z')} AS p_value, {p_value_sql('z')} < {alpha} AS significant
FROM ({ztest}) zt"""


CONVERSION_BY_CAMPAIGN_BRACKET_SQL = """
SELECT campaign_id, discount_bracket, sum(impressions)::BIGINT AS impressions,
       sum(conversions)::BIGINT AS conversions,
       sum(conversions)::DOUBLE / NULLIF(sum(impressions), 0)::DOUBLE AS cr
FROM exposures GROUP BY campaign_id, discount_bracket"""

VARIANT_CONVERSION_SQL = """
SELECT discount_bracket, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(conversions), 0)::BIGINT AS conversions,
       coalesce(coalesce(sum(conversions), 0)::DOUBLE / NULLIF(sum(impressions), 0)::DOUBLE, 0.0) AS cr
FROM exposures WHERE discount_bracket IS NOT NULL GROUP BY discount_bracket"""

EXPOSURE_BRACKETS_SQL = """
SELECT discount_bracket, row_number() OVER (ORDER BY discount_bracket)::INTEGER AS position
FROM (SELECT DISTINCT discount_bracket FROM exposures WHERE discount_bracket IS NOT NULL) b"""

# The default pair: positions 1 and 2, or position 1 twice.
_DEFAULT_PAIR = f"""
SELECT min(discount_bracket) FILTER (WHERE position = 1) AS a,
       coalesce(min(discount_bracket) FILTER (WHERE position = 2),
                min(discount_bracket) FILTER (WHERE position = 1)) AS b
FROM ({EXPOSURE_BRACKETS_SQL}) eb"""

_DEFAULT_PAIR_COUNTS = f"""
SELECT pair.a AS bracket_a, pair.b AS bracket_b,
       coalesce(sum(CASE WHEN e.discount_bracket = pair.a THEN e.impressions END), 0)::BIGINT AS n_a,
       coalesce(sum(CASE WHEN e.discount_bracket = pair.a THEN e.conversions END), 0)::BIGINT AS x_a,
       coalesce(sum(CASE WHEN e.discount_bracket = pair.b THEN e.impressions END), 0)::BIGINT AS n_b,
       coalesce(sum(CASE WHEN e.discount_bracket = pair.b THEN e.conversions END), 0)::BIGINT AS x_b
FROM exposures e, ({_DEFAULT_PAIR}) pair
GROUP BY pair.a, pair.b"""

AB_ZTEST_SQL = _ztest_sql(_DEFAULT_PAIR_COUNTS, "bracket_a, bracket_b")
AB_SIGNIFICANCE_SQL = _significance_sql(AB_ZTEST_SQL)

_PER_VARIANT = """
SELECT discount_bracket, coalesce(sum(impressions), 0)::BIGINT AS n,
       coalesce(sum(conversions), 0)::BIGINT AS x
FROM exposures WHERE discount_bracket IS NOT NULL GROUP BY discount_bracket"""

AB_ALL_PAIRS_SQL = _significance_sql(_ztest_sql(f"""
SELECT a.discount_bracket AS bracket_a, b.discount_bracket AS bracket_b,
       a.n AS n_a, a.x AS x_a, b.n AS n_b, b.x AS x_b
FROM ({_PER_VARIANT}) a JOIN ({_PER_VARIANT}) b ON a.discount_bracket <> b.discount_bracket""",
                                                 "bracket_a, bracket_b"))

_VA, _VB = EXAMPLE_VARIANTS
AB_BY_CAMPAIGN_SQL = _significance_sql(_ztest_sql(f"""
SELECT campaign_id, '{_VA}' AS bracket_a, '{_VB}' AS bracket_b,
       coalesce(sum(CASE WHEN discount_bracket = '{_VA}' THEN impressions END), 0)::BIGINT AS n_a,
       coalesce(sum(CASE WHEN discount_bracket = '{_VA}' THEN conversions END), 0)::BIGINT AS x_a,
       coalesce(sum(CASE WHEN discount_bracket = '{_VB}' THEN impressions END), 0)::BIGINT AS n_b,
       coalesce(sum(CASE WHEN discount_bracket = '{_VB}' THEN conversions END), 0)::BIGINT AS x_b
FROM exposures GROUP BY campaign_id""", "campaign_id, bracket_a, bracket_b"))

EXPOSURE_COUNT_VIOLATIONS_SQL = """
WITH f AS (
  SELECT e.*, c.campaign_id IS NULL AS unknown
  FROM exposures e LEFT JOIN (SELECT DISTINCT campaign_id FROM campaigns) c
    ON e.campaign_id = c.campaign_id)
SELECT rule, violating_rows FROM (
  SELECT 'null_impressions' AS rule, count(*) FILTER (WHERE impressions IS NULL) AS violating_rows FROM f
  UNION ALL SELECT 'null_conversions', count(*) FILTER (WHERE conversions IS NULL) FROM f
  UNION ALL SELECT 'negative_counts', count(*) FILTER (WHERE impressions < 0 OR conversions < 0) FROM f
  UNION ALL SELECT 'conversions_above_impressions', count(*) FILTER (WHERE conversions > impressions) FROM f
  UNION ALL SELECT 'unknown_bracket', count(*) FILTER (WHERE discount_bracket IS NULL
      OR discount_bracket NOT IN ('0%', '1-10%', '11-20%', '21-30%', '31-50%')) FROM f
  UNION ALL SELECT 'unknown_campaign', count(*) FILTER (WHERE unknown) FROM f) r"""



EXPOSURE_COPY_MISMATCHES_SQL = """
SELECT e.campaign_id, count(*) AS rows, bool_or(c.campaign_id IS NOT NULL) AS campaign_known,
       count(*) FILTER (WHERE e.campaign_type IS DISTINCT FROM c.campaign_type) AS type_mismatches,
       count(*) FILTER (WHERE e.start_date IS DISTINCT FROM c.start_date) AS start_mismatches,
       count(*) FILTER (WHERE e.end_date IS DISTINCT FROM c.end_date) AS end_mismatches
FROM exposures e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id
GROUP BY e.campaign_id"""


def exposure_copy_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.exposure_copy_mismatches(src.exposures(spark, tables), src.campaigns(spark, tables))


def conversion_by_campaign_bracket(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.conversion_by_campaign_bracket(src.exposures(spark, tables))


def variant_conversion(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.variant_conversion(src.exposures(spark, tables))


def exposure_brackets(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.exposure_brackets(src.exposures(spark, tables))


def ab_ztest(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.ab_ztest(src.exposures(spark, tables))


def ab_significance(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.ab_significance(src.exposures(spark, tables))


def ab_all_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.ab_all_pairs(src.exposures(spark, tables))


def ab_by_campaign(spark: SparkSession, tables: str) -> DataFrame:
    a, b = EXAMPLE_VARIANTS
    return exp_ops.ab_by_campaign(src.exposures(spark, tables), a, b)


def exposure_count_violations(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.exposure_count_violations(src.exposures(spark, tables),
                                             src.campaigns(spark, tables))


def assign_variants(spark: SparkSession, tables: str) -> DataFrame:
    return exp_ops.assign_variants(src.purchases(spark, tables))


def formatted_ab_result(spark: SparkSession, tables: str) -> DataFrame:
    """The A/B tiles as display text, for the default pair over all campaigns."""
    sig = exp_ops.ab_significance(src.exposures(spark, tables))
    return sig.select(
        "bracket_a", "bracket_b",
        percent_text(F.col("cr_a"), 2).alias("cr_a_text"),
        percent_text(F.col("cr_b"), 2).alias("cr_b_text"),
        F.coalesce(fixed_text(F.col("p_value"), 4), F.lit("N/A")).alias("p_value_text"),
        F.when(F.col("p_value") < 0.05, F.lit("significant"))
        .when(F.col("p_value") >= 0.05, F.lit("not significant")).alias("verdict"))


def publish_event_exposures(events: DataFrame, path: str, hours: int = 24) -> DataFrame:
    """Count the exposures of ``events`` anew and publish them as the newest table at ``path``."""
    return publish(exposures_from_events(events, hours), path)

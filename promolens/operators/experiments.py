"""A/B conversion statistics over pre-counted exposures.

Exposures hold impressions and conversions already counted per campaign and
discount variant.  Every statistic here first sums the counts (a partial
aggregation, so one hot campaign costs nothing extra) and computes rates
from the sums, never as a mean of per-row rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.brackets import BRACKET_BOUNDS, BRACKET_LABELS
from promolens.functions.money import ratio
from promolens.functions.stats import two_proportion_ztest, two_sided_p
from promolens.operators.filters import filter_exposures

def conversion_by_campaign_bracket(exposures: DataFrame) -> DataFrame:
    """Impressions, conversions and conversion rate per (campaign, variant
    text as stored); the rate is null without impressions."""
    agg = (exposures.groupBy("campaign_id", "discount_bracket")
           .agg(F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions")))
    return agg.withColumn("cr", ratio(F.col("conversions"), F.col("impressions")))


def variant_conversion(exposures: DataFrame, campaign_ids: Sequence[int] = ()) -> DataFrame:
    """Conversion per variant across the chosen campaigns, as the A/B panel
    sums it: empty sums are 0 and so is the rate without impressions."""
    agg = (filter_exposures(exposures, campaign_ids)
           .where(F.col("discount_bracket").isNotNull())
           .groupBy("discount_bracket")
           .agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
                F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions")))
    cr = F.coalesce(ratio(F.col("conversions"), F.col("impressions")), F.lit(0.0))
    return agg.withColumn("cr", cr)


def exposure_brackets(exposures: DataFrame, campaign_ids: Sequence[int] = ()) -> DataFrame:
    """Variant choices in text (code point) order with their 1-based
    position; positions 1 and 2 are the default A/B pair.

    The window has no partition key, but it runs over the distinct variant
    texts only, never over exposure rows.
    """
    variants = (filter_exposures(exposures, campaign_ids)
                .where(F.col("discount_bracket").isNotNull())
                .select("discount_bracket").distinct())
    return variants.select(
        "discount_bracket",
        F.row_number().over(Window.orderBy("discount_bracket")).cast("int").alias("position"))


def _with_ztest(df: DataFrame, keep: list[str]) -> DataFrame:
    stats = two_proportion_ztest("impressions_a", "conversions_a", "impressions_b", "conversions_b")
    return df.select(*keep, "impressions_a", "conversions_a", "impressions_b", "conversions_b",
                     *[c.alias(name) for name, c in stats.items()])


def _with_significance(df: DataFrame, alpha: float) -> DataFrame:
    p = two_sided_p("z")
    return (df.withColumn("p_value", p)
            .withColumn("significant", F.col("p_value") < F.lit(float(alpha))))


def _variant_sums(hit: Column, suffix: str) -> list[Column]:
    return [F.coalesce(F.sum(F.when(hit, F.col("impressions"))), F.lit(0)).cast("bigint")
            .alias(f"impressions_{suffix}"),
            F.coalesce(F.sum(F.when(hit, F.col("conversions"))), F.lit(0)).cast("bigint")
            .alias(f"conversions_{suffix}")]


def _chosen(variant: str | None, default: Column) -> tuple[Column, Column]:
    """Which per-variant rows one side of the test takes, and its label."""
    if variant is not None:
        return F.col("discount_bracket") == F.lit(variant), F.lit(variant)
    return default, F.max(F.when(default, F.col("discount_bracket")))


def ab_ztest(exposures: DataFrame, a: str | None = None, b: str | None = None,
             campaign_ids: Sequence[int] = ()) -> DataFrame:
    """Pooled two-proportion z statistic of variant ``a`` against ``b``.

    One row, or none when no exposure row is kept.  ``a`` and ``b`` default
    to the first two variants in text order (the same one twice when there is
    only one); ``a`` may equal ``b``.  The sign is A minus B.

    Exposures are summed per variant in one scan; the defaults are picked
    from that small table, so the window without a partition key sees one row
    per variant.
    """
    per_variant = (filter_exposures(exposures, campaign_ids).groupBy("discount_bracket")
                   .agg(F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions")))
    in_order = Window.orderBy(F.col("discount_bracket").asc_nulls_last())
    ranked = (per_variant.withColumn("_position", F.row_number().over(in_order))
              .withColumn("_next", F.lead("discount_bracket").over(in_order)))
    known, position = F.col("discount_bracket").isNotNull(), F.col("_position")
    hit_a, label_a = _chosen(a, known & (position == 1))
    hit_b, label_b = _chosen(b, known & ((position == 2) | ((position == 1) & F.col("_next").isNull())))
    sums = (ranked.agg(F.count(F.lit(1)).alias("_variants"), label_a.alias("bracket_a"), label_b.alias("bracket_b"),
                       *_variant_sums(hit_a, "a"), *_variant_sums(hit_b, "b"))
            .where(F.col("_variants") > 0))
    return _with_ztest(sums, ["bracket_a", "bracket_b"])


def ab_significance(exposures: DataFrame, a: str | None = None, b: str | None = None,
                    campaign_ids: Sequence[int] = (), alpha: float = 0.05) -> DataFrame:
    """The z-test with its two-sided p-value and verdict (``p < alpha``)."""
    return _with_significance(ab_ztest(exposures, a, b, campaign_ids), alpha)


def ab_all_pairs(exposures: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The significance test for every ordered pair of different variants.

    Counts are summed per variant first; the pairing then runs over that
    per-variant table (a few rows), so the work on exposure rows is one
    aggregation whatever the number of pairs.
    """
    per_variant = (exposures.where(F.col("discount_bracket").isNotNull())
                   .groupBy("discount_bracket")
                   .agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("n"),
                        F.coalesce(F.sum("conversions"), F.lit(0)).alias("x")))
    left = per_variant.select(F.col("discount_bracket").alias("bracket_a"),
                              F.col("n").alias("impressions_a"), F.col("x").alias("conversions_a"))
    right = per_variant.select(F.col("discount_bracket").alias("bracket_b"),
                               F.col("n").alias("impressions_b"), F.col("x").alias("conversions_b"))
    pairs = left.join(right, F.col("bracket_a") != F.col("bracket_b"), "inner")
    return _with_significance(_with_ztest(pairs, ["bracket_a", "bracket_b"]), alpha)


def ab_by_campaign(exposures: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """The A/B test between ``a`` and ``b`` inside each campaign id (unknown
    ids included), in one aggregation keyed by campaign."""
    sums = (exposures.groupBy("campaign_id")
            .agg(*_variant_sums(F.col("discount_bracket") == F.lit(a), "a"),
                 *_variant_sums(F.col("discount_bracket") == F.lit(b), "b"))
            .select("campaign_id", F.lit(a).alias("bracket_a"), F.lit(b).alias("bracket_b"),
                    "impressions_a", "conversions_a", "impressions_b", "conversions_b"))
    return _with_significance(_with_ztest(sums, ["campaign_id", "bracket_a", "bracket_b"]), alpha)


VIOLATION_RULES = ("null_impressions", "null_conversions", "negative_counts",
                   "conversions_above_impressions", "unknown_bracket", "unknown_campaign")


def exposure_count_violations(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many exposure rows break each assumption of the A/B test.

    Rule counts are summed per campaign id first; the unknown-campaign rule
    then needs only that per-campaign table against the campaign ids, so no
    exposure row is joined or shuffled.  Every rule has a row, also at 0.
    """
    imp, conv, br = F.col("impressions"), F.col("conversions"), F.col("discount_bracket")

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    per_campaign = (exposures.groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         flag(imp.isNull()).alias("null_impressions"),
                         flag(conv.isNull()).alias("null_conversions"),
                         flag((imp < 0) | (conv < 0)).alias("negative_counts"),
                         flag(imp.isNotNull() & conv.isNotNull() & (conv > imp))
                         .alias("conversions_above_impressions"),
                         flag(br.isNull() | ~br.isin(list(BRACKET_LABELS))).alias("unknown_bracket")))
    known = campaigns.select("campaign_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_campaign.join(known, "campaign_id", "left")
    totals = flagged.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in VIOLATION_RULES[:-1]],
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("unknown_campaign"))
    stack = "stack({}, {}) as (rule, violating_rows)".format(
        len(VIOLATION_RULES), ", ".join(f"'{r}', `{r}`" for r in VIOLATION_RULES))
    return totals.selectExpr(stack)


# Variant weights in percent, in bracket order.
VARIANT_WEIGHTS = (25, 30, 25, 15, 5)


def assign_variants(purchases: DataFrame, weights: Sequence[int] = VARIANT_WEIGHTS) -> DataFrame:
    """A repeatable discount variant for every distinct order id.

    Two independent 64-bit hashes of the id pick the bracket (by cumulative
    weight out of 100) and a whole percent inside the bracket's bounds, so
    reruns, repeated ids and any partitioning give the same answer.  Only
    the distinct order ids are shuffled.
    """
    ids = purchases.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    total = sum(weights)
    draw = F.pmod(F.xxhash64(F.lit("variant"), F.col("order_id")), F.lit(total))
    inner = F.pmod(F.xxhash64(F.lit("percent"), F.col("order_id")), F.lit(1 << 30))
    bracket = None
    percent = None
    upper = 0
    for weight, (low, high, label) in zip(weights, BRACKET_BOUNDS):
        upper += weight
        pick = draw < upper
        value = F.lit(low) + F.pmod(inner, F.lit(high - low + 1))
        bracket = F.when(pick, F.lit(label)) if bracket is None else bracket.when(pick, F.lit(label))
        percent = F.when(pick, value) if percent is None else percent.when(pick, value)
    return ids.select("order_id", bracket.alias("discount_bracket"),
                      percent.cast("int").alias("discount_percent"))


def exposure_copy_mismatches(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign id on exposures: how many rows carry a campaign type,
    start or end date that differs from the campaigns table (exact text,
    null-safe), and whether the campaign is known at all.

    Exposure rows are first counted per distinct copied (id, type, start,
    end), a handful of combinations, so only that small table meets the
    campaigns table.
    """
    copies = (exposures.groupBy("campaign_id", "campaign_type", "start_date", "end_date")
              .agg(F.count(F.lit(1)).alias("rows")))
    truth = campaigns.select("campaign_id", F.col("campaign_type").alias("_type"),
                             F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
                             F.lit(True).alias("_known"))
    joined = copies.join(truth, "campaign_id", "left")

    def differs(copied: str, actual: str) -> Column:
        return F.sum(F.when(~F.col(copied).eqNullSafe(F.col(actual)), F.col("rows")).otherwise(0))

    return (joined.groupBy("campaign_id")
            .agg(F.sum("rows").alias("rows"),
                 F.coalesce(F.max("_known"), F.lit(False)).alias("campaign_known"),
                 differs("campaign_type", "_type").alias("type_mismatches"),
                 differs("start_date", "_start").alias("start_mismatches"),
                 differs("end_date", "_end").alias("end_mismatches")))

"""Exposures for the A/B test, counted from the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPRESSION, PURCHASE = "view", "purchase"


def exposures_from_events(events: DataFrame, hours: int = 24) -> DataFrame:
    """Impressions and conversions per campaign and discount variant.

    ``events`` hold event_id, ts, user_id, event_type, and for impressions the campaign_id and
    discount_bracket shown.  A purchase is credited to the user's latest impression, if that is
    at most ``hours`` old; an impression converts once, however many purchases follow.  Events
    without a time or user, impressions without a campaign and repeated events don't count.

    Time is cut into slices as long as the window.  A purchase then needs only its own slice
    and the last impression of the one before, so a very busy user is spread over many tasks.
    """
    window = hours * 3_600_000_000
    known = events.where("ts is not null and user_id is not null").withColumn(
        "slice", F.floor(F.unix_micros("ts") / F.lit(window)))
    shown = known.where((F.col("event_type") == IMPRESSION) & F.col("campaign_id").isNotNull())
    impressions = shown.select("user_id", "slice", F.struct("ts", "event_id", "campaign_id", "discount_bracket").alias("shown"))
    carried = impressions.groupBy("user_id", "slice").agg(F.max("shown").alias("shown")).withColumn("slice", F.col("slice") + 1)
    purchases = known.where(F.col("event_type") == PURCHASE).select("user_id", "slice", "ts", F.lit(True).alias("bought"))
    timeline = (impressions.unionByName(carried).withColumn("ts", F.col("shown.ts"))
                .unionByName(purchases, allowMissingColumns=True))
    # Events of one moment see each other, and the greatest impression is the latest.
    so_far = Window.partitionBy("user_id", "slice").orderBy("ts")
    credited = (timeline.withColumn("latest", F.max("shown").over(so_far)).where("bought")
                .where(F.unix_micros("ts") - F.unix_micros("latest.ts") <= window)
                .select("user_id", F.col("latest").alias("shown"), F.lit(1).alias("converted")))
    once = (impressions.select("user_id", "shown", F.lit(0).alias("converted")).unionByName(credited)
            .groupBy("user_id", "shown").agg(F.max("converted").alias("converted")))
    return once.groupBy("shown.campaign_id", "shown.discount_bracket").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("converted").alias("conversions"))

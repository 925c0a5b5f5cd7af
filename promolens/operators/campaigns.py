"""Campaign lookups, the campaign calendar and date-based attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.money import money_sum
from promolens.schema import PURCHASE_COLUMNS


def valid_schedule(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose dates can cover a day: both dates known and the end
    not before the start."""
    return campaigns.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                           & (F.col("start_date") <= F.col("end_date")))


def active_campaigns_by_day(campaigns: DataFrame) -> DataFrame:
    """For each day some campaign covers: the active campaign ids in
    ascending order and their count.

    The calendar has one row per covered day; its size is bounded by the
    date span, not by the number of orders, which is what lets attribution
    broadcast it.  Campaigns with a missing or reversed date are dropped
    before ``sequence`` so they cover nothing.
    """
    days = (valid_schedule(campaigns)
            .select("campaign_id",
                    F.explode(F.sequence("start_date", "end_date")).alias("day")))
    return (days.groupBy("day")
            .agg(F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids"))
            .select("day", "campaign_ids", F.size("campaign_ids").cast("int").alias("active")))


def attribute_campaigns(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Give every order one campaign active on its order date, or none.

    With the ``n`` active campaigns sorted by id, the order takes the one at
    position ``order_id mod n``: overlapping campaigns share orders evenly,
    and the same order always gets the same campaign.  An interval join
    would be a nested loop; an equi-join on the day against the broadcast
    calendar keeps it a map-side lookup.  Every order row is kept.
    """
    calendar = active_campaigns_by_day(campaigns)
    joined = purchases.join(calendar, purchases["order_date"] == calendar["day"], "left")
    position = F.pmod(F.col("order_id"), F.col("active").cast("bigint")).cast("int") + F.lit(1)
    attributed = F.when(F.col("active") > 0, F.try_element_at(F.col("campaign_ids"), position))
    return joined.select(*[purchases[c] for c in purchases.columns],
                         attributed.alias("attributed_campaign_id"))


def attributed_campaign_metrics(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders, GMV and mean discount per campaign after re-attribution by
    order date; the stored campaign id is ignored and a null group holds
    orders no campaign covers."""
    per_campaign = (attribute_campaigns(purchases, campaigns)
                    .groupBy(F.col("attributed_campaign_id").alias("campaign_id"))
                    .agg(F.count(F.lit(1)).alias("orders"),
                         money_sum(F.col("final_price")).alias("gmv"),
                         F.avg("discount_percent").alias("avg_discount_pct")))
    types = campaigns.select("campaign_id", "campaign_type")
    return (per_campaign.join(types, "campaign_id", "left")
            .select("campaign_id", "campaign_type", "orders", "gmv", "avg_discount_pct"))


def with_campaign(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every order with its campaign's type, dates and name (null when the
    order has no campaign or names an unknown one)."""
    details = campaigns.select("campaign_id", "campaign_type", "start_date", "end_date", "name")
    return (purchases.join(details, "campaign_id", "left")
            .select(*PURCHASE_COLUMNS, "campaign_type", "start_date", "end_date", "name"))


def campaign_orders(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every campaign with each of its orders; a campaign without orders
    appears once with null order columns, and orders without a known
    campaign do not appear.

    A campaign-preserving outer join cannot broadcast the orders side, and
    shuffling orders by campaign would send a hot campaign to one task.  So
    orders meet the (size-checked, broadcast) campaigns in an inner join,
    and the campaigns that drew no order are added from an anti join
    against the distinct campaign ids seen on orders, a small aggregate.
    """
    order_cols = [c for c in PURCHASE_COLUMNS if c != "campaign_id"]
    matched = purchases.join(campaigns, "campaign_id", "inner")
    seen = purchases.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    unmatched = campaigns.join(seen, "campaign_id", "left_anti")
    padded = unmatched.select(*campaigns.columns,
                              *[F.lit(None).cast(purchases.schema[c].dataType).alias(c) for c in order_cols])
    return matched.select(*campaigns.columns, *order_cols).unionByName(padded)


def enrich_exposures(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exposure rows with campaign type and dates refreshed from the
    campaigns table; unknown campaigns get nulls."""
    details = campaigns.select("campaign_id", "campaign_type", "start_date", "end_date")
    counts = exposures.select("campaign_id", "discount_bracket", "impressions", "conversions")
    return (counts.join(details, "campaign_id", "left")
            .select("campaign_id", "campaign_type", "discount_bracket", "impressions",
                    "conversions", "start_date", "end_date"))


def display_name(campaign_id, campaign_type, start_date):
    """``<id>-<type>-<MonYYYY>``, the campaign naming rule."""
    return F.concat(campaign_id.cast("string"), F.lit("-"), campaign_type, F.lit("-"),
                    F.date_format(start_date, "MMMyyyy"))


def campaign_schedule(plans: DataFrame, duration: str = "duration_days") -> DataFrame:
    """Campaign rows from planned starts and lengths: ``end_date`` is the
    start plus ``duration`` days (both ends inclusive) and ``name`` follows
    the naming rule with the campaign's own type."""
    start = F.col("start_date")
    return plans.select(
        "campaign_id", "campaign_type", "start_date",
        F.date_add(start, F.col(duration).cast("int")).alias("end_date"),
        display_name(F.col("campaign_id"), F.col("campaign_type"), start).alias("name"))


def campaign_names(campaigns: DataFrame) -> DataFrame:
    """Display name ``<id>-<type>-<MonYYYY>`` from the campaign's own type and
    start month, and its length in days (negative when dates are reversed)."""
    name = display_name(F.col("campaign_id"), F.col("campaign_type"), F.col("start_date"))
    return campaigns.select("campaign_id", name.alias("derived_name"),
                            F.datediff("end_date", "start_date").cast("int").alias("duration_days"))


def campaign_labels(campaigns: DataFrame) -> DataFrame:
    """Label shown in campaign pickers: the stored name, else the id."""
    return campaigns.select("campaign_id",
                            F.coalesce(F.col("name"), F.col("campaign_id").cast("string")).alias("label"))


def campaign_date_problems(campaigns: DataFrame) -> DataFrame:
    """Campaigns that can never match an order: a missing date, or an end
    before the start."""
    problem = (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_date"))
               .when(F.col("end_date") < F.col("start_date"), F.lit("reversed_dates")))
    return (campaigns.select("campaign_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))

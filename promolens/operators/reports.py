"""Revenue, discount-cost and ROI reports over orders.

Each report is one aggregation whose partial (map-side) step runs before the
shuffle, so only a handful of rows per task cross the network whatever the
key skew (a hot product, or the half of all orders without a campaign).
Money is summed in exact decimals and only turned into doubles for ratios,
so totals do not depend on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.brackets import UNKNOWN, discount_bracket, discount_bracket_lenient
from promolens.functions.display import round_doubles
from promolens.functions.money import discount_amount, half_up_2, money_sum, ratio
from promolens.operators.filters import filter_discount

GMV_TYPE = "decimal(22,2)"

def with_bracket(purchases: DataFrame, lenient: bool = False) -> DataFrame:
    """Orders with their discount bracket and the discount amount taken from
    the two prices (negative when the order paid above list price)."""
    rule = discount_bracket_lenient if lenient else discount_bracket
    return purchases.select(
        *purchases.columns,
        rule(F.col("discount_percent")).alias("discount_bracket"),
        discount_amount(F.col("original_price"), F.col("final_price")).alias("discount_amount"))


def bracket_totals(purchases: DataFrame, bracket: Callable[[Column], Column] = discount_bracket,
                   within: tuple[str, ...] = ()) -> DataFrame:
    """Additive per-bracket totals from which every bracket and KPI figure
    derives: row and order counts, the price sums and their value counts.
    They are kept apart by the columns ``within``."""
    return (purchases
            .groupBy(*within, bracket(F.col("discount_percent")).alias("discount_bracket"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("order_id").alias("order_ids"),
                 money_sum(F.col("final_price")).alias("gmv"),
                 F.count("final_price").alias("final_prices"),
                 money_sum(F.col("original_price")).alias("original"),
                 money_sum(discount_amount(F.col("original_price"), F.col("final_price")), "decimal(23,2)")
                 .alias("discount_cost")))


def metrics_from_totals(totals: DataFrame, orders: str = "rows", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-order figures and the ROI proxy from ``bracket_totals``.

    ROI proxy = (GMV per order - discount per order) / discount per order,
    null when the bracket's discount cost is zero or unknown.  ``keep``
    carries further total columns through.
    """
    n = F.col(orders)
    dpo = ratio(F.col("discount_cost"), n)
    gpo = ratio(F.col("gmv"), n)
    return totals.select(
        "discount_bracket", n.alias("orders"), "gmv", "original", "discount_cost",
        dpo.alias("discount_per_order"), gpo.alias("gmv_per_order"),
        F.when(F.col("discount_cost") != 0, (gpo - dpo) / dpo).alias("roi_proxy"), *keep)


def bracket_metrics(purchases: DataFrame) -> DataFrame:
    """Flagship report: what each discount bracket earns and what its
    discount costs.  Orders are rows; null percents fall into ``31-50%``."""
    return metrics_from_totals(bracket_totals(purchases, discount_bracket), "rows")


def bracket_metrics_lenient(purchases: DataFrame) -> DataFrame:
    """The main dashboard's bracket table: null percents form an ``Unknown``
    bracket and orders count non-null order ids."""
    return metrics_from_totals(bracket_totals(purchases, discount_bracket_lenient), "order_ids")


def rounded_bracket_metrics(purchases: DataFrame) -> DataFrame:
    """Bracket metrics as displayed: ratios rounded to two places, halves to even."""
    return round_doubles(bracket_metrics(purchases), 2)


TOTAL_SUMS = ("rows", "gmv", "final_prices", "original")


def kpi_columns(positive_guard: bool = True) -> list[Column]:
    """Headline KPIs over summed totals (``TOTAL_SUMS``).

    orders = rows; gmv = sum of final prices (0 when none); aov = mean final
    price; avg_discount_pct = 100 x (1 - sum final / sum original), a
    price-weighted discount that is 0 unless the original sum is positive
    (with ``positive_guard=False``: unless it is non-zero, the database
    dashboard's rule).
    """
    return [
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("gmv"), F.lit(0)).cast(GMV_TYPE).alias("gmv"),
        ratio(F.col("gmv"), F.col("final_prices")).alias("aov"),
        weighted_discount(positive_guard),
    ]


def weighted_discount(positive_guard: bool = True) -> Column:
    """``avg_discount_pct`` of the KPIs, from summed totals."""
    guard = (F.col("original") > 0) if positive_guard else (F.col("original") != 0)
    paid = F.coalesce(F.col("gmv"), F.lit(0)).cast("double")
    return (F.when(guard, F.lit(100.0) * (F.lit(1.0) - paid / F.col("original").cast("double")))
            .otherwise(F.lit(0.0)).alias("avg_discount_pct"))


def sum_totals() -> list[Column]:
    """Global sums of additive totals, e.g. of ``bracket_totals`` rows."""
    return [F.sum(c).alias(c) for c in TOTAL_SUMS]


def kpis_from_totals(totals: DataFrame, positive_guard: bool = True) -> DataFrame:
    """Headline KPIs from additive totals (global or per bracket)."""
    return totals.agg(*sum_totals()).select(*kpi_columns(positive_guard))


def kpis(purchases: DataFrame) -> DataFrame:
    """Headline KPIs over all rows (one row, also for empty input)."""
    totals = purchases.agg(F.count(F.lit(1)).alias("rows"),
                           money_sum(F.col("final_price")).alias("gmv"),
                           F.count("final_price").alias("final_prices"),
                           money_sum(F.col("original_price")).alias("original"))
    return totals.select(*kpi_columns())


def bracket_summary(purchases: DataFrame) -> DataFrame:
    """Orders, GMV and average order value per bracket, in label order."""
    return (purchases
            .groupBy(discount_bracket(F.col("discount_percent")).alias("discount_bracket"))
            .agg(F.count(F.lit(1)).alias("orders"), money_sum(F.col("final_price")).alias("gmv"),
                 F.count("final_price").alias("_n"))
            .select("discount_bracket", "orders", "gmv", ratio(F.col("gmv"), F.col("_n")).alias("aov"))
            .orderBy("discount_bracket"))


def bracket_roi(purchases: DataFrame) -> DataFrame:
    """ROI proxy from per-order averages: mean final price and mean discount
    amount, each over its own non-null values."""
    amount = discount_amount(F.col("original_price"), F.col("final_price"))
    agg = (purchases
           .groupBy(discount_bracket(F.col("discount_percent")).alias("bracket"))
           .agg(F.count(F.lit(1)).alias("orders"),
                money_sum(F.col("final_price")).alias("_sf"), F.count("final_price").alias("_nf"),
                money_sum(amount, "decimal(23,2)").alias("_sd"), F.count(amount).alias("_nd")))
    gpo = ratio(F.col("_sf"), F.col("_nf"))
    dpo = ratio(F.col("_sd"), F.col("_nd"))
    return (agg.select("bracket", "orders", gpo.alias("gmv_per_order"), dpo.alias("discount_per_order"))
            .withColumn("roi_proxy",
                        F.when(F.col("discount_per_order") != 0,
                               (F.col("gmv_per_order") - F.col("discount_per_order"))
                               / F.col("discount_per_order")))
            .orderBy("bracket"))


def best_bracket(metrics: DataFrame) -> DataFrame:
    """The bracket with the highest non-null ROI proxy; ties go to the first
    label.  No row when no bracket has a ROI."""
    return (metrics.where(F.col("roi_proxy").isNotNull())
            .orderBy(F.col("roi_proxy").desc(), F.col("discount_bracket").asc())
            .limit(1)
            .select("discount_bracket", "roi_proxy", "orders"))


def infinite_zero_roi(metrics: DataFrame) -> Column:
    """ROI as the dashboards rank it: a bracket with zero discount cost has an
    infinite ROI, signed by its GMV per order (undefined at zero)."""
    gpo = F.col("gmv_per_order")
    return (F.when(F.col("discount_cost") == 0,
                   F.when(gpo > 0, F.lit(float("inf"))).when(gpo < 0, F.lit(float("-inf"))))
            .otherwise(F.col("roi_proxy")))


def best_rank(roi: Column) -> Column:
    """Aggregate picking the bracket with the greatest non-null ``roi``,
    ties to the first label: the minimum of (-roi, label).  Read the result
    with ``best_label`` and ``best_roi``."""
    return F.min(F.when(roi.isNotNull(), F.struct((-roi).alias("neg_roi"),
                                                  F.col("discount_bracket").alias("label"))))


def best_label(rank: Column) -> Column:
    return rank.getField("label")


def best_roi(rank: Column) -> Column:
    return -rank.getField("neg_roi")


def best_bracket_infinite_zero(metrics: DataFrame) -> DataFrame:
    """Best bracket where zero discount cost counts as infinite ROI, so the
    ``0%`` bracket wins on ordinary data."""
    ranked = metrics.select("discount_bracket", infinite_zero_roi(metrics).alias("roi_proxy"), "orders")
    return best_bracket(ranked)


def campaign_metrics(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders, GMV and plain mean discount per campaign id stored on the
    orders, with a group for orders without a campaign.

    Orders are aggregated by campaign id first (partial aggregation absorbs
    the large null group), and only the small result meets the campaigns
    table.  The aggregate is already hash-partitioned by campaign id, so the
    join moves only the campaigns rows (or broadcasts them when the planner
    sees they are small).
    """
    per_campaign = (purchases.groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         money_sum(F.col("final_price")).alias("gmv"),
                         F.avg("discount_percent").alias("avg_discount_pct")))
    types = campaigns.select("campaign_id", "campaign_type")
    return (per_campaign.join(types, "campaign_id", "left")
            .select("campaign_id", "campaign_type", "orders", "gmv", "avg_discount_pct"))


def campaign_revenue(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every campaign with its orders, GMV and mean discount (rounded to two
    places, halves away from zero), including campaigns with no orders;
    ordered by GMV descending."""
    per_campaign = (purchases.where(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id")
                    .agg(F.count("order_id").alias("orders"),
                         money_sum(F.col("final_price")).alias("gmv"),
                         F.sum("discount_percent").alias("_sum_pct"),
                         F.count("discount_percent").alias("_n_pct")))
    base = campaigns.select("campaign_id", "campaign_type", "start_date", "end_date")
    return (base.join(per_campaign, "campaign_id", "left")
            .select("campaign_id", "campaign_type", "start_date", "end_date",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    "gmv",
                    half_up_2(F.col("_sum_pct"), F.col("_n_pct")).alias("avg_discount_pct"))
            .orderBy(F.col("gmv").desc_nulls_last(), "campaign_id"))


def campaign_gmv(purchases: DataFrame) -> DataFrame:
    """GMV and orders per campaign id as stored on orders (null included),
    without looking campaigns up; GMV descending."""
    return (purchases.groupBy("campaign_id")
            .agg(money_sum(F.col("final_price")).alias("gmv"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("gmv").desc_nulls_last(), "campaign_id"))


def category_gmv(purchases: DataFrame, low: int = 11, high: int = 20) -> DataFrame:
    """Orders and GMV per category text among orders whose percent lies in
    ``[low, high]``; every category, GMV descending."""
    return (filter_discount(purchases, low, high)
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum(F.col("final_price")).alias("gmv"))
            .orderBy(F.col("gmv").desc_nulls_last(), "category"))


def discount_histogram(purchases: DataFrame) -> DataFrame:
    """Order count per discount percent, null and out-of-range included."""
    return (purchases.groupBy("discount_percent")
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("discount_percent"))


def date_bounds(purchases: DataFrame) -> DataFrame:
    """Earliest and latest order date: the date filter's default range."""
    return purchases.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column, in ascending order."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def distinct_categories(purchases: DataFrame) -> DataFrame:
    """Category choices of the category filter, exactly as stored."""
    return distinct_values(purchases, "category")


def campaign_ids_from_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaign choices of the main dashboard: every campaign."""
    return distinct_values(campaigns, "campaign_id")


def campaign_ids_from_orders(purchases: DataFrame) -> DataFrame:
    """Campaign choices of the database dashboard: ids seen on orders."""
    return distinct_values(purchases, "campaign_id")


def bracket_and_campaign_totals(purchases: DataFrame) -> DataFrame:
    """Totals for ``bracket_metrics`` and ``campaign_metrics`` from one scan.

    A grouping-sets aggregation computes both groupings in a single pass
    and a single shuffle of partial aggregates; the two reports are then
    cut from its small result by grouping id.  The caller may cache that
    result (a few rows per bracket and campaign) before writing both.
    """
    grouped = (purchases
               .select(discount_bracket(F.col("discount_percent")).alias("discount_bracket"),
                       "campaign_id", "final_price", "original_price", "discount_percent")
               .groupingSets([["discount_bracket"], ["campaign_id"]], "discount_bracket", "campaign_id")
               .agg(F.grouping_id().alias("_set"),
                    F.count(F.lit(1)).alias("rows"),
                    money_sum(F.col("final_price")).alias("gmv"),
                    money_sum(F.col("original_price")).alias("original"),
                    money_sum(discount_amount(F.col("original_price"), F.col("final_price")), "decimal(23,2)")
                    .alias("discount_cost"),
                    F.avg("discount_percent").alias("avg_discount_pct")))
    return grouped


def split_bracket_and_campaign(grouped: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the two reports out of ``bracket_and_campaign_totals``' result.

    Grouping id 1 marks the bracket grouping (campaign aggregated away) and
    2 the campaign grouping.
    """
    brackets = metrics_from_totals(grouped.where(F.col("_set") == 1), "rows")
    per_campaign = grouped.where(F.col("_set") == 2).select(
        "campaign_id", F.col("rows").alias("orders"), "gmv", "avg_discount_pct")
    types = campaigns.select("campaign_id", "campaign_type")
    by_campaign = (per_campaign.join(types, "campaign_id", "left")
                   .select("campaign_id", "campaign_type", "orders", "gmv", "avg_discount_pct"))
    return brackets, by_campaign


def regional_discount_report(purchases: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Bracket figures per nation, per region and over everything, each also over all brackets.

    ``purchases`` carry a ``nation_key``.  A null region, nation or bracket marks a total over it;
    orders of a nation or region that the lookup tables lack go by ``Unknown``.  Orders are added
    up per nation before they meet the lookup tables, and subtotals come from these sums.
    """
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.col("n_nationkey").alias("nation_key"), "r_name", "n_name")
    known = lambda name: F.coalesce(name, F.lit(UNKNOWN))
    totals = (bracket_totals(purchases, within=("nation_key",)).join(places, "nation_key", "left")
              .withColumns({"region": known("r_name"), "nation": known("n_name")}))
    levels = [["region", "nation"], ["region"], []]
    sets = [[F.col(c) for c in level + bracket] for level in levels for bracket in (["discount_bracket"], [])]
    sums = totals.groupingSets(sets, "region", "nation", "discount_bracket").agg(
        F.sum("rows").alias("rows"), F.sum("gmv").cast(GMV_TYPE).alias("gmv"),
        F.sum("original").cast(GMV_TYPE).alias("original"), F.sum("discount_cost").cast("decimal(23,2)").alias("discount_cost"))
    return metrics_from_totals(sums, keep=("region", "nation")).select(
        "region", "nation", "discount_bracket", "orders", "gmv", "discount_cost", weighted_discount(), "roi_proxy")

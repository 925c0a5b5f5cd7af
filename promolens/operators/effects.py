"""What discounts and campaigns change: uplift, returns, elasticity, margin and incremental ROI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.brackets import discount_bracket, discount_bracket_lenient
from promolens.functions.money import discount_amount, money_sum, ratio
from promolens.functions.text import strip
from promolens.operators.experiments import conversion_by_campaign_bracket
from promolens.operators.reports import date_bounds

GMV_TYPE = "decimal(22,2)"
BASELINE = "0%"


def campaign_uplift(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily orders and GMV during each campaign against the equally long period before it.

    Periods overlap, so each is the difference of two running totals over the calendar; the
    orders are only read once, for their daily totals.
    """
    first, last = date_bounds(purchases).first()
    daily = purchases.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"),
                                                money_sum(F.col("final_price")).alias("gmv"))
    calendar = purchases.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("order_date"))
    # One row for each day between the first and the last order, so one task can add them up.
    so_far = Window.orderBy("order_date")
    running = calendar.join(daily, "order_date", "left").select(
        "order_date", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n"),
        F.sum(F.coalesce("gmv", F.lit(0))).over(so_far).cast(GMV_TYPE).alias("gmv"))
    length = F.datediff("end_date", "start_date") + 1
    until = {"end": F.col("end_date"), "start": F.date_sub("start_date", 1), "before": F.date_sub("start_date", length + 1)}
    found = campaigns.where("start_date <= end_date").select("campaign_id", "start_date", "end_date")
    for name, day in until.items():
        found = (found.withColumn(f"{name}_day", F.least(day, F.lit(last).cast("date")))
                 .join(running.toDF(f"{name}_day", f"{name}_n", f"{name}_gmv"), f"{name}_day", "left"))

    def days(start: Column, end: Column) -> Column:
        inside = F.datediff(F.least(end, F.lit(last).cast("date")), F.greatest(start, F.lit(first).cast("date"))) + 1
        return F.greatest(F.when(F.lit(last is not None), inside).otherwise(0), F.lit(0))

    def total(kind: str, end: str, start: str, type_name: str) -> Column:
        return (F.coalesce(f"{end}_{kind}", F.lit(0)) - F.coalesce(f"{start}_{kind}", F.lit(0))).cast(type_name)

    result = found.select(
        "campaign_id", days(F.col("start_date"), F.col("end_date")).alias("days_during"),
        days(F.date_sub("start_date", length), F.date_sub("start_date", 1)).alias("days_before"),
        total("n", "end", "start", "bigint").alias("orders_during"), total("n", "start", "before", "bigint").alias("orders_before"),
        total("gmv", "end", "start", GMV_TYPE).alias("gmv_during"), total("gmv", "start", "before", GMV_TYPE).alias("gmv_before"))
    uplift = lambda kind: ratio(ratio(F.col(f"{kind}_during"), F.col("days_during")),
                                ratio(F.col(f"{kind}_before"), F.col("days_before"))) - 1
    return result.withColumns({"orders_uplift": uplift("orders"), "gmv_uplift": uplift("gmv")})


def retention_by_first_discount(purchases: DataFrame, window: int = 90) -> DataFrame:
    """How many customers return within ``window`` days, by the highest discount of their first day.

    Customers whose window is not over yet are left out.
    """
    last = date_bounds(purchases).first()["max_date"]
    percent = F.col("discount_percent")
    # The least of (day, no percent, -percent) is the first day with its highest percent.
    start = F.min(F.struct("order_date", percent.isNull().alias("unknown"), (-percent).alias("less")))
    customers = (purchases.groupBy("customer_id").agg(start.alias("start"))
                 .select("customer_id", F.col("start.order_date").alias("first_day"),
                         discount_bracket_lenient(-F.col("start.less")).alias("discount_bracket"))
                 .where(F.date_add("first_day", window) <= F.lit(last).cast("date")))
    since = F.datediff("order_date", "first_day")
    later = (purchases.select("customer_id", "order_id", "order_date", "final_price").join(customers, "customer_id")
             .where(since.between(1, window)))
    # Rows of one order are added up first, so that each order counts once.
    by_order = later.groupBy("customer_id", "order_id").agg(money_sum(F.col("final_price")).alias("gmv"))
    by_customer = by_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv"))
    return (customers.join(by_customer, "customer_id", "left").groupBy("discount_bracket")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("orders").alias("returned"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("later_orders"),
                 F.coalesce(F.sum("gmv"), F.lit(0)).cast(GMV_TYPE).alias("later_gmv"))
            .select("discount_bracket", "customers", "returned",
                    ratio(F.col("returned"), F.col("customers")).alias("return_rate"), "later_orders", "later_gmv"))


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Price elasticity per category, from how weekly orders of each product move with its price.

    ``orders`` are clean (``curation.curated_orders``).  The share of list price paid and the
    number of orders are compared within each product, by sums that merge in any order.
    """
    priced = orders.where("original_price > 0 and final_price > 0")
    cents = lambda c: F.sum((F.col(c) * 100).cast("bigint")).cast("double")
    cells = (priced.groupBy("category", "product_id", F.date_trunc("week", "order_date").alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), (cents("final_price") / cents("original_price")).alias("r")))
    x, y = F.log("r"), F.log("n")
    products = cells.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("cells"), (F.min("r") < F.max("r")).alias("moved"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("xy"), (F.var_pop(x) * F.count(F.lit(1))).alias("xx"))
    moved = lambda c: F.sum(F.when(F.col("moved"), F.col(c)))
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("cells").alias("cells"),
        F.try_divide(moved("xy"), moved("xx")).alias("elasticity"))


def margin_curve(purchases: DataFrame, margin: int = 25) -> DataFrame:
    """Gross margin left at each discount percent, if list prices hold ``margin`` percent of it.

    ``break_even_uplift`` is the share of further orders that would earn the margin of list prices.
    """
    priced = purchases.where(F.col("original_price").isNotNull() & F.col("final_price").isNotNull())
    totals = priced.groupBy("discount_percent").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("final_price")).alias("revenue"),
        money_sum(F.col("original_price")).alias("original"))
    share = lambda percent: (F.col("original") * F.lit(percent).cast("decimal(3,0)") * F.expr("0.01BD")).cast("decimal(24,4)")
    gross = F.col("gross_margin")
    return (totals.withColumn("cost", share(100 - margin))
            .withColumn("gross_margin", (F.col("revenue") - F.col("cost")).cast("decimal(25,4)"))
            .select("discount_percent", "orders", "revenue", "cost", "gross_margin",
                    (ratio(gross, F.col("revenue")) * 100).alias("margin_pct"),
                    F.when(gross > 0, ratio(share(margin), gross) - 1).alias("break_even_uplift")))


def incremental_roi(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """Extra revenue of each campaign's discounts over its own 0% variant, against their cost.

    Figures are per impression.  Where the campaign has no 0% variant or no such orders,
    what depends on them is null.
    """
    in_campaign = Window.partitionBy("campaign_id")
    own = lambda value: F.max(F.when(F.col("discount_bracket") == BASELINE, F.col(value))).over(in_campaign)
    rates = (conversion_by_campaign_bracket(exposures).select("campaign_id", "discount_bracket", "cr")
             .withColumn("baseline_cr", own("cr")))
    paid = (purchases.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", discount_bracket(F.col("discount_percent")).alias("discount_bracket"))
            .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("final_price")).alias("gmv"),
                 money_sum(discount_amount(F.col("original_price"), F.col("final_price")), "decimal(23,2)").alias("cost"))
            .select("campaign_id", "discount_bracket", ratio(F.col("gmv"), F.col("n")).alias("gmv_per_order"),
                    ratio(F.col("cost"), F.col("n")).alias("discount_per_order")))
    baseline = paid.where(F.col("discount_bracket") == BASELINE).select("campaign_id", F.col("gmv_per_order").alias("g0"))
    extra = F.col("cr") * F.col("gmv_per_order") - F.col("baseline_cr") * F.col("g0")
    return (rates.where(F.col("discount_bracket") != BASELINE)
            .join(paid, ["campaign_id", "discount_bracket"], "left").join(baseline, "campaign_id", "left")
            .select("campaign_id", "discount_bracket", "cr", "baseline_cr",
                    (F.try_divide("cr", "baseline_cr") - 1).alias("lift"), "gmv_per_order", "discount_per_order",
                    extra.alias("incremental_gmv"), (F.col("cr") * F.col("discount_per_order")).alias("discount_spent"))
            .withColumn("incremental_roi",
                        F.try_divide(F.col("incremental_gmv") - F.col("discount_spent"), F.col("discount_spent"))))


def recommended_discount(campaigns: DataFrame, exposures: DataFrame, purchases: DataFrame,
                         margin: int = 25) -> DataFrame:
    """Discount variants of each campaign type by the margin expected from 1,000 impressions.

    ``position`` 1 is the recommendation; equal margins share a position.  Facts are added
    up by campaign before they meet the campaigns table.
    """
    types = campaigns.select("campaign_id", F.lower(strip(F.col("campaign_type"))).alias("campaign_type"))
    types = types.where(F.col("campaign_type").isNotNull())
    keys = ["campaign_type", "discount_bracket"]
    shown = (exposures.groupBy("campaign_id", "discount_bracket")
             .agg(F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"))
             .join(types, "campaign_id").groupBy(keys)
             .agg(F.sum("impressions").alias("impressions"), F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions"))
             .where("impressions > 0"))
    sold = (purchases.where(F.col("original_price").isNotNull() & F.col("final_price").isNotNull())
            .groupBy("campaign_id", discount_bracket(F.col("discount_percent")).alias("discount_bracket"))
            .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("final_price")).alias("final"),
                 money_sum(F.col("original_price")).alias("original"))
            .join(types, "campaign_id").groupBy(keys)
            .agg(F.sum("n").alias("n"), F.sum("final").alias("final"), F.sum("original").alias("original")))
    left = F.col("final") * 100 - F.col("original") * (100 - margin)      # hundredths of the margin
    rank = F.rank().over(Window.partitionBy("campaign_type").orderBy(F.desc("expected_margin")))
    return (shown.join(sold, keys)
            .select(*keys, ratio(F.col("conversions"), F.col("impressions")).alias("cr"),
                    (ratio(left, F.col("n")) / 100).alias("margin_per_order"))
            .withColumn("expected_margin", 1000 * F.col("cr") * F.col("margin_per_order"))
            .withColumn("position", rank))

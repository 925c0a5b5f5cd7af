"""Sales to expect on the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.money import money_sum
from promolens.operators.curation import category_spellings
from promolens.operators.reports import date_bounds


def sales_forecast(purchases: DataFrame, horizon: int = 28, weeks: int = 12) -> DataFrame:
    """Orders and revenue to expect per category on each of the ``horizon`` days after the last order.

    A day is expected to sell what its weekday sold on average over the last ``weeks`` weeks,
    days without orders included; a shorter history is used whole.  Twelve weeks even out single
    days and campaigns, and still follow a category that grows or shrinks.
    """
    first, last = date_bounds(purchases).first()
    if last is None:
        weeks = 1
    else:
        weeks = max(1, min(weeks, ((last - first).days + 1) // 7))
    latest = F.lit(last).cast("date")
    daily = purchases.groupBy("category", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(money_sum(F.col("final_price")), F.lit(0)).alias("gmv"))
    spelled = daily.join(category_spellings(purchases), "category", "left").withColumn(
        "category", F.coalesce("spelling", "category"))
    recent = F.col("order_date") > F.date_sub(latest, 7 * weeks)

    def by_weekday(total: str) -> Column:
        sums = (F.sum(F.when(recent & (F.weekday("order_date") == day), F.col(total))) for day in range(7))
        return F.array(*(F.greatest(F.coalesce(s.cast("double"), F.lit(0.0)) / weeks, F.lit(0.0)) for s in sums))

    days = F.sequence(F.date_add(latest, 1), F.date_add(latest, horizon))
    return (spelled.groupBy("category").agg(by_weekday("orders").alias("orders"), by_weekday("gmv").alias("gmv"))
            .select("category", F.explode(days).alias("order_date"), "orders", "gmv")
            .select("category", "order_date", F.get("orders", F.weekday("order_date")).alias("orders"),
                    F.get("gmv", F.weekday("order_date")).alias("gmv")))

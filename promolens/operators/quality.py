"""Checks of order prices: against the pricing rule and against earlier prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.money import discount_amount, ratio, reprice


def reprice_orders(purchases: DataFrame) -> DataFrame:
    """Each order with the price the pricing rule gives: list price times
    ``(100 - percent) / 100``, rounded to the cent with halves away from
    zero.  Out-of-range percents are applied as they are."""
    return purchases.select(
        "order_id", "original_price", "discount_percent", "final_price",
        reprice(F.col("original_price"), F.col("discount_percent")).alias("repriced_price"))


def reprice_check(purchases: DataFrame) -> DataFrame:
    """Orders whose paid price disagrees with the pricing rule, with the
    difference paid minus expected.  Rows missing a price or the percent
    are not judged."""
    repriced = reprice_orders(purchases)
    return (repriced
            .where(F.col("original_price").isNotNull() & F.col("discount_percent").isNotNull()
                   & F.col("final_price").isNotNull()
                   & (F.col("final_price") != F.col("repriced_price")))
            .withColumn("difference", F.col("final_price") - F.col("repriced_price")))


def genuine_discounts(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Each discounted order with the lowest price its product had in the ``days`` days before.

    ``genuine`` is null where the product did not sell in that time.  Only the lowest price per
    product and day is compared over time; orders then look up their own day, which also
    spreads a product that sells far more than others.
    """
    before = Window.partitionBy("product_id").orderBy(F.unix_date("order_date")).rangeBetween(-days, -1)
    lowest = (purchases.groupBy("product_id", "order_date").agg(F.min("final_price").alias("low"))
              .select("product_id", "order_date", F.min("low").over(before).alias("lowest_before")))
    final, reference = F.col("final_price"), F.col("lowest_before")
    return (purchases.where("final_price < original_price").join(lowest, ["product_id", "order_date"])
            .select("order_id", "product_id", "order_date", "campaign_id", "original_price", "final_price", "lowest_before",
                    (ratio(discount_amount(F.col("original_price"), final), F.col("original_price")) * 100).alias("claimed_pct"),
                    (ratio(discount_amount(reference, final), reference) * 100).alias("real_pct"),
                    (final < reference).alias("genuine")))

"""Keeping the orders table current and clean: feed merges, category spellings, daily totals."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.brackets import UNKNOWN, discount_bracket_lenient
from promolens.functions.money import discount_amount, money_sum
from promolens.functions.text import EDGE_SPACE
from promolens.operators.filters import Filters, apply_filters
from promolens.operators.reports import kpis_from_totals, metrics_from_totals
from promolens.schema import PURCHASE_COLUMNS
from promolens.sources.feed import REASON
from promolens.sources.parquet import staged

GMV_TYPE, COST_TYPE = "decimal(22,2)", "decimal(23,2)"


def newest_feed_orders(parsed: DataFrame) -> DataFrame:
    """One order per readable order id of a parsed feed: that of its newest line.

    The line loaded last wins; ties go to the last source file, then to the line whose
    landed fields come last, so the result does not depend on the order of the lines.
    """
    age = F.struct("raw_ingested_at", "raw_source_file", *(f"raw_{c}" for c in PURCHASE_COLUMNS))
    newest = (parsed.where(F.col(REASON).isNull())
              .groupBy("order_id").agg(F.max_by(F.struct(*PURCHASE_COLUMNS), age).alias("order")))
    return newest.select("order.*")


def replaced_ids(purchases: DataFrame, newest: DataFrame) -> DataFrame:
    """Ids of orders that ``newest`` replaces.

    Only ids are shuffled to find them.  They are few beside the orders, so the joins that
    use them need not move the orders where Spark can broadcast them.
    """
    return staged(newest.select("order_id").join(purchases.select("order_id"), "order_id", "left_semi"),
                  "replaced_orders")


def merge_feed(purchases: DataFrame, newest: DataFrame) -> DataFrame:
    """``purchases`` with every row of an order in ``newest`` replaced by that order.

    Orders that ``newest`` lacks keep all their rows, repeats included.  Merging the same
    lines again changes nothing.
    """
    kept = purchases.join(replaced_ids(purchases, newest), "order_id", "left_anti")
    return kept.select(PURCHASE_COLUMNS).unionByName(newest.select(PURCHASE_COLUMNS))


def restated_days(purchases: DataFrame, newest: DataFrame) -> DataFrame:
    """Days whose orders a merge of ``newest`` changes, with their figures before and after.

    Only replaced and new orders are compared; a day's other orders enter through its totals.
    """
    before = purchases.join(replaced_ids(purchases, newest), "order_id", "left_semi")
    sides = (before.select(*PURCHASE_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new"))
             .unionByName(newest.select(*PURCHASE_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))))
    rows = sides.groupBy(PURCHASE_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    cents = F.coalesce((F.col("final_price") * 100).cast("bigint"), F.lit(0))
    orders = rows.groupBy("order_date", "order_id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs"),
        F.sum(cents * (F.col("new") - F.col("old"))).alias("cents"))
    count = lambda condition: F.count(F.when(condition, True))
    had, has = F.col("old") > 0, F.col("new") > 0
    days = (orders.groupBy("order_date")
            .agg(F.sum(F.col("new") - F.col("old")).alias("more"), F.sum("cents").alias("cents"),
                 count(has & ~had).alias("added_orders"), count(had & ~has).alias("removed_orders"),
                 count(had & has & F.col("differs")).alias("changed_orders"), F.max("differs").alias("differs"))
            .where("differs"))
    totals = purchases.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"),
                                                 money_sum(F.col("final_price")).alias("gmv"))
    rows_before, gmv_before = F.coalesce("rows", F.lit(0)), F.coalesce("gmv", F.lit(0)).cast(GMV_TYPE)
    return days.join(totals, "order_date", "left").select(
        "order_date", rows_before.alias("orders_before"), (rows_before + F.col("more")).alias("orders_after"),
        gmv_before.alias("gmv_before"), (gmv_before + F.col("cents").cast("decimal(20,0)") * F.expr("0.01BD")).cast(GMV_TYPE).alias("gmv_after"),
        "added_orders", "removed_orders", "changed_orders")


def _accented_capitals() -> tuple[str, str]:
    """Latin capitals with accents, and the same letters without."""
    pairs = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and letter.isascii() and letter.isupper() and all(map(unicodedata.combining, marks)):
            pairs[chr(code)] = letter
    return "".join(pairs), "".join(pairs.values())


def spelling_key(text: Column) -> Column:
    """Equal for texts that differ only in case, accents on Latin letters, white space or ``&amp;``."""
    capitals = F.upper(F.lower(text))
    plain = F.translate(capitals, *_accented_capitals())
    plain = F.regexp_replace(plain, r"(?<=[A-Z])[̀-ͯ]+", "")
    spaced = F.regexp_replace(F.replace(plain, F.lit("&AMP;"), F.lit("&")), f"[{EDGE_SPACE}]+", " ")
    return F.trim(spaced)


def category_spellings(purchases: DataFrame) -> DataFrame:
    """(category, spelling) of each category text that most orders of its category spell otherwise.

    Ties go to the spelling first by code point.
    """
    texts = (purchases.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("key", spelling_key(F.col("category"))))
    usual = texts.groupBy("key").agg(F.min(F.struct(-F.col("n"), "category")).getField("category").alias("spelling"))
    return texts.join(usual, "key").where("category <> spelling").select("category", "spelling")


def with_usual_categories(purchases: DataFrame) -> DataFrame:
    """``purchases`` with one spelling for each category.

    The spellings to change are stored first: Spark then knows how few they are and
    broadcasts them, instead of sending all orders of a category to one task.
    """
    changed = staged(category_spellings(purchases), "category_spellings")
    others = [F.col(c) for c in purchases.columns if c != "category"]
    spelled = purchases.join(changed, "category", "left").select(
        *others, F.coalesce("spelling", "category").alias("category"))
    return spelled.select(purchases.columns)


def curated_orders(purchases: DataFrame) -> DataFrame:
    """Different order rows under usual category spellings; ``conflicting`` marks ids with several."""
    rows = with_usual_categories(purchases.select(PURCHASE_COLUMNS)).distinct()
    several = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    return rows.join(several, "order_id", "left").select(
        *PURCHASE_COLUMNS, F.col("versions").isNotNull().alias("conflicting"))


def daily_sales_rollup(purchases: DataFrame) -> DataFrame:
    """Additive totals per day, category text, campaign and discount bracket."""
    return (purchases
            .groupBy("order_date", "category", "campaign_id",
                     discount_bracket_lenient(F.col("discount_percent")).alias("discount_bracket"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count("final_price").alias("priced_orders"),
                 money_sum(F.col("final_price")).alias("gmv"), money_sum(F.col("original_price")).alias("original"),
                 money_sum(discount_amount(F.col("original_price"), F.col("final_price")), COST_TYPE)
                 .alias("discount_cost")))


def updated_rollup(rollup: DataFrame, orders: DataFrame, days: DataFrame) -> DataFrame:
    """``rollup`` with the rows of ``days`` (order_date) computed anew from ``orders``."""
    days = days.select("order_date")
    return (rollup.join(days, "order_date", "left_anti").select(rollup.columns)
            .unionByName(daily_sales_rollup(orders.join(days, "order_date", "left_semi"))))


def _rollup_totals(rollup: DataFrame, filters: Filters | None) -> DataFrame:
    kept = apply_filters(rollup, filters) if filters else rollup
    plain = F.when(F.col("discount_bracket") == UNKNOWN, "31-50%").otherwise(F.col("discount_bracket"))
    return (kept.groupBy(plain.alias("discount_bracket"))
            .agg(F.sum("orders").alias("rows"), F.sum("priced_orders").alias("final_prices"),
                 *(F.sum(c).cast(t).alias(c) for c, t in
                   (("gmv", GMV_TYPE), ("original", GMV_TYPE), ("discount_cost", COST_TYPE)))))


def bracket_metrics_of_rollup(rollup: DataFrame, filters: Filters | None = None) -> DataFrame:
    """``reports.bracket_metrics`` of the orders that pass ``filters``, from their daily totals."""
    return metrics_from_totals(_rollup_totals(rollup, filters), "rows")


def kpis_of_rollup(rollup: DataFrame, filters: Filters | None = None) -> DataFrame:
    """``reports.kpis`` of the orders that pass ``filters``, from their daily totals."""
    return kpis_from_totals(_rollup_totals(rollup, filters))

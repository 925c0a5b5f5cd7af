"""Jobs that keep the orders table current: feed merge, cleaning and the daily summary.

    python -m promolens.plans.curation --orders /serving/orders --feed /landing/purchase_feed.parquet \\
        --quarantine /serving/quarantine --rollup /serving/daily_sales [--initial /data/shop]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import curation
from promolens.plans.feed import PARSED_FEED_SQL
from promolens.schema import PURCHASE_COLUMNS, PURCHASE_FEED, PURCHASES, conform
from promolens.session import build_session, run_dir
from promolens.sources import tables as src
from promolens.sources.feed import parse_feed, quarantined_lines
from promolens.sources.parquet import staged
from promolens.sources.versions import publish, read_published

_COLUMNS = ", ".join(PURCHASE_COLUMNS)
_NEWEST = f"""
SELECT {', '.join(f'p_{c} AS {c}' for c in PURCHASE_COLUMNS)}
FROM ({PARSED_FEED_SQL}) f WHERE p_order_id IS NOT NULL AND p_order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p_order_id ORDER BY ingested_at DESC, source_file DESC,
                           {', '.join(f'f.{c} DESC NULLS LAST' for c in PURCHASE_COLUMNS)}) = 1"""

MERGE_PURCHASE_FEED_SQL = f"""
WITH newest AS ({_NEWEST})
SELECT {_COLUMNS} FROM newest
UNION ALL SELECT {_COLUMNS} FROM purchases WHERE order_id NOT IN (SELECT order_id FROM newest)"""

_KEY = ("trim(regexp_replace(replace(strip_accents(lower(category)), '&amp;', '&'), "
        "'[\\s\\x{00A0}\\x{0085}\\x{2000}-\\x{200A}\\x{202F}\\x{3000}]+', ' ', 'g'))")
CURATED_ORDERS_SQL = f"""
WITH texts AS (SELECT category, {_KEY} AS key, count(*) AS n FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT key, arg_min(category, (-n, category)) AS spelling FROM texts GROUP BY key),
rows AS (SELECT DISTINCT order_id, customer_id, product_id, order_date, spelling AS category, original_price,
                discount_percent, final_price, campaign_id
         FROM purchases p LEFT JOIN texts t ON p.category = t.category LEFT JOIN usual u ON t.key = u.key)
SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS conflicting FROM rows"""

DAILY_SALES_ROLLUP_SQL = """
SELECT order_date, category, campaign_id,
       CASE WHEN discount_percent IS NULL THEN 'Unknown' WHEN discount_percent = 0 THEN '0%'
            WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%' WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%'
            WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%' ELSE '31-50%' END AS discount_bracket,
       count(*) AS orders, count(final_price) AS priced_orders, sum(final_price) AS gmv,
       sum(original_price) AS original, sum(original_price - final_price) AS discount_cost
FROM purchases GROUP BY ALL"""

RESTATED_DAYS_SQL = f"""
WITH merged AS ({MERGE_PURCHASE_FEED_SQL}),
sides AS (SELECT *, 1 AS old, 0 AS new FROM purchases UNION ALL SELECT *, 0, 1 FROM merged),
rows AS (SELECT {_COLUMNS}, sum(old) AS old, sum(new) AS new FROM sides GROUP BY ALL),
orders AS (SELECT order_date, order_id, sum(old) AS old, sum(new) AS new, bool_or(old <> new) AS differs,
                  coalesce(sum(final_price * old), 0) AS gmv_old, coalesce(sum(final_price * new), 0) AS gmv_new
           FROM rows GROUP BY ALL)
SELECT order_date, sum(old)::BIGINT AS orders_before, sum(new)::BIGINT AS orders_after, sum(gmv_old) AS gmv_before,
       sum(gmv_new) AS gmv_after, count(*) FILTER (new > 0 AND old = 0) AS added_orders,
       count(*) FILTER (old > 0 AND new = 0) AS removed_orders,
       count(*) FILTER (old > 0 AND new > 0 AND differs) AS changed_orders
FROM orders GROUP BY order_date HAVING bool_or(differs)"""


def merge_feed_into(purchases: DataFrame, feed: DataFrame, orders_path: str, quarantine_path: str,
                    rollup_path: str | None = None) -> DataFrame:
    """Publish ``purchases`` merged with the landed ``feed`` as the newest orders table.

    Unreadable lines are published apart, unchanged and with a reason.  With ``rollup_path``,
    the stored daily totals follow, computed anew for the changed days only.  Nothing
    that readers see is overwritten, so a stopped run is simply run again.
    """
    spark = purchases.sparkSession
    parsed = staged(parse_feed(feed), "parsed_feed")
    newest = staged(curation.newest_feed_orders(parsed), "newest_orders")
    publish(quarantined_lines(parsed), quarantine_path)
    orders = curation.merge_feed(purchases, newest)
    if rollup_path is None:
        return publish(orders, orders_path)
    days = staged(curation.restated_days(purchases, newest), "restated_days")
    try:
        rollup = read_published(spark, rollup_path)
    except FileNotFoundError:
        rollup = curation.daily_sales_rollup(purchases)
    # The totals go first: if the run stops between the two, the next one finds the same days.
    publish(curation.updated_rollup(rollup, orders, days), rollup_path)
    return publish(orders, orders_path)


def merge_purchase_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The orders with the landed feed merged in, as published to a new folder."""
    out = run_dir(spark, "merge_purchase_feed")
    return merge_feed_into(src.purchases(spark, tables), src.purchase_feed(spark, tables),
                           f"{out}/orders", f"{out}/quarantine")


def curated_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned orders, published as a table in a new folder."""
    return publish(curation.curated_orders(src.purchases(spark, tables)), run_dir(spark, "curated_orders"))


def daily_sales_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals that answer any dashboard filter, published as a table in a new folder."""
    return publish(curation.daily_sales_rollup(src.purchases(spark, tables)), run_dir(spark, "daily_sales_rollup"))


def restated_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days that merging the landed feed changes; their stored totals are brought in line."""
    purchases, feed = src.purchases(spark, tables), src.purchase_feed(spark, tables)
    newest = staged(curation.newest_feed_orders(parse_feed(feed)), "newest_orders")
    days = staged(curation.restated_days(purchases, newest), "restated_days")
    rollup = publish(curation.daily_sales_rollup(purchases), run_dir(spark, "restated_rollup"))
    publish(curation.updated_rollup(rollup, curation.merge_feed(purchases, newest), days),
            run_dir(spark, "restated_rollup"))
    return days


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Merge landed order lines into the published orders table")
    parser.add_argument("--orders", required=True, help="published orders table")
    parser.add_argument("--feed", required=True, help="Parquet file or folder with the landed lines")
    parser.add_argument("--quarantine", required=True, help="published table of unreadable lines")
    parser.add_argument("--rollup", help="published daily totals to keep in line")
    parser.add_argument("--initial", help="tables folder to start from while --orders has no version")
    args = parser.parse_args(argv)
    spark = build_session("promolens-merge")
    try:
        purchases = conform(read_published(spark, args.orders), PURCHASES)
    except FileNotFoundError:
        if not args.initial:
            raise
        purchases = src.purchases(spark, args.initial)
    feed = conform(spark.read.parquet(args.feed), PURCHASE_FEED)
    merged = merge_feed_into(purchases, feed, args.orders, args.quarantine, args.rollup)
    print(f"orders: {merged.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

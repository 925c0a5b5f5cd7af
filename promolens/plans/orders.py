"""Order reports: brackets, KPIs, categories, histograms and filter choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.display import fixed_text, grouped_whole, roi_text
from promolens.operators import filters, quality, reports
from promolens.plans.state import EXAMPLE_CATEGORIES, KNOWN_CAMPAIGNS_SQL, campaign_choices, sql_list
from promolens.sources import tables as src

# Plain bracket rule of a whole-percent column, as SQL.
BRACKET_OF_PERCENT = """CASE WHEN discount_percent = 0 THEN '0%'
     WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%'
     WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%'
     WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%'
     ELSE '31-50%' END"""

# Lenient rule: a null percent is Unknown.
LENIENT_BRACKET_OF_PERCENT = f"""CASE WHEN discount_percent IS NULL THEN 'Unknown'
     ELSE {BRACKET_OF_PERCENT} END"""


def _bracket_metrics_sql(bracket: str, orders: str) -> str:
    return f"""
WITH t AS (
  SELECT {bracket} AS discount_bracket, {orders} AS orders,
         sum(final_price) AS gmv, sum(original_price) AS original,
         sum(original_price - final_price) AS discount_cost
  FROM purchases GROUP BY 1)
SELECT discount_bracket, orders, gmv, original, discount_cost,
       discount_cost::DOUBLE / NULLIF(orders, 0) AS discount_per_order,
       gmv::DOUBLE / NULLIF(orders, 0) AS gmv_per_order,
       CASE WHEN discount_cost <> 0 THEN
         (gmv::DOUBLE / NULLIF(orders, 0) - discount_cost::DOUBLE / NULLIF(orders, 0))
         / (discount_cost::DOUBLE / NULLIF(orders, 0)) END AS roi_proxy
FROM t"""


BRACKET_METRICS_SQL = _bracket_metrics_sql(BRACKET_OF_PERCENT, "count(*)")
BRACKET_METRICS_LENIENT_SQL = _bracket_metrics_sql(LENIENT_BRACKET_OF_PERCENT, "count(order_id)")

KPIS_SQL = """
SELECT count(*) AS orders,
       coalesce(sum(final_price), 0) AS gmv,
       sum(final_price)::DOUBLE / NULLIF(count(final_price), 0) AS aov,
       CASE WHEN sum(original_price) > 0
            THEN 100.0 * (1.0 - coalesce(sum(final_price), 0)::DOUBLE / sum(original_price)::DOUBLE)
            ELSE 0.0 END AS avg_discount_pct
FROM purchases"""

BRACKET_SUMMARY_SQL = f"""
SELECT {BRACKET_OF_PERCENT} AS discount_bracket, count(*) AS orders, sum(final_price) AS gmv,
       sum(final_price)::DOUBLE / NULLIF(count(final_price), 0) AS aov
FROM purchases GROUP BY 1 ORDER BY 1"""

BRACKET_ROI_SQL = f"""
WITH t AS (
  SELECT {BRACKET_OF_PERCENT} AS bracket, count(*) AS orders,
         sum(final_price)::DOUBLE / NULLIF(count(final_price), 0) AS gmv_per_order,
         sum(original_price - final_price)::DOUBLE
           / NULLIF(count(original_price - final_price), 0) AS discount_per_order
  FROM purchases GROUP BY 1)
SELECT bracket, orders, gmv_per_order, discount_per_order,
       CASE WHEN discount_per_order <> 0
            THEN (gmv_per_order - discount_per_order) / discount_per_order END AS roi_proxy
FROM t ORDER BY 1"""

BEST_BRACKET_SQL = f"""
SELECT discount_bracket, roi_proxy, orders FROM ({BRACKET_METRICS_SQL}) m
WHERE roi_proxy IS NOT NULL ORDER BY roi_proxy DESC, discount_bracket LIMIT 1"""

BEST_BRACKET_INFINITE_ZERO_SQL = f"""
WITH r AS (
  SELECT discount_bracket, orders,
         CASE WHEN discount_cost = 0 THEN
                CASE WHEN gmv_per_order > 0 THEN 'Infinity'::DOUBLE
                     WHEN gmv_per_order < 0 THEN '-Infinity'::DOUBLE END
              ELSE roi_proxy END AS roi_proxy
  FROM ({BRACKET_METRICS_LENIENT_SQL}) m)
SELECT discount_bracket, roi_proxy, orders FROM r
WHERE roi_proxy IS NOT NULL ORDER BY roi_proxy DESC, discount_bracket LIMIT 1"""

ROUNDED_BRACKET_METRICS_SQL = f"""
SELECT discount_bracket, orders, gmv, original, discount_cost,
       round_even(discount_per_order, 2) AS discount_per_order,
       round_even(gmv_per_order, 2) AS gmv_per_order,
       round_even(roi_proxy, 2) AS roi_proxy
FROM ({BRACKET_METRICS_SQL}) m"""

CATEGORY_GMV_SQL = """
SELECT category, count(*) AS orders, sum(final_price) AS gmv
FROM purchases WHERE discount_percent BETWEEN 11 AND 20
GROUP BY category ORDER BY gmv DESC NULLS LAST"""

DISCOUNT_HISTOGRAM_SQL = """
SELECT discount_percent, count(*) AS orders FROM purchases GROUP BY 1 ORDER BY 1"""

DATE_BOUNDS_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM purchases"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM purchases WHERE category IS NOT NULL ORDER BY 1"""

CAMPAIGN_IDS_FROM_ORDERS_SQL = """
SELECT DISTINCT campaign_id FROM purchases WHERE campaign_id IS NOT NULL ORDER BY 1"""

ORDERS_WITH_BRACKET_SQL = f"""
SELECT *, {BRACKET_OF_PERCENT} AS discount_bracket,
       original_price - final_price AS discount_amount
FROM purchases"""

DISCOUNT_RANGE_ORDERS_SQL = """
SELECT * FROM purchases WHERE discount_percent BETWEEN 11 AND 20"""

FILTER_BY_DATES_SQL = """
SELECT * FROM purchases
WHERE order_date BETWEEN (SELECT min(order_date) FROM purchases)
                     AND (SELECT max(order_date) FROM purchases)"""

FILTER_BY_CATEGORIES_SQL = f"""
SELECT * FROM purchases WHERE category IN ({sql_list(EXAMPLE_CATEGORIES)})"""

FILTER_BY_CAMPAIGNS_SQL = f"""
SELECT * FROM purchases
WHERE campaign_id IN {KNOWN_CAMPAIGNS_SQL} OR campaign_id IS NULL"""

FILTER_BY_CAMPAIGNS_STRICT_SQL = f"""
SELECT * FROM purchases WHERE campaign_id IN {KNOWN_CAMPAIGNS_SQL}"""

REPRICE_ORDERS_SQL = """
SELECT order_id, original_price, discount_percent, final_price,
       round(original_price * (100 - discount_percent) * 0.01, 2)::DECIMAL(12,2)
         AS repriced_price
FROM purchases"""

REPRICE_CHECK_SQL = f"""
SELECT *, final_price - repriced_price AS difference FROM ({REPRICE_ORDERS_SQL}) r
WHERE original_price IS NOT NULL AND discount_percent IS NOT NULL
  AND final_price IS NOT NULL AND final_price <> repriced_price"""



def bracket_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return reports.bracket_metrics(src.purchases(spark, tables))


def bracket_metrics_lenient(spark: SparkSession, tables: str) -> DataFrame:
    return reports.bracket_metrics_lenient(src.purchases(spark, tables))


def rounded_bracket_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rounded_bracket_metrics(src.purchases(spark, tables))


def kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.kpis(src.purchases(spark, tables))


def formatted_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The four KPI tiles as display text."""
    k = reports.kpis(src.purchases(spark, tables))
    return k.select(
        F.format_number(F.col("orders"), 0).alias("orders_text"),
        grouped_whole(F.col("gmv")).alias("gmv_text"),
        grouped_whole(F.col("aov")).alias("aov_text"),
        F.concat(fixed_text(F.col("avg_discount_pct"), 1), F.lit("%")).alias("avg_discount_text"))


def formatted_best_bracket(spark: SparkSession, tables: str) -> DataFrame:
    """The main dashboard's best-bracket banner as display text: the
    bracket, its ROI proxy with two decimals and ``x`` (``infx`` when the
    bracket cost nothing) and its order count."""
    best = reports.best_bracket_infinite_zero(reports.bracket_metrics_lenient(src.purchases(spark, tables)))
    return best.select("discount_bracket", roi_text(F.col("roi_proxy")).alias("roi_text"),
                       F.col("orders").cast("string").alias("orders_text"))


def bracket_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.bracket_summary(src.purchases(spark, tables))


def bracket_roi(spark: SparkSession, tables: str) -> DataFrame:
    return reports.bracket_roi(src.purchases(spark, tables))


def best_bracket(spark: SparkSession, tables: str) -> DataFrame:
    return reports.best_bracket(reports.bracket_metrics(src.purchases(spark, tables)))


def best_bracket_infinite_zero(spark: SparkSession, tables: str) -> DataFrame:
    return reports.best_bracket_infinite_zero(
        reports.bracket_metrics_lenient(src.purchases(spark, tables)))


def category_gmv(spark: SparkSession, tables: str) -> DataFrame:
    return reports.category_gmv(src.purchases(spark, tables))


def discount_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return reports.discount_histogram(src.purchases(spark, tables))


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return reports.date_bounds(src.purchases(spark, tables))


def distinct_categories(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_categories(src.purchases(spark, tables))


def campaign_ids_from_orders(spark: SparkSession, tables: str) -> DataFrame:
    return reports.campaign_ids_from_orders(src.purchases(spark, tables))


def orders_with_bracket(spark: SparkSession, tables: str) -> DataFrame:
    return reports.with_bracket(src.purchases(spark, tables))


def discount_range_orders(spark: SparkSession, tables: str) -> DataFrame:
    return filters.filter_discount(src.purchases(spark, tables), 11, 20)


def filter_by_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Default range: the earliest to the latest order date, which keeps
    every order that has a date."""
    return filters.filter_dates(src.purchases(spark, tables))


def filter_by_categories(spark: SparkSession, tables: str) -> DataFrame:
    return filters.filter_categories(src.purchases(spark, tables), EXAMPLE_CATEGORIES)


def filter_by_campaigns(spark: SparkSession, tables: str) -> DataFrame:
    """The main dashboard's default selection: every known campaign, plus
    orders without one."""
    return filters.filter_campaigns(src.purchases(spark, tables), campaign_choices(spark, tables))


def filter_by_campaigns_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Orders of any known campaign."""
    return filters.filter_campaigns_strict(src.purchases(spark, tables), campaign_choices(spark, tables))


def reprice_orders(spark: SparkSession, tables: str) -> DataFrame:
    return quality.reprice_orders(src.purchases(spark, tables))


def reprice_check(spark: SparkSession, tables: str) -> DataFrame:
    return quality.reprice_check(src.purchases(spark, tables))

"""Reports on what discounts and campaigns change, beyond the revenue they come with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import curation, effects, odds
from promolens.plans.curation import CURATED_ORDERS_SQL
from promolens.sources import tables as src

# Plain bracket rule over purchases.
_BRACKET = """CASE WHEN discount_percent = 0 THEN '0%' WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%'
  WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%' WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%'
  ELSE '31-50%' END"""

CAMPAIGN_UPLIFT_SQL = """
WITH bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchases),
periods AS (SELECT campaign_id, start_date AS s, end_date AS e, end_date - start_date + 1 AS days
            FROM campaigns WHERE start_date <= end_date),
counted AS (
  SELECT r.campaign_id, days, s, e, lo, hi,
         count(*) FILTER (order_date BETWEEN s AND e) AS orders_during,
         count(*) FILTER (order_date BETWEEN s - days::INT AND s - 1) AS orders_before,
         coalesce(sum(final_price) FILTER (order_date BETWEEN s AND e), 0) AS gmv_during,
         coalesce(sum(final_price) FILTER (order_date BETWEEN s - days::INT AND s - 1), 0) AS gmv_before
  FROM periods r LEFT JOIN purchases ON true CROSS JOIN bounds GROUP BY ALL)
SELECT campaign_id, d AS days_during, b AS days_before, orders_during, orders_before, gmv_during, gmv_before,
       orders_during / nullif(d, 0) / nullif(orders_before / nullif(b, 0), 0) - 1 AS orders_uplift,
       gmv_during::DOUBLE / nullif(d, 0) / nullif(gmv_before::DOUBLE / nullif(b, 0), 0) - 1 AS gmv_uplift
FROM (SELECT *, greatest(least(e, hi) - greatest(s, lo) + 1, 0)::INT AS d,
             greatest(least(s - 1, hi) - greatest(s - days::INT, lo) + 1, 0)::INT AS b FROM counted) c"""

RETENTION_BY_FIRST_DISCOUNT_SQL = """
WITH firsts AS (SELECT customer_id, min(order_date) AS day FROM purchases GROUP BY 1),
known AS (
  SELECT f.customer_id, f.day, max(p.discount_percent) AS pct FROM firsts f JOIN purchases p
    ON p.customer_id = f.customer_id AND p.order_date = f.day
  WHERE f.day + 90 <= (SELECT max(order_date) FROM purchases) GROUP BY ALL),
later AS (
  SELECT k.customer_id, count(DISTINCT order_id) AS orders, sum(final_price) AS gmv FROM known k JOIN purchases p
    ON p.customer_id = k.customer_id AND p.order_date BETWEEN k.day + 1 AND k.day + 90 GROUP BY ALL)
SELECT CASE WHEN pct IS NULL THEN 'Unknown' WHEN pct = 0 THEN '0%' WHEN pct BETWEEN 1 AND 10 THEN '1-10%'
            WHEN pct BETWEEN 11 AND 20 THEN '11-20%' WHEN pct BETWEEN 21 AND 30 THEN '21-30%' ELSE '31-50%' END AS discount_bracket,
       count(*) AS customers, count(l.orders) AS returned, count(l.orders) / count(*) AS return_rate,
       coalesce(sum(l.orders), 0)::BIGINT AS later_orders, coalesce(sum(l.gmv), 0) AS later_gmv
FROM known k LEFT JOIN later l ON k.customer_id = l.customer_id GROUP BY 1"""

PRICE_ELASTICITY_SQL = f"""
WITH cells AS (
  SELECT category, product_id, date_trunc('week', order_date) AS week, ln(count(*)) AS y,
         ln(sum(final_price)::DOUBLE / sum(original_price)::DOUBLE) AS x
  FROM ({CURATED_ORDERS_SQL}) o WHERE original_price > 0 AND final_price > 0 GROUP BY 1, 2, 3),
centred AS (SELECT *, x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy FROM cells
            WINDOW p AS (PARTITION BY category, product_id))
SELECT category, count(DISTINCT product_id) AS products, count(*) AS cells,
       CASE WHEN sum(dx * dx) > 1e-20 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY category"""

MARGIN_CURVE_SQL = """
SELECT discount_percent, count(*) AS orders, sum(final_price) AS revenue, sum(original_price) * 0.75 AS cost,
       sum(final_price) - sum(original_price) * 0.75 AS gross_margin,
       100 * (sum(final_price) - sum(original_price) * 0.75)::DOUBLE / nullif(sum(final_price), 0)::DOUBLE AS margin_pct,
       CASE WHEN sum(final_price) > sum(original_price) * 0.75 THEN
         (sum(original_price) * 0.25)::DOUBLE / (sum(final_price) - sum(original_price) * 0.75)::DOUBLE - 1 END
         AS break_even_uplift
FROM purchases WHERE original_price IS NOT NULL AND final_price IS NOT NULL GROUP BY discount_percent"""

INCREMENTAL_ROI_SQL = f"""
WITH rates AS (
  SELECT campaign_id, discount_bracket, sum(conversions)::DOUBLE / nullif(sum(impressions), 0) AS cr
  FROM exposures WHERE discount_bracket IS NOT NULL GROUP BY 1, 2),
paid AS (
  SELECT campaign_id, {_BRACKET} AS discount_bracket, sum(final_price)::DOUBLE / count(*) AS gpo,
         sum(original_price - final_price)::DOUBLE / count(*) AS dpo FROM purchases GROUP BY 1, 2)
SELECT *, (incremental_gmv - discount_spent) / nullif(discount_spent, 0) AS incremental_roi FROM (
  SELECT r.campaign_id, r.discount_bracket, r.cr, z.cr AS baseline_cr, r.cr / nullif(z.cr, 0) - 1 AS lift,
         p.gpo AS gmv_per_order, p.dpo AS discount_per_order, r.cr * p.gpo - z.cr * g.gpo AS incremental_gmv,
         r.cr * p.dpo AS discount_spent
  FROM rates r LEFT JOIN rates z ON z.campaign_id = r.campaign_id AND z.discount_bracket = '0%'
  LEFT JOIN paid p ON p.campaign_id = r.campaign_id AND p.discount_bracket = r.discount_bracket
  LEFT JOIN paid g ON g.campaign_id = r.campaign_id AND g.discount_bracket = '0%'
  WHERE r.discount_bracket <> '0%') t"""

RECOMMENDED_DISCOUNT_SQL = f"""
WITH types AS (SELECT campaign_id, lower(trim(campaign_type, ' ' || chr(160) || chr(9))) AS campaign_type FROM campaigns),
shown AS (SELECT t.campaign_type, discount_bracket, coalesce(sum(conversions), 0)::DOUBLE / sum(impressions) AS cr
          FROM exposures JOIN types t USING (campaign_id) GROUP BY 1, 2 HAVING sum(impressions) > 0),
sold AS (SELECT campaign_type, {_BRACKET} AS discount_bracket,
                (sum(final_price) - sum(original_price) * 0.75)::DOUBLE / count(*) AS margin_per_order
         FROM purchases JOIN types USING (campaign_id)
         WHERE original_price IS NOT NULL AND final_price IS NOT NULL GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY campaign_type ORDER BY expected_margin DESC)::INT AS position
FROM (SELECT campaign_type, discount_bracket, cr, margin_per_order, 1000 * cr * margin_per_order AS expected_margin
      FROM shown JOIN sold USING (campaign_type, discount_bracket)) t"""


def campaign_uplift(spark: SparkSession, tables: str) -> DataFrame:
    return effects.campaign_uplift(src.campaigns(spark, tables), src.purchases(spark, tables))


def retention_by_first_discount(spark: SparkSession, tables: str) -> DataFrame:
    return effects.retention_by_first_discount(src.purchases(spark, tables))


def price_elasticity(spark: SparkSession, tables: str) -> DataFrame:
    """Price elasticity per category over the cleaned orders."""
    return effects.price_elasticity(curation.curated_orders(src.purchases(spark, tables)))


def margin_curve(spark: SparkSession, tables: str) -> DataFrame:
    return effects.margin_curve(src.purchases(spark, tables))


def incremental_roi(spark: SparkSession, tables: str) -> DataFrame:
    return effects.incremental_roi(src.exposures(spark, tables), src.purchases(spark, tables))


def recommended_discount(spark: SparkSession, tables: str) -> DataFrame:
    return effects.recommended_discount(src.campaigns(spark, tables), src.exposures(spark, tables),
                                        src.purchases(spark, tables))


def campaign_adjusted_odds(spark: SparkSession, tables: str) -> DataFrame:
    return odds.campaign_adjusted_odds(src.exposures(spark, tables))

"""Campaign reports, lookups and date-based attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import campaigns as camp_ops
from promolens.operators import reports
from promolens.sources import tables as src

CAMPAIGN_METRICS_SQL = """
SELECT p.campaign_id, c.campaign_type, count(*) AS orders, sum(p.final_price) AS gmv,
       avg(p.discount_percent) AS avg_discount_pct
FROM purchases p LEFT JOIN campaigns c ON p.campaign_id = c.campaign_id
GROUP BY p.campaign_id, c.campaign_type"""

CAMPAIGN_REVENUE_SQL = """
WITH t AS (
  SELECT campaign_id, count(order_id) AS orders, sum(final_price) AS gmv,
         sum(discount_percent)::HUGEINT AS s, count(discount_percent)::HUGEINT AS n
  FROM purchases WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT c.campaign_id, c.campaign_type, c.start_date, c.end_date,
       coalesce(t.orders, 0) AS orders, t.gmv,
       CASE WHEN t.n > 0 THEN
         sign(t.s) * ((200 * abs(t.s) + t.n) // (2 * t.n))::DOUBLE / 100.0 END AS avg_discount_pct
FROM campaigns c LEFT JOIN t ON c.campaign_id = t.campaign_id
ORDER BY t.gmv DESC NULLS LAST"""

CAMPAIGN_GMV_SQL = """
SELECT campaign_id, sum(final_price) AS gmv, count(*) AS orders
FROM purchases GROUP BY campaign_id ORDER BY gmv DESC NULLS LAST"""

CAMPAIGN_IDS_FROM_CAMPAIGNS_SQL = """
SELECT DISTINCT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL ORDER BY 1"""

# Days each campaign with valid dates covers.
_CAMPAIGN_DAYS = """
SELECT campaign_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
FROM campaigns
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date"""

ACTIVE_CAMPAIGNS_BY_DAY_SQL = f"""
SELECT day, list_sort(list(DISTINCT campaign_id)) AS campaign_ids,
       count(DISTINCT campaign_id)::INTEGER AS active
FROM ({_CAMPAIGN_DAYS}) d GROUP BY day"""

ATTRIBUTE_CAMPAIGNS_SQL = f"""
WITH cal AS ({ACTIVE_CAMPAIGNS_BY_DAY_SQL})
SELECT p.order_id, p.order_date, p.campaign_id,
       CASE WHEN cal.active > 0 THEN
         cal.campaign_ids[(((p.order_id % cal.active) + cal.active) % cal.active)::INTEGER + 1]
       END AS attributed_campaign_id
FROM purchases p LEFT JOIN cal ON p.order_date = cal.day"""

ATTRIBUTED_CAMPAIGN_METRICS_SQL = f"""
WITH cal AS ({ACTIVE_CAMPAIGNS_BY_DAY_SQL}),
a AS (
  SELECT p.*, CASE WHEN cal.active > 0 THEN
           cal.campaign_ids[(((p.order_id % cal.active) + cal.active) % cal.active)::INTEGER + 1]
         END AS attributed
  FROM purchases p LEFT JOIN cal ON p.order_date = cal.day)
SELECT a.attributed AS campaign_id, c.campaign_type, count(*) AS orders,
       sum(a.final_price) AS gmv, avg(a.discount_percent) AS avg_discount_pct
FROM a LEFT JOIN campaigns c ON a.attributed = c.campaign_id
GROUP BY a.attributed, c.campaign_type"""

ORDERS_WITH_CAMPAIGN_SQL = """
SELECT p.*, c.campaign_type, c.start_date, c.end_date, c.name
FROM purchases p LEFT JOIN campaigns c ON p.campaign_id = c.campaign_id"""

CAMPAIGN_ORDERS_SQL = """
SELECT c.*, p.order_id, p.customer_id, p.product_id, p.order_date, p.category,
       p.original_price, p.discount_percent, p.final_price
FROM campaigns c LEFT JOIN purchases p ON c.campaign_id = p.campaign_id"""

ENRICH_EXPOSURES_SQL = """
SELECT e.campaign_id, c.campaign_type, e.discount_bracket, e.impressions, e.conversions,
       c.start_date, c.end_date
FROM exposures e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id"""

CAMPAIGN_NAMES_SQL = """
SELECT campaign_id,
       campaign_id::VARCHAR || '-' || campaign_type || '-' || strftime(start_date, '%b%Y')
         AS derived_name,
       (end_date - start_date)::INTEGER AS duration_days
FROM campaigns"""

CAMPAIGN_LABELS_SQL = """
SELECT campaign_id, coalesce(name, campaign_id::VARCHAR) AS label FROM campaigns"""

CAMPAIGN_DATE_PROBLEMS_SQL = """
SELECT campaign_id,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
            ELSE 'reversed_dates' END AS problem
FROM campaigns
WHERE start_date IS NULL OR end_date IS NULL OR end_date < start_date"""


def campaign_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return reports.campaign_metrics(src.purchases(spark, tables), src.campaigns(spark, tables))


def campaign_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return reports.campaign_revenue(src.campaigns(spark, tables), src.purchases(spark, tables))


def campaign_gmv(spark: SparkSession, tables: str) -> DataFrame:
    return reports.campaign_gmv(src.purchases(spark, tables))


def campaign_ids_from_campaigns(spark: SparkSession, tables: str) -> DataFrame:
    return reports.campaign_ids_from_campaigns(src.campaigns(spark, tables))


def active_campaigns_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.active_campaigns_by_day(src.campaigns(spark, tables))


def attribute_campaigns(spark: SparkSession, tables: str) -> DataFrame:
    return (camp_ops.attribute_campaigns(src.purchases(spark, tables), src.campaigns(spark, tables))
            .select("order_id", "order_date", "campaign_id", "attributed_campaign_id"))


def attributed_campaign_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.attributed_campaign_metrics(src.purchases(spark, tables),
                                                src.campaigns(spark, tables))


def orders_with_campaign(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.with_campaign(src.purchases(spark, tables), src.campaigns(spark, tables))


def campaign_orders(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.campaign_orders(src.campaigns(spark, tables), src.purchases(spark, tables))


def enrich_exposures(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.enrich_exposures(src.exposures(spark, tables), src.campaigns(spark, tables))


def campaign_names(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.campaign_names(src.campaigns(spark, tables))


def campaign_labels(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.campaign_labels(src.campaigns(spark, tables))


def campaign_date_problems(spark: SparkSession, tables: str) -> DataFrame:
    return camp_ops.campaign_date_problems(src.campaigns(spark, tables))

"""Reports for planning the next offer: customers to reach, products to bundle, sales to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import customers, forecast, quality
from promolens.sources import tables as src

CUSTOMER_SCORES_SQL = """
WITH rows AS (SELECT DISTINCT order_id, customer_id, product_id, order_date, category, original_price, discount_percent,
                              final_price, campaign_id FROM purchases),
c AS (SELECT customer_id, (SELECT max(order_date) FROM purchases) - max(order_date) AS recency_days,
             count(DISTINCT order_id) AS orders, coalesce(sum(final_price), 0) AS gmv,
             avg((discount_percent > 0)::INT) AS discounted_share FROM rows GROUP BY 1)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY gmv) - 1)) // count(*) OVER () AS value_score FROM c"""

BUNDLE_CANDIDATES_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM purchases),
sold AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM bought a JOIN bought b
            ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT a, b, x.n, y.n, p.n, p.n::DOUBLE * (SELECT count(DISTINCT customer_id) FROM purchases) / (x.n * y.n)
FROM pairs p JOIN sold x ON a = x.product_id JOIN sold y ON b = y.product_id"""

GENUINE_DISCOUNTS_SQL = """
WITH days AS (SELECT product_id, order_date, min(final_price) AS low FROM purchases GROUP BY 1, 2),
lowest AS (SELECT *, min(low) OVER (PARTITION BY product_id ORDER BY order_date
             RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS before FROM days)
SELECT order_id, p.product_id, p.order_date, campaign_id, original_price, final_price, before,
       100 * (original_price - final_price)::DOUBLE / nullif(original_price, 0)::DOUBLE,
       100 * (before - final_price)::DOUBLE / nullif(before, 0)::DOUBLE, final_price < before
FROM purchases p JOIN lowest l ON p.product_id = l.product_id AND p.order_date = l.order_date
WHERE final_price < original_price"""


def customer_scores(spark: SparkSession, tables: str) -> DataFrame:
    return customers.customer_scores(src.purchases(spark, tables))


def bundle_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return customers.bundle_candidates(src.purchases(spark, tables))


def sales_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.sales_forecast(src.purchases(spark, tables))


def genuine_discounts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.genuine_discounts(src.purchases(spark, tables))

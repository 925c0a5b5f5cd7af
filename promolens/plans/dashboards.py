"""Dashboard reports for one filter state, and the filtered-orders export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import dashboards as dash
from promolens.operators.filters import Filters, apply_filters, filter_exposures
from promolens.operators.reports import with_bracket
from promolens.plans.experiments import p_value_sql
from promolens.plans.orders import BRACKET_OF_PERCENT, LENIENT_BRACKET_OF_PERCENT
from promolens.plans.state import (EXAMPLE_CATEGORIES, EXAMPLE_END, EXAMPLE_START,
                                   KNOWN_CAMPAIGNS_SQL, campaign_choices, example_filters, sql_list)
from promolens.schema import EXPORTED_ORDERS
from promolens.session import run_dir
from promolens.sources import tables as src
from promolens.sources.csv import read_csv, write_csv


def export_filtered_orders_to(purchases: DataFrame, filters: Filters, path: str,
                              single_file: bool = False) -> DataFrame:
    """Write the kept orders with lenient bracket and discount amount as
    UTF-8 CSV (replacing an earlier export at ``path``) and return the rows
    as read back from it.

    The export is a folder of part files written in parallel, each with the
    header line; ``single_file=True`` funnels a small export through one
    task into one file.  No kept order gives one file holding the header.
    """
    kept = with_bracket(apply_filters(purchases, filters), lenient=True)
    write_csv(kept, path, single_file=single_file)
    return read_csv(kept.sparkSession, path, EXPORTED_ORDERS)


# The example filter state as a SQL predicate over purchases.
EXAMPLE_FILTER_PREDICATE = f"""order_date BETWEEN DATE '{EXAMPLE_START}' AND DATE '{EXAMPLE_END}'
  AND category IN ({sql_list(EXAMPLE_CATEGORIES)})
  AND (campaign_id IN {KNOWN_CAMPAIGNS_SQL} OR campaign_id IS NULL)"""

DASHBOARD_FILTERED_ORDERS_SQL = f"SELECT * FROM purchases WHERE {EXAMPLE_FILTER_PREDICATE}"

FILTERED_EXPOSURES_SQL = f"""
SELECT * FROM exposures WHERE campaign_id IN {KNOWN_CAMPAIGNS_SQL}"""

EXPORT_FILTERED_ORDERS_SQL = f"""
SELECT *, {LENIENT_BRACKET_OF_PERCENT} AS discount_bracket,
       original_price - final_price AS discount_amount
FROM purchases WHERE {EXAMPLE_FILTER_PREDICATE}"""


def _metrics_sql(bracket: str, orders: str, where: str) -> str:
    return f"""
SELECT discount_bracket, orders, gmv, original, discount_cost,
       discount_cost::DOUBLE / NULLIF(orders, 0) AS discount_per_order,
       gmv::DOUBLE / NULLIF(orders, 0) AS gmv_per_order,
       CASE WHEN discount_cost <> 0 THEN
         (gmv::DOUBLE / NULLIF(orders, 0) - discount_cost::DOUBLE / NULLIF(orders, 0))
         / (discount_cost::DOUBLE / NULLIF(orders, 0)) END AS roi_proxy
FROM (SELECT {bracket} AS discount_bracket, {orders} AS orders, sum(final_price) AS gmv,
             sum(original_price) AS original, sum(original_price - final_price) AS discount_cost
      FROM purchases WHERE {where} GROUP BY 1) t"""


FILTERED_BRACKET_METRICS_SQL = _metrics_sql(LENIENT_BRACKET_OF_PERCENT, "count(order_id)",
                                            EXAMPLE_FILTER_PREDICATE)


def _best_sql(metrics: str) -> str:
    return f"""
SELECT discount_bracket AS best_bracket, roi AS best_roi FROM (
  SELECT discount_bracket, CASE WHEN discount_cost = 0 THEN
           CASE WHEN gmv_per_order > 0 THEN 'Infinity'::DOUBLE
                WHEN gmv_per_order < 0 THEN '-Infinity'::DOUBLE END
         ELSE roi_proxy END AS roi
  FROM ({metrics}) m) r
WHERE roi IS NOT NULL ORDER BY roi DESC, discount_bracket LIMIT 1"""


def _ab_sql(where: str) -> str:
    pair = f"""
SELECT min(discount_bracket) AS a,
       coalesce(min(discount_bracket) FILTER (WHERE discount_bracket > (
                  SELECT min(discount_bracket) FROM exposures WHERE {where})),
                min(discount_bracket)) AS b
FROM exposures WHERE {where} AND discount_bracket IS NOT NULL"""
    return f"""
SELECT cr_a, cr_b, p_value, p_value < 0.05 AS significant FROM (
  SELECT *, {p_value_sql('z')} AS p_value FROM (
    SELECT *, CASE WHEN se > 0 THEN (cr_a - cr_b) / se END AS z FROM (
      SELECT *, CASE WHEN n_a <> 0 AND n_b <> 0 AND
                  p_pool * (1 - p_pool) * (1.0 / n_a + 1.0 / n_b) >= 0 THEN
                  sqrt(p_pool * (1 - p_pool) * (1.0 / n_a + 1.0 / n_b)) END AS se FROM (
        SELECT *, CASE WHEN n_a <> 0 THEN x_a::DOUBLE / n_a ELSE 0.0 END AS cr_a,
                  CASE WHEN n_b <> 0 THEN x_b::DOUBLE / n_b ELSE 0.0 END AS cr_b,
                  CASE WHEN n_a + n_b <> 0 THEN (x_a + x_b)::DOUBLE / (n_a + n_b) END AS p_pool
        FROM (
          SELECT coalesce(sum(CASE WHEN e.discount_bracket = p.a THEN impressions END), 0) AS n_a,
                 coalesce(sum(CASE WHEN e.discount_bracket = p.a THEN conversions END), 0) AS x_a,
                 coalesce(sum(CASE WHEN e.discount_bracket = p.b THEN impressions END), 0) AS n_b,
                 coalesce(sum(CASE WHEN e.discount_bracket = p.b THEN conversions END), 0) AS x_b,
                 count(*) AS kept
          FROM exposures e, ({pair}) p WHERE {where}) s
        WHERE kept > 0) c1) c2) c3) c4"""


_EXPOSURE_WHERE = f"campaign_id IN {KNOWN_CAMPAIGNS_SQL}"

DASHBOARD_REPORT_SQL = f"""
WITH k AS (
  SELECT count(*) AS orders, coalesce(sum(final_price), 0) AS gmv,
         sum(final_price)::DOUBLE / NULLIF(count(final_price), 0) AS aov,
         CASE WHEN sum(original_price) > 0 THEN
           100.0 * (1.0 - coalesce(sum(final_price), 0)::DOUBLE / sum(original_price)::DOUBLE)
         ELSE 0.0 END AS avg_discount_pct
  FROM purchases WHERE {EXAMPLE_FILTER_PREDICATE}),
best AS ({_best_sql(FILTERED_BRACKET_METRICS_SQL)}),
ab AS ({_ab_sql(_EXPOSURE_WHERE)})
SELECT k.orders, k.gmv, k.aov, k.avg_discount_pct, best.best_bracket, best.best_roi,
       ab.cr_a, ab.cr_b, ab.p_value, ab.significant
FROM k LEFT JOIN best ON TRUE LEFT JOIN ab ON TRUE
WHERE k.orders > 0"""

_STRICT_PREDICATE = f"""order_date BETWEEN DATE '{EXAMPLE_START}' AND DATE '{EXAMPLE_END}'
  AND category IN ({sql_list(EXAMPLE_CATEGORIES)})
  AND campaign_id IN {KNOWN_CAMPAIGNS_SQL}"""

DATABASE_DASHBOARD_REPORT_SQL = f"""
WITH k AS (
  SELECT count(*) AS orders, coalesce(sum(final_price), 0) AS gmv,
         sum(final_price)::DOUBLE / NULLIF(count(final_price), 0) AS aov,
         CASE WHEN sum(original_price) <> 0 THEN
           100.0 * (1.0 - coalesce(sum(final_price), 0)::DOUBLE / sum(original_price)::DOUBLE)
         ELSE 0.0 END AS avg_discount_pct
  FROM purchases WHERE {_STRICT_PREDICATE}),
best AS ({_best_sql(_metrics_sql(BRACKET_OF_PERCENT, "count(*)", _STRICT_PREDICATE))})
SELECT k.orders, k.gmv, k.aov, k.avg_discount_pct, best.best_bracket, best.best_roi
FROM k LEFT JOIN best ON TRUE WHERE k.orders > 0"""


def dashboard_filtered_orders(spark: SparkSession, tables: str) -> DataFrame:
    return apply_filters(src.purchases(spark, tables), example_filters(spark, tables))


def filtered_exposures(spark: SparkSession, tables: str) -> DataFrame:
    return filter_exposures(src.exposures(spark, tables), campaign_choices(spark, tables))


def filtered_bracket_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return dash.filtered_bracket_metrics(src.purchases(spark, tables), example_filters(spark, tables))


def export_filtered_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Exports the example state's orders to a new folder under the shared
    folder and returns them as read back."""
    path = run_dir(spark, "export_filtered_orders")
    return export_filtered_orders_to(src.purchases(spark, tables), example_filters(spark, tables), path)


def dashboard_report(spark: SparkSession, tables: str) -> DataFrame:
    """The main dashboard for the example state; its filtered orders are
    exported alongside, as the dashboard's download does."""
    purchases = src.purchases(spark, tables)
    state = example_filters(spark, tables)
    export_filtered_orders_to(purchases, state, run_dir(spark, "dashboard_export"))
    return dash.dashboard_report(purchases, src.exposures(spark, tables), state)


def database_dashboard_report(spark: SparkSession, tables: str) -> DataFrame:
    return dash.database_dashboard_report(src.purchases(spark, tables), EXAMPLE_START, EXAMPLE_END,
                                          EXAMPLE_CATEGORIES, campaign_choices(spark, tables))

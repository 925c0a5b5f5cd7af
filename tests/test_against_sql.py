"""Every runnable report against its DuckDB statement, on two table folders."""

import os

import pytest

from promolens.plans import (batch, campaigns, curation, customers, dashboards, effects, experiments, feed, io, orders,
                             refresh, sql, streams)

from .compare import assert_same, duck, rows_of_duck, rows_of_spark
from .conftest import data_root

CASES = [
    (curation.merge_purchase_feed, curation.MERGE_PURCHASE_FEED_SQL),
    (curation.daily_sales_rollup, curation.DAILY_SALES_ROLLUP_SQL),
    (curation.restated_days, curation.RESTATED_DAYS_SQL),
    (effects.campaign_uplift, effects.CAMPAIGN_UPLIFT_SQL),
    (effects.retention_by_first_discount, effects.RETENTION_BY_FIRST_DISCOUNT_SQL),
    (effects.price_elasticity, effects.PRICE_ELASTICITY_SQL),
    (effects.margin_curve, effects.MARGIN_CURVE_SQL),
    (effects.incremental_roi, effects.INCREMENTAL_ROI_SQL),
    (effects.recommended_discount, effects.RECOMMENDED_DISCOUNT_SQL),
    (customers.customer_scores, customers.CUSTOMER_SCORES_SQL),
    (customers.bundle_candidates, customers.BUNDLE_CANDIDATES_SQL),
    (customers.genuine_discounts, customers.GENUINE_DISCOUNTS_SQL),
    (orders.bracket_metrics, orders.BRACKET_METRICS_SQL),
    (orders.bracket_metrics_lenient, orders.BRACKET_METRICS_LENIENT_SQL),
    (orders.rounded_bracket_metrics, orders.ROUNDED_BRACKET_METRICS_SQL),
    (orders.kpis, orders.KPIS_SQL),
    (orders.bracket_summary, orders.BRACKET_SUMMARY_SQL),
    (orders.bracket_roi, orders.BRACKET_ROI_SQL),
    (orders.best_bracket, orders.BEST_BRACKET_SQL),
    (orders.best_bracket_infinite_zero, orders.BEST_BRACKET_INFINITE_ZERO_SQL),
    (orders.category_gmv, orders.CATEGORY_GMV_SQL),
    (orders.discount_histogram, orders.DISCOUNT_HISTOGRAM_SQL),
    (orders.date_bounds, orders.DATE_BOUNDS_SQL),
    (orders.distinct_categories, orders.DISTINCT_CATEGORIES_SQL),
    (orders.campaign_ids_from_orders, orders.CAMPAIGN_IDS_FROM_ORDERS_SQL),
    (orders.orders_with_bracket, orders.ORDERS_WITH_BRACKET_SQL),
    (orders.discount_range_orders, orders.DISCOUNT_RANGE_ORDERS_SQL),
    (orders.filter_by_dates, orders.FILTER_BY_DATES_SQL),
    (orders.filter_by_categories, orders.FILTER_BY_CATEGORIES_SQL),
    (orders.filter_by_campaigns, orders.FILTER_BY_CAMPAIGNS_SQL),
    (orders.filter_by_campaigns_strict, orders.FILTER_BY_CAMPAIGNS_STRICT_SQL),
    (orders.reprice_orders, orders.REPRICE_ORDERS_SQL),
    (orders.reprice_check, orders.REPRICE_CHECK_SQL),
    (campaigns.campaign_metrics, campaigns.CAMPAIGN_METRICS_SQL),
    (campaigns.campaign_revenue, campaigns.CAMPAIGN_REVENUE_SQL),
    (campaigns.campaign_gmv, campaigns.CAMPAIGN_GMV_SQL),
    (campaigns.campaign_ids_from_campaigns, campaigns.CAMPAIGN_IDS_FROM_CAMPAIGNS_SQL),
    (campaigns.active_campaigns_by_day, campaigns.ACTIVE_CAMPAIGNS_BY_DAY_SQL),
    (campaigns.attribute_campaigns, campaigns.ATTRIBUTE_CAMPAIGNS_SQL),
    (campaigns.attributed_campaign_metrics, campaigns.ATTRIBUTED_CAMPAIGN_METRICS_SQL),
    (campaigns.orders_with_campaign, campaigns.ORDERS_WITH_CAMPAIGN_SQL),
    (campaigns.campaign_orders, campaigns.CAMPAIGN_ORDERS_SQL),
    (campaigns.enrich_exposures, campaigns.ENRICH_EXPOSURES_SQL),
    (campaigns.campaign_names, campaigns.CAMPAIGN_NAMES_SQL),
    (campaigns.campaign_labels, campaigns.CAMPAIGN_LABELS_SQL),
    (campaigns.campaign_date_problems, campaigns.CAMPAIGN_DATE_PROBLEMS_SQL),
    (experiments.conversion_by_campaign_bracket, experiments.CONVERSION_BY_CAMPAIGN_BRACKET_SQL),
    (experiments.variant_conversion, experiments.VARIANT_CONVERSION_SQL),
    (experiments.exposure_brackets, experiments.EXPOSURE_BRACKETS_SQL),
    (experiments.ab_ztest, experiments.AB_ZTEST_SQL),
    (experiments.ab_significance, experiments.AB_SIGNIFICANCE_SQL),
    (experiments.ab_all_pairs, experiments.AB_ALL_PAIRS_SQL),
    (experiments.ab_by_campaign, experiments.AB_BY_CAMPAIGN_SQL),
    (experiments.exposure_count_violations, experiments.EXPOSURE_COUNT_VIOLATIONS_SQL),
    (experiments.exposure_copy_mismatches, experiments.EXPOSURE_COPY_MISMATCHES_SQL),
    (dashboards.dashboard_filtered_orders, dashboards.DASHBOARD_FILTERED_ORDERS_SQL),
    (dashboards.filtered_exposures, dashboards.FILTERED_EXPOSURES_SQL),
    (dashboards.filtered_bracket_metrics, dashboards.FILTERED_BRACKET_METRICS_SQL),
    (dashboards.export_filtered_orders, dashboards.EXPORT_FILTERED_ORDERS_SQL),
    (dashboards.dashboard_report, dashboards.DASHBOARD_REPORT_SQL),
    (dashboards.database_dashboard_report, dashboards.DATABASE_DASHBOARD_REPORT_SQL),
    (feed.lenient_brackets, feed.LENIENT_BRACKETS_SQL),
    (feed.ingest_purchase_feed, feed.INGEST_PURCHASE_FEED_SQL),
    (feed.feed_quarantine, feed.QUARANTINED_FEED_LINES_SQL),
    (feed.feed_quarantine_summary, feed.QUARANTINE_SUMMARY_SQL),
    (batch.batch_discount_report, batch.BATCH_DISCOUNT_REPORT_SQL),
    (refresh.full_refresh, refresh.FULL_REFRESH_SQL),
    (refresh.clustered_layout_write, refresh.CLUSTERED_LAYOUT_WRITE_SQL),
    (sql.register_report_views_query, sql.REGISTER_REPORT_VIEWS_SQL),
    (sql.readonly_sql, sql.READONLY_SQL_SQL),
    (io.load_dataset_summary, io.LOAD_DATASET_SQL),
    (io.csv_round_trip, io.CSV_ROUND_TRIP_SQL),
    (io.warehouse_round_trip, io.WAREHOUSE_ROUND_TRIP_SQL),
    (streams.streaming_bracket_metrics, streams.STREAMING_BRACKET_METRICS_SQL),
    (streams.streaming_campaign_gmv, streams.STREAMING_CAMPAIGN_GMV_SQL),
    (streams.streaming_kpis, streams.STREAMING_KPIS_SQL),
    (streams.streaming_conversion_by_campaign_bracket,
     streams.STREAMING_CONVERSION_BY_CAMPAIGN_BRACKET_SQL),
    (streams.streaming_feed_ingest, streams.STREAMING_FEED_INGEST_SQL),
]


@pytest.mark.parametrize("plan,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, plan, statement, folder):
    tables = os.path.join(data_root(), folder)
    df = plan(spark, tables)
    assert_same(rows_of_spark(df), rows_of_duck(duck(tables), statement), df.columns)


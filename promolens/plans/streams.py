"""Streaming reports run over a table folder until every file is processed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from promolens.plans.campaigns import CAMPAIGN_GMV_SQL
from promolens.plans.experiments import CONVERSION_BY_CAMPAIGN_BRACKET_SQL
from promolens.plans.feed import INGEST_PURCHASE_FEED_SQL
from promolens.plans.orders import BRACKET_METRICS_SQL, KPIS_SQL
from promolens.session import run_dir
from promolens.sources.tables import table_path
from promolens.streaming.feed import run_feed_ingest
from promolens.streaming.reports import run_report

STREAMING_BRACKET_METRICS_SQL = BRACKET_METRICS_SQL
STREAMING_CAMPAIGN_GMV_SQL = CAMPAIGN_GMV_SQL
STREAMING_KPIS_SQL = KPIS_SQL
STREAMING_CONVERSION_BY_CAMPAIGN_BRACKET_SQL = CONVERSION_BY_CAMPAIGN_BRACKET_SQL
STREAMING_FEED_INGEST_SQL = INGEST_PURCHASE_FEED_SQL


def stream_source(tables: str, table: str) -> str:
    """Where a table's files arrive.  A pattern that only the table matches
    works for a single file and for a folder of files, on any file system."""
    return re.sub(r"t$", "[t]", table_path(tables, table))


def _run(spark: SparkSession, tables: str, report: str, table: str) -> DataFrame:
    out = run_dir(spark, f"streaming_{report}")
    return run_report(spark, report, stream_source(tables, table), f"{out}/result", f"{out}/checkpoint")


def streaming_bracket_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "bracket_metrics", "purchases")


def streaming_campaign_gmv(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "campaign_gmv", "purchases")


def streaming_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "kpis", "purchases")


def streaming_conversion_by_campaign_bracket(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "conversion_by_campaign_bracket", "exposures")


def streaming_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "streaming_feed_ingest")
    return run_feed_ingest(spark, stream_source(tables, "purchase_feed"), f"{out}/typed", f"{out}/quarantine",
                           f"{out}/checkpoint")

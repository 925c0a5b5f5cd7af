"""Landed order feed: typed ingest with quarantine, and lenient brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.brackets import discount_bracket_from_text
from promolens.functions.text import EDGE_SPACE
from promolens.schema import TYPED_FEED
from promolens.session import run_dir
from promolens.sources import tables as src
from promolens.sources.feed import ingest_feed, parse_feed, quarantined_lines


def _strip_sql(col: str) -> str:
    return f"NULLIF(trim({col}, '{EDGE_SPACE}'), '')"


def _whole_sql(col: str, type_name: str) -> str:
    t = _strip_sql(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS {type_name}) END")


def _decimal_sql(col: str) -> str:
    t = _strip_sql(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END")


def _date_sql(col: str) -> str:
    t = _strip_sql(col)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


_PARSED_COLUMNS = f"""
       {_whole_sql('order_id', 'BIGINT')} AS p_order_id,
       {_whole_sql('customer_id', 'BIGINT')} AS p_customer_id,
       {_whole_sql('product_id', 'BIGINT')} AS p_product_id,
       {_date_sql('order_date')} AS p_order_date,
       {_strip_sql('category')} AS p_category,
       {_decimal_sql('original_price')} AS p_original_price,
       {_whole_sql('discount_percent', 'INTEGER')} AS p_discount_percent,
       {_decimal_sql('final_price')} AS p_final_price,
       {_whole_sql('campaign_id', 'INTEGER')} AS p_campaign_id"""

PARSED_FEED_SQL = f"SELECT *, {_PARSED_COLUMNS} FROM purchase_feed"

INGEST_PURCHASE_FEED_SQL = f"""
SELECT p_order_id AS order_id, p_customer_id AS customer_id, p_product_id AS product_id,
       p_order_date AS order_date, p_category AS category, p_original_price AS original_price,
       p_discount_percent AS discount_percent, p_final_price AS final_price,
       p_campaign_id AS campaign_id, source_file, ingested_at
FROM ({PARSED_FEED_SQL}) p WHERE p_order_id IS NOT NULL AND p_order_date IS NOT NULL"""

QUARANTINED_FEED_LINES_SQL = f"""
SELECT order_id, customer_id, product_id, order_date, category, original_price, discount_percent,
       final_price, campaign_id, source_file, ingested_at,
       CASE WHEN p_order_id IS NULL THEN 'unreadable_order_id' ELSE 'unreadable_order_date' END
         AS reason
FROM ({PARSED_FEED_SQL}) p WHERE p_order_id IS NULL OR p_order_date IS NULL"""

_DISCOUNT_TEXT = _strip_sql("discount_percent")

LENIENT_BRACKETS_SQL = f"""
SELECT order_id, discount_percent,
  CASE WHEN {_DISCOUNT_TEXT} IS NULL
         OR NOT regexp_full_match({_DISCOUNT_TEXT}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'Unknown'
       WHEN TRY_CAST(regexp_extract({_DISCOUNT_TEXT}, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NULL
         THEN '31-50%'
       ELSE (CASE WHEN w = 0 THEN '0%' WHEN w BETWEEN 1 AND 10 THEN '1-10%'
                  WHEN w BETWEEN 11 AND 20 THEN '11-20%' WHEN w BETWEEN 21 AND 30 THEN '21-30%'
                  ELSE '31-50%' END) END AS discount_bracket
FROM (SELECT *, TRY_CAST(regexp_extract({_DISCOUNT_TEXT}, '^([+-]?[0-9]+)', 1) AS BIGINT) AS w
      FROM purchase_feed) f"""


def lenient_brackets(spark: SparkSession, tables: str) -> DataFrame:
    feed = src.purchase_feed(spark, tables)
    return feed.select("order_id", "discount_percent",
                       discount_bracket_from_text(F.col("discount_percent")).alias("discount_bracket"))


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The landed lines the ingest sets aside, unchanged, with the reason."""
    return quarantined_lines(parse_feed(src.purchase_feed(spark, tables)))


QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, source_file, count(*) AS lines FROM ({QUARANTINED_FEED_LINES_SQL}) q
GROUP BY reason, source_file"""


def feed_quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined lines per reason and source file, to spot a broken export
    upstream; only the two key fields are parsed."""
    bad = quarantined_lines(parse_feed(src.purchase_feed(spark, tables)))
    return bad.groupBy("reason", "source_file").agg(F.count(F.lit(1)).alias("lines"))


def ingest_purchase_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Parses every landed line into a new typed output and quarantine under
    the shared folder; returns the typed rows as written."""
    out = run_dir(spark, "ingest_purchase_feed")
    ingest_feed(src.purchase_feed(spark, tables), f"{out}/typed", f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/typed")
    return written.select(*[F.col(f.name).cast(f.dataType) for f in TYPED_FEED.fields])

"""Parsing landed CSV order lines into typed orders, with a quarantine.

Each field of a line is trimmed and read with a strict pattern, so a value
either parses exactly or becomes null; nothing raises.  A line whose order
id or order date cannot be read goes to the quarantine unchanged, with the
reason.  Every line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import iso_date, plain_decimal, strip, whole_number
from promolens.schema import PURCHASE_FEED, TYPED_FEED
from promolens.sources.parquet import staged

REASON = "reason"
RAW_COLUMNS = [f.name for f in PURCHASE_FEED.fields]
TYPED_COLUMNS = [f.name for f in TYPED_FEED.fields]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed columns of every line plus ``reason``, null for a good line."""
    typed = {
        "order_id": whole_number(F.col("order_id"), "bigint"),
        "customer_id": whole_number(F.col("customer_id"), "bigint"),
        "product_id": whole_number(F.col("product_id"), "bigint"),
        "order_date": iso_date(F.col("order_date")),
        "category": strip(F.col("category")),
        "original_price": plain_decimal(F.col("original_price")),
        "discount_percent": whole_number(F.col("discount_percent"), "int"),
        "final_price": plain_decimal(F.col("final_price")),
        "campaign_id": whole_number(F.col("campaign_id"), "int"),
    }
    reason = (F.when(typed["order_id"].isNull(), F.lit("unreadable_order_id"))
              .when(typed["order_date"].isNull(), F.lit("unreadable_order_date")))
    return feed.select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS],
        *[value.alias(name) for name, value in typed.items()],
        reason.alias(REASON))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Lines that parsed, in the purchases types plus provenance."""
    return (parsed.where(F.col(REASON).isNull())
            .select(*[F.col(c) for c in TYPED_COLUMNS[:-2]],
                    F.col("raw_source_file").alias("source_file"),
                    F.col("raw_ingested_at").alias("ingested_at")))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, exactly as landed, with the reason."""
    return (parsed.where(F.col(REASON).isNotNull())
            .select(*[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], REASON))


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_feed(feed)
    return typed_rows(parsed), quarantined_lines(parsed)


def ingest_feed(feed: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Replace the typed and quarantine outputs with the parse of ``feed``.

    Both outputs are pure functions of the input lines, so a rerun over the
    same lines rewrites the same outputs.  The lines are parsed once, into a
    staged table that both outputs read.
    """
    parsed = staged(parse_feed(feed), "parsed_feed")
    good, bad = typed_rows(parsed), quarantined_lines(parsed)
    good.write.mode("overwrite").parquet(typed_path)
    bad.write.mode("overwrite").parquet(quarantine_path)

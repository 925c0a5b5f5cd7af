"""Daily full reload of the serving tables, and the clustered layout.

Readers use ``promolens.sources.serving`` (or ``load_dataset(..., "serving")``).

The serving copy of each table lives in two slots.  A refresh rewrites the
slot readers are *not* using, then appends one manifest row per table that
makes the new slot current.  Readers resolve the current slot through the
manifest, so they never see a half-written table: a refresh stopped part
way leaves the old slot current, and running it again simply rewrites the
spare slot.  Storage stays at two copies however many refreshes run.

Run daily as ``python -m promolens.plans.refresh --source IN --target OUT``;
``--retries 1 --retry-delay 300`` retries a failed run once after 5 minutes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.schema import Dataset
from promolens.session import build_session, run_dir
from promolens.sources.parquet import (ORDER_MONTH, write_exposures_clustered, write_parquet,
                                       write_purchases_clustered)
from promolens.sources.serving import (MANIFEST, MANIFEST_SCHEMA, SLOTS, current_slots, manifest, read_current,
                                       slot_path)
from promolens.sources.tables import load_dataset

TABLES = ("purchases", "campaigns", "exposures")


def write_clustered(data: Dataset, target_of, partitions: int | None = None) -> None:
    """Lay the tables out for lookups: orders by month folder and campaign,
    exposures by campaign.  ``target_of(table)`` gives each output path;
    ``partitions`` sets the number of write tasks, which else follows the
    number of rows."""
    write_purchases_clustered(data.purchases, target_of("purchases"), partitions)
    write_parquet(data.campaigns, target_of("campaigns"), single_file=True)
    if data.exposures is not None:
        write_exposures_clustered(data.exposures, target_of("exposures"), partitions)


def refresh(spark: SparkSession, data: Dataset, target: str, partitions: int | None = None) -> DataFrame:
    """Replace the serving tables under ``target`` with ``data``.

    Without exposures in ``data`` none are served afterwards: old ones would
    not belong to the new orders.  Returns one row per table with the number of rows now served.  One
    refresh runs at a time per target (the schedule guarantees it); two at
    once could both pick the same spare slot.
    """
    target = target.rstrip("/")
    live = current_slots(spark, target)
    spare = {t: SLOTS[1] if live.get(t) == SLOTS[0] else SLOTS[0] for t in TABLES}
    write_clustered(data, lambda t: slot_path(target, t, spare[t]), partitions)
    counts = [(t, spark.read.parquet(slot_path(target, t, spare[t])).count())
              for t in TABLES if t in data.tables()]
    committed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    earlier = manifest(spark, target)
    number = 1 + ((earlier.agg(F.max("refresh_no")).first()[0] or 0) if earlier is not None else 0)
    rows = ([(t, spare[t], n, committed, number) for t, n in counts]
            + [(t, None, 0, committed, number) for t in TABLES if t not in data.tables()])
    (spark.createDataFrame(rows, MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{target}/{MANIFEST}"))
    return spark.createDataFrame([(t, n) for t, n in counts], "table_name string, rows bigint")


FULL_REFRESH_SQL = """
SELECT 'purchases' AS table_name, count(*) AS rows FROM purchases
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'exposures', count(*) FROM exposures"""

CLUSTERED_LAYOUT_WRITE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS rows
FROM purchases GROUP BY 1"""


def full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """A full refresh from ``tables`` into a new serving folder under the
    shared folder."""
    return refresh(spark, load_dataset(spark, tables), run_dir(spark, "full_refresh"))


def clustered_layout_write(spark: SparkSession, tables: str) -> DataFrame:
    """Writes orders by month and campaign and exposures by campaign to a new
    folder under the shared folder; returns the rows written per month."""
    out = run_dir(spark, "clustered_layout")
    write_clustered(load_dataset(spark, tables), lambda t: f"{out}/{t}")
    written = spark.read.option("basePath", f"{out}/purchases").parquet(f"{out}/purchases")
    return (written.groupBy(F.col(ORDER_MONTH).cast("string").alias(ORDER_MONTH))
            .agg(F.count(F.lit(1)).alias("rows")))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Full refresh of the serving tables")
    parser.add_argument("--source", required=True, help="folder with the source tables")
    parser.add_argument("--target", required=True, help="serving folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--partitions", type=int, help="write tasks per table (default: by rows)")
    parser.add_argument("--retries", type=int, default=1)
    parser.add_argument("--retry-delay", type=float, default=300.0, help="seconds")
    args = parser.parse_args(argv)
    spark = build_session("promolens-refresh")
    for attempt in range(args.retries + 1):
        try:
            result = refresh(spark, load_dataset(spark, args.source, args.format), args.target, args.partitions)
            for row in result.collect():
                print(f"{row['table_name']}: {row['rows']} rows")
            return 0
        except Exception:
            if attempt == args.retries:
                raise
            time.sleep(args.retry_delay)
    return 1


if __name__ == "__main__":
    sys.exit(main())


__all__ = ["MANIFEST", "SLOTS", "current_slots", "read_current", "refresh", "slot_path",
           "write_clustered"]

"""Nightly batch: three report aggregates written as Parquet.

Run as ``python -m promolens.plans.batch --input_dir IN --output_dir OUT``
(or through ``spark-submit``).  The input folder holds the three tables as
Parquet (``--format csv`` reads ``<name>.csv`` files by header instead).
Each output is replaced whole, so rerunning after a failure, or on the same
inputs, leaves the same outputs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.experiments import conversion_by_campaign_bracket
from promolens.operators.reports import bracket_and_campaign_totals, split_bracket_and_campaign
from promolens.plans.campaigns import CAMPAIGN_METRICS_SQL
from promolens.plans.experiments import CONVERSION_BY_CAMPAIGN_BRACKET_SQL
from promolens.plans.orders import BRACKET_METRICS_SQL
from promolens.session import build_session, run_dir
from promolens.sources.parquet import write_parquet
from promolens.sources.tables import load_dataset

ORDER_TOTALS = "_order_totals"


def run_batch(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet",
              names: Mapping[str, str] | None = None) -> DataFrame:
    """Write the bracket, campaign and conversion aggregates under
    ``output_dir`` and return the row count of each output.

    A missing exposures table is an error here.  Orders are scanned once
    for both order reports: their shared grouping-sets aggregate (a few
    rows per bracket and campaign) is written beside the outputs, replaced by
    every run, and both reports are cut from that small table.  Unlike
    a cached frame it survives the loss of an executor and keeps adaptive
    execution free to size the aggregation's partitions.
    """
    data = load_dataset(spark, input_dir, fmt, require_exposures=True, names=names)
    staged = f"{output_dir.rstrip('/')}/{ORDER_TOTALS}"
    write_parquet(bracket_and_campaign_totals(data.purchases), staged)
    brackets, campaigns = split_bracket_and_campaign(spark.read.parquet(staged), data.campaigns)
    outputs = {
        "agg_by_discount_bracket": brackets,
        "agg_by_campaign": campaigns,
        "exposures_by_campaign_bracket": conversion_by_campaign_bracket(data.exposures),
    }
    counts = []
    for name, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        write_parquet(df, path, single_file=True)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


BATCH_DISCOUNT_REPORT_SQL = f"""
SELECT 'agg_by_discount_bracket' AS output, count(*) AS rows FROM ({BRACKET_METRICS_SQL}) a
UNION ALL SELECT 'agg_by_campaign', count(*) FROM ({CAMPAIGN_METRICS_SQL}) b
UNION ALL SELECT 'exposures_by_campaign_bracket', count(*) FROM ({CONVERSION_BY_CAMPAIGN_BRACKET_SQL}) c"""


def batch_discount_report(spark: SparkSession, tables: str) -> DataFrame:
    """The nightly batch over ``tables``, writing to a new folder under the
    shared folder."""
    return run_batch(spark, tables, run_dir(spark, "batch_discount_report"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input_dir", required=True, help="folder with the three tables")
    parser.add_argument("--output_dir", required=True, help="folder for the three Parquet outputs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--name", action="append", default=[], metavar="TABLE=STORED",
                        help="table stored under another name, e.g. purchases=transactions")
    args = parser.parse_args(argv)
    names = dict(item.split("=", 1) for item in args.name)
    spark = build_session("promolens-batch")
    for row in run_batch(spark, args.input_dir, args.output_dir, args.format, names).collect():
        print(f"{row['output']}: {row['rows']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

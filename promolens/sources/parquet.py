"""Parquet outputs: plain replacement and the clustered layout for lookups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.session import run_dir

ORDER_MONTH = "order_month"


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with ``df``.  ``single_file`` is for small aggregates
    (a few rows per report), never for row-level data."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def with_order_month(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(ORDER_MONTH, F.date_format("order_date", "yyyy-MM"))


# Rows per output file of the clustered layout (roughly 100-200 MB of
# Parquet for order rows), so a large range partition still yields
# files a reader can skip one by one.
MAX_RECORDS_PER_FILE = 5_000_000


def _ranged(df: DataFrame, partitions: int | None, *keys) -> DataFrame:
    """``df`` range-partitioned by ``keys``.  Unless ``partitions`` is given,
    no task gets much more than one file's rows; counting Parquet rows reads
    no column."""
    if partitions is None:
        needed = math.ceil(df.count() / MAX_RECORDS_PER_FILE)
        if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            partitions = needed
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)


def write_purchases_clustered(purchases: DataFrame, path: str, partitions: int | None = None) -> None:
    """Orders in one folder per order month, sorted by campaign within it.

    Range partitioning on (month, campaign, order id) spreads every month
    over many tasks; the order id splits a hot key such as the orders
    without a campaign, so no task receives a whole month or a whole
    campaign.  Each file then covers a narrow campaign range, which Parquet
    min/max statistics turn into skipped row groups; the month folders give
    partition pruning for date filters.
    """
    (_ranged(with_order_month(purchases), partitions, ORDER_MONTH, "campaign_id", "order_id")
     .sortWithinPartitions(ORDER_MONTH, F.col("campaign_id").asc_nulls_first(), "order_id")
     .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(ORDER_MONTH).parquet(path))


def write_exposures_clustered(exposures: DataFrame, path: str, partitions: int | None = None) -> None:
    """Exposures sorted by campaign id; the bracket and counts split one
    hot campaign across tasks."""
    (_ranged(exposures, partitions, F.col("campaign_id").asc_nulls_first(), "discount_bracket", "impressions")
     .sortWithinPartitions(F.col("campaign_id").asc_nulls_first())
     .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    Whatever uses it several times then reads files, also after an executor is lost, and
    Spark plans with its real size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

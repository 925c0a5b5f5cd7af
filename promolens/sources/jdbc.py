"""Relational databases over JDBC: replace a table, read it back in parallel.

Reads are split into ``num_partitions`` ranges of a numeric column, so every
executor reads a slice and each row is read exactly once (rows whose split
column is null go to the first slice).  Writes replace the table; Spark's
JDBC writer commits per partition, so a failed write can leave a partial
table until the job is rerun.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.schema import SCHEMAS, conform

SPLIT_COLUMNS = {"purchases": "order_id", "campaigns": "campaign_id", "exposures": "campaign_id"}

# Indexes the database-backed dashboard relies on for its date and campaign filters.
INDEX_STATEMENTS = (
    "CREATE INDEX idx_purchases_order_date ON purchases (order_date)",
    "CREATE INDEX idx_purchases_campaign ON purchases (campaign_id)",
    "CREATE INDEX idx_exposures_campaign ON exposures (campaign_id)",
)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace database table ``table`` with ``df``; text columns get the
    database's own type for text of any length."""
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column``, in parallel range slices
    between the column's minimum and maximum (found by a pushed-down query)."""
    def reader():
        r = spark.read.format("jdbc").option("url", url)
        for key, value in (properties or {}).items():
            r = r.option(key, value)
        return r

    if not partition_column:
        return reader().option("dbtable", table).load()
    bounds = (reader()
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM {table}")
              .load().collect()[0])
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader().option("dbtable", table).load()
    return (reader().option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(int(lo))).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions))
            .load())


def replace_and_read_back(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                          num_partitions: int = 8,
                          properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Replace each named table in the database, then read each back with
    range-split parallel reads, typed by its declared schema."""
    out = {}
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
    for name in tables:
        raw = read_jdbc(spark, url, name, SPLIT_COLUMNS.get(name), num_partitions, properties)
        lowered = raw.select(*[F.col(c).alias(c.lower()) for c in raw.columns])
        out[name] = conform(lowered, SCHEMAS[name])
    return out

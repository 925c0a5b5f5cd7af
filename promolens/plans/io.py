"""Loading and round trips through the supported storage formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.schema import SCHEMAS
from promolens.session import run_dir
from promolens.sources import jdbc, warehouse
from promolens.sources.csv import read_csv, write_csv
from promolens.sources.tables import load_dataset

LOAD_DATASET_SQL = """
SELECT 'purchases' AS table_name, true AS present, count(*) AS rows FROM purchases
UNION ALL SELECT 'campaigns', true, count(*) FROM campaigns
UNION ALL SELECT 'exposures', true, count(*) FROM exposures"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM purchases"
WAREHOUSE_ROUND_TRIP_SQL = "SELECT * FROM purchases"


def load_dataset_summary(spark: SparkSession, tables: str, fmt: str = "parquet") -> DataFrame:
    """Which tables a source provides and how many rows each holds."""
    data = load_dataset(spark, tables, fmt)
    present = data.tables()
    rows = [(name, name in present, present[name].count() if name in present else 0)
            for name in ("purchases", "campaigns", "exposures")]
    return spark.createDataFrame(rows, "table_name string, present boolean, rows bigint")


def csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the three tables as CSV to a new folder under the shared folder
    and returns purchases as read back by header name."""
    out = run_dir(spark, "csv_round_trip")
    data = load_dataset(spark, tables)
    for name, df in data.tables().items():
        write_csv(df, f"{out}/{name}.csv")
    return read_csv(spark, f"{out}/purchases.csv", SCHEMAS["purchases"])


def warehouse_round_trip(spark: SparkSession, tables: str, project: str = "spark_catalog",
                         dataset: str = "promolens_round_trip") -> DataFrame:
    """Saves the three tables under ``project.dataset`` (files in a new
    folder under the shared folder) and returns purchases read back by name."""
    data = load_dataset(spark, tables)
    names = warehouse.save_dataset(spark, data, project, dataset,
                                   location=run_dir(spark, "warehouse_round_trip"))
    return warehouse.read_warehouse(spark, project, dataset, names["purchases"], "purchases")


def jdbc_round_trip(spark: SparkSession, tables: str, url: str,
                    properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Replaces the three tables in the database at ``url`` and returns
    purchases read back in ``num_partitions`` parallel range slices of
    ``order_id``.  The dashboard's indexes are listed in
    ``promolens.sources.jdbc.INDEX_STATEMENTS`` for the database owner."""
    data = load_dataset(spark, tables)
    back = jdbc.replace_and_read_back(spark, data.tables(), url, num_partitions, properties)
    return back["purchases"]

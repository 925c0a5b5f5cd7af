"""Catalog tables addressed by three-part names (``catalog.schema.table``).

The catalog plays the role of a warehouse project: on a cluster it is a
configured catalog (``spark.sql.catalog.<name>``) backed by the warehouse
connector; locally it is the session catalog, ``spark_catalog``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from promolens.schema import SCHEMAS, Dataset, conform


def qualified(project: str, dataset: str, table: str) -> str:
    return f"`{project}`.`{dataset}`.`{table}`"


def ensure_dataset(spark: SparkSession, project: str, dataset: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{project}`.`{dataset}`{where}")


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace the catalog table ``name`` with ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_warehouse(spark: SparkSession, project: str, dataset: str, table: str,
                   kind: str | None = None) -> DataFrame:
    """Read a catalog table by three-part name into its declared schema
    (``kind`` names the schema when the table name differs from it)."""
    return conform(spark.table(qualified(project, dataset, table)), SCHEMAS[kind or table])


def save_dataset(spark: SparkSession, data: Dataset, project: str, dataset: str,
                 names: Mapping[str, str] | None = None, location: str | None = None) -> dict[str, str]:
    """Save the three tables under ``project.dataset`` as managed tables,
    replacing existing ones; ``names`` overrides the table names and
    ``location`` places a newly created dataset.  Returns the names used."""
    names = {**{t: t for t in data.tables()}, **dict(names or {})}
    ensure_dataset(spark, project, dataset, location)
    for kind, df in data.tables().items():
        save_table(df, qualified(project, dataset, names[kind]))
    return names

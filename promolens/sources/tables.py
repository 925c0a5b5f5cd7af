"""Typed reads of the tables from a folder, and whole-dataset loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from promolens.schema import CAMPAIGNS, EXPOSURES, PURCHASES, SCHEMAS, Dataset, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``, a file or a
    folder of files), cast by name into its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaigns")


def exposures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exposures")


def purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_feed")


def load_dataset(spark: SparkSession, source: str, fmt: str = "parquet",
                 require_exposures: bool = False, names: Mapping[str, str] | None = None,
                 options: Mapping[str, str] | None = None) -> Dataset:
    """Load purchases, campaigns and exposures from one source.

    ``fmt`` is ``parquet`` (``<source>/<name>.parquet``), ``csv``
    (``<source>/<name>.csv``, read by header name), ``catalog`` (``source``
    is a ``catalog.schema`` prefix), ``jdbc`` (``source`` is a JDBC URL;
    ``options`` carries user, password and driver) or ``serving`` (the
    current slots of a refreshed serving folder, whose orders keep their
    ``order_month`` column for month pruning).  ``names`` maps a table
    to the name it is stored under, e.g. ``{"purchases": "transactions"}``.
    Purchases and campaigns are required.  Exposures is optional unless
    ``require_exposures``: only "not found" counts as absent, any other
    failure is raised.
    """
    from promolens.sources import csv as csv_source
    from promolens.sources import jdbc as jdbc_source
    from promolens.sources import serving

    stored = {**{t: t for t in SCHEMAS}, **dict(names or {})}
    slots = serving.current_slots(spark, source) if fmt == "serving" else {}

    def read(name: str) -> DataFrame:
        where = stored[name]
        if fmt == "parquet":
            df = conform(spark.read.parquet(table_path(source, where)), SCHEMAS[name])
        elif fmt == "csv":
            df = csv_source.read_csv(spark, f"{source.rstrip('/')}/{where}.csv", SCHEMAS[name])
        elif fmt == "catalog":
            df = conform(spark.table(f"{source}.{where}"), SCHEMAS[name])
        elif fmt == "serving":
            if where not in slots:
                raise AnalysisException(message=f"serving table {where} does not exist under {source}")
            df = serving.read_current(spark, source, where, slots)
        elif fmt == "jdbc":
            raw = jdbc_source.read_jdbc(spark, source, where, jdbc_source.SPLIT_COLUMNS.get(name),
                                        properties=options)
            df = conform(raw, SCHEMAS[name])
        else:
            raise ValueError(f"unknown source format {fmt!r}")
        df.schema  # resolve now so a missing source fails here
        return df

    tx = read("purchases")
    camp = read("campaigns")
    try:
        unserved = fmt == "serving" and stored["exposures"] not in slots
        exp = None if unserved and not require_exposures else read("exposures")
    except AnalysisException as error:
        if require_exposures or not serving.is_missing(error):
            raise
        exp = None
    return Dataset(tx, camp, exp)


__all__ = ["CAMPAIGNS", "EXPOSURES", "PURCHASES", "load_dataset", "read_table", "table_path"]

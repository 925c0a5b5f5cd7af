"""Reading the serving tables kept current by the full refresh.

Each serving table lives in two slots under its target folder
(``<target>/<table>/slot=a`` and ``slot=b``); an append-only manifest
(``<target>/_manifest``) records which slot each refresh made current, or
that the refresh had no such table.  Refreshes are numbered, so their order
does not depend on any machine's clock.
Readers go through the manifest, so they only ever see a completely
written slot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.schema import SCHEMAS, conform
from promolens.sources.parquet import ORDER_MONTH

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, slot string, rows bigint, committed_at timestamp, refresh_no bigint"
SLOTS = ("a", "b")


def is_missing(error: AnalysisException) -> bool:
    """True when an analysis error means the table or path does not exist."""
    return error.getCondition() in {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def manifest(spark: SparkSession, target: str) -> DataFrame | None:
    """The refresh manifest of ``target``, or None before the first refresh."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target.rstrip('/')}/{MANIFEST}")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def current_slots(spark: SparkSession, target: str) -> dict[str, str]:
    """The live slot of each table that the latest refresh served."""
    m = manifest(spark, target)
    if m is None:
        return {}
    latest = (m.groupBy("table_name")
              .agg(F.max_by("slot", F.struct("refresh_no", "committed_at")).alias("slot")).collect())
    return {r["table_name"]: r["slot"] for r in latest if r["slot"]}


def slot_path(target: str, table: str, slot: str) -> str:
    return f"{target.rstrip('/')}/{table}/slot={slot}"


def read_current(spark: SparkSession, target: str, table: str,
                 slots: dict[str, str] | None = None) -> DataFrame:
    """The live copy of one serving table, in its declared types; orders
    keep their ``order_month`` folder column so date filters prune months."""
    slot = (slots if slots is not None else current_slots(spark, target)).get(table)
    if slot is None:
        raise FileNotFoundError(f"{table} is not served under {target}")
    df = spark.read.parquet(slot_path(target, table, slot))
    if ORDER_MONTH in df.columns:
        schema = T.StructType(SCHEMAS[table].fields + [T.StructField(ORDER_MONTH, T.StringType())])
        return conform(df, schema)
    return conform(df, SCHEMAS[table])

"""Declared schemas of the tables and the dataset container.

Every reader casts by column *name* into these types, so a source that
stores ids as doubles, dates as text or columns in another order still
yields the same typed frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

PURCHASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("original_price", MONEY),
    T.StructField("discount_percent", T.IntegerType()),
    T.StructField("final_price", MONEY),
    T.StructField("campaign_id", T.IntegerType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

EXPOSURES = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("discount_bracket", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

# Landed CSV lines: the nine purchases fields as raw text plus provenance.
PURCHASE_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in PURCHASES.fields]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())])

# Feed lines that parse, in purchases types plus provenance.
TYPED_FEED = T.StructType(
    PURCHASES.fields
    + [T.StructField("source_file", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())])

SCHEMAS = {"purchases": PURCHASES, "campaigns": CAMPAIGNS,
           "exposures": EXPOSURES, "purchase_feed": PURCHASE_FEED}

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


# Columns a source may lack, each with the column that stands in for it:
# campaigns without a name go by their type.
STAND_INS = {"name": "campaign_type"}


def source_columns(df: DataFrame, schema: T.StructType) -> dict[str, str]:
    """The column of ``df`` behind each declared one, matched by name in any
    case.  A missing column is an error: reports over invented nulls would
    look right and be wrong."""
    have = {c.lower(): c for c in df.columns}
    found = {f.name: have.get(f.name.lower()) or have.get(STAND_INS.get(f.name)) for f in schema.fields}
    missing = [name for name, column in found.items() if column is None]
    if missing:
        raise ValueError(f"missing columns {', '.join(missing)}; the source has {', '.join(df.columns)}")
    return found


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types.

    A frame that already has exactly these columns and types is returned as
    it is; otherwise each column is cast (a cast to the type a column already
    has is removed by the optimizer, so filters still reach the scan).
    Raises ValueError when a declared column is missing.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    sources = source_columns(df, schema)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cols: list[Column] = []
    for field in schema.fields:
        src = sources[field.name]
        if src in floating:
            # Sources that store ids or percents as floating point mark a
            # missing value as NaN; it becomes null like any other gap.
            col = F.nanvl(F.col(src), F.lit(None))
        else:
            col = F.col(src)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Dataset:
    """The three tables every report works on; exposures may be absent."""

    purchases: DataFrame
    campaigns: DataFrame
    exposures: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {"purchases": self.purchases, "campaigns": self.campaigns}
        if self.exposures is not None:
            out["exposures"] = self.exposures
        return out


# Filtered orders as exported from the dashboard: the nine order columns,
# then the lenient bracket and the discount amount.
EXPORTED_ORDERS = T.StructType(
    PURCHASES.fields
    + [T.StructField("discount_bracket", T.StringType()),
       T.StructField("discount_amount", T.DecimalType(13, 2))])

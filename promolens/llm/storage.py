"""Tables of a corpus folder, and intermediate tables in the shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from promolens.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the map that marks wanted rows.  It stays at 8 MB; more rows than bits only mean that
#: rows are marked which a join then drops.
MARKS = 1 << 26


def marked(wanted: DataFrame, *key: str) -> Column:
    """Whether a row may have a ``key`` that occurs in ``wanted``; rows that do are always marked.

    This spares the other rows a shuffle before they are joined.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(MARKS))
    marks = (wanted.select(place.alias("place")).groupBy((F.col("place") / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1, cast(place % 32 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(MARKS // 32, np.int32)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = wanted.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def look(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 5] >> (at & 31)) & 1 == 1)
    return look(place)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

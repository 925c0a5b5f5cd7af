"""CSV with a header line, read back by column name into declared types.

Writing keeps text byte for byte: no trimming of leading or trailing spaces,
quotes doubled inside quoted fields, nulls as empty fields and empty text as
``""``.  Reading takes every field as text first and converts by header
name, so a reordered file or ids written as ``2140.0`` still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions.text import whole_number
from promolens.schema import source_columns

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

MAX_RECORDS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` as UTF-8 CSV, one header line per file.

    ``single_file`` funnels everything through one task and is meant for
    small exports only.  Text may hold line breaks, so a file is read by one
    task; ``MAX_RECORDS_PER_FILE`` keeps files small, so that many tasks share a large export.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_OPTIONS).option("emptyValue", '""')
    (writer if single_file else writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)).csv(path)


# Stand-in the parser gives a quoted empty field (``""``), so that empty
# text and null (an unquoted empty field) stay apart on the way back in.
_EMPTY_TEXT = "\u0000"


def _convert(column: str, data_type: T.DataType):
    raw = F.col(column)
    text = F.when(raw == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(raw)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return whole_number(text, data_type.simpleString())
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written with a header, matching columns by header name.

    Without a schema and without inference Spark reads every field as text
    under its header name (no extra pass over the data); each declared
    column is then converted by name.  Whole-number columns accept a zero
    fraction; other values that do not parse become null.  Raises ValueError
    when a declared column is missing.
    """
    raw = (spark.read.options(**_OPTIONS).option("inferSchema", "false").option("multiLine", "true")
           .option("emptyValue", _EMPTY_TEXT).csv(path))
    sources = source_columns(raw, schema)
    return raw.select(*[_convert(sources[f.name], f.dataType).cast(f.dataType).alias(f.name)
                        for f in schema.fields])

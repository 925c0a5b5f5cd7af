"""Tables that are replaced whole while others read them.

Every write goes to a folder of its own, ``<table>/version=<n>``, and counts once Spark
has put its ``_SUCCESS`` file there.  Readers take the newest finished version and keep it
for as long as they run.  A stopped write leaves an unfinished folder that nobody reads;
writing again makes the next version.  Old versions stay until they are cleared from
outside, so delete those that are older than the longest reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
_FOLDER = "version="


def _versions(spark: SparkSession, path: str, finished: bool) -> list[int]:
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = sorted((int(s.getPath().getName()[len(_FOLDER):]) for s in files.listStatus(folder)
                    if s.getPath().getName().startswith(_FOLDER)), reverse=True)
    if not finished:
        return found
    return [v for v in found if files.exists(hadoop.Path(f"{version_path(path, v)}/{SUCCESS}"))]


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_FOLDER}{version:08d}"


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns the version's folder.

    ``df`` may read an older version of the same table.  Of two writers at once, one fails.
    """
    new = version_path(path, max(_versions(df.sparkSession, path, finished=False), default=0) + 1)
    df.write.parquet(new)
    return new


def publish(df: DataFrame, path: str) -> DataFrame:
    """``write_version``, returning the table as stored."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, path))


def drop_version(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``write_version`` returned to the same run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``."""
    found = _versions(spark, path, finished=True)
    if not found:
        raise FileNotFoundError(f"no finished version under {path}")
    return spark.read.parquet(version_path(path, found[0]))

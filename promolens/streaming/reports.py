"""Streaming versions of the bracket, campaign, KPI and conversion reports."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promolens.functions.brackets import discount_bracket
from promolens.functions.money import money_sum, ratio
from promolens.operators.reports import bracket_totals, kpis_from_totals, metrics_from_totals
from promolens.schema import EXPOSURES, PURCHASES
from promolens.sources.versions import drop_version, read_published, write_version

# Versions of a report that one run leaves in place.
KEPT = 20

# Files per micro-batch unless a caller says otherwise: keeps a backlog
# (say, after an outage) from turning into one enormous batch.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_arriving(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                  file_glob: str | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, in ``schema``;
    ``file_glob`` restricts it to matching file names."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def bracket_stream_totals(purchases: DataFrame) -> DataFrame:
    return bracket_totals(purchases, discount_bracket)


def finish_bracket_metrics(totals: DataFrame) -> DataFrame:
    return metrics_from_totals(totals, "rows")


def campaign_stream_totals(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("campaign_id")
            .agg(money_sum(F.col("final_price")).alias("gmv"), F.count(F.lit(1)).alias("orders")))


def kpi_stream_totals(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.count(F.lit(1)).alias("rows"), money_sum(F.col("final_price")).alias("gmv"),
                         F.count("final_price").alias("final_prices"),
                         money_sum(F.col("original_price")).alias("original"))


def conversion_stream_totals(exposures: DataFrame) -> DataFrame:
    return (exposures.groupBy("campaign_id", "discount_bracket")
            .agg(F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions")))


def finish_conversion(totals: DataFrame) -> DataFrame:
    return totals.withColumn("cr", ratio(F.col("conversions"), F.col("impressions")))


def _identity(df: DataFrame) -> DataFrame:
    return df


def read_report(spark: SparkSession, result_path: str) -> DataFrame:
    """The report as the latest finished batch left it; later batches do not disturb it
    until ``KEPT`` more have finished."""
    return read_published(spark, result_path)


def start_report(totals: DataFrame, finish: Callable[[DataFrame], DataFrame], result_path: str,
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Maintain ``finish(totals)`` at ``result_path``.

    The streaming aggregation runs in complete mode, so every micro-batch
    sees the full (small) set of totals and publishes them as a version of
    their own.  The last ``KEPT`` versions of this run stay, for readers that
    still use them.
    """
    written: deque[str] = deque()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        written.append(write_version(finish(batch).repartition(1), result_path))
        if len(written) > KEPT:
            drop_version(batch.sparkSession, written.popleft())

    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


REPORTS: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame],
                         Callable[[DataFrame], DataFrame]]] = {
    "bracket_metrics": (PURCHASES, bracket_stream_totals, finish_bracket_metrics),
    "campaign_gmv": (PURCHASES, campaign_stream_totals, _identity),
    "kpis": (PURCHASES, kpi_stream_totals, kpis_from_totals),
    "conversion_by_campaign_bracket": (EXPOSURES, conversion_stream_totals, finish_conversion),
}


def run_report(spark: SparkSession, report: str, source: str, result_path: str, checkpoint: str,
               max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
               file_glob: str | None = None) -> DataFrame:
    """Process every file now in the ``source`` folder (resuming from
    ``checkpoint``) and return the report as it stands afterwards."""
    schema, totals_of, finish = REPORTS[report]
    stream = read_arriving(spark, source, schema, max_files_per_trigger, file_glob)
    query = start_report(totals_of(stream), finish, result_path, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_report(spark, result_path)

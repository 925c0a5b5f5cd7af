"""Continuous ingest of landed order lines, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolens.schema import PURCHASE_FEED, TYPED_FEED
from promolens.sources.feed import RAW_COLUMNS, REASON, split_feed
from promolens.streaming.reports import DEFAULT_FILES_PER_TRIGGER, read_arriving

BATCH = "batch_id"


def start_feed_ingest(feed: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch's typed rows and quarantined lines.

    Every batch writes into its own ``batch_id=<query>-<n>`` folder of both
    outputs, replacing that folder.  A batch replayed after a failure
    therefore rewrites its own folders instead of appending twice, so each
    line lands in exactly one output exactly once.  The query's id comes from
    its checkpoint: jobs with checkpoints of their own can share the outputs.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch is bounded by the files-per-trigger limit, so it is
        # kept for its two writes instead of reading the landed files twice.
        batch.persist()
        query_id = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        folder = f"{BATCH}={query_id}-{epoch_id}"
        try:
            good, bad = split_feed(batch)
            good.write.mode("overwrite").parquet(f"{typed_path}/{folder}")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/{folder}")
        finally:
            batch.unpersist()

    writer = (feed.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, typed_path: str) -> DataFrame:
    """All typed rows appended so far, in the purchases types."""
    df = spark.read.option("basePath", typed_path).parquet(typed_path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TYPED_FEED.fields])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    df = spark.read.option("basePath", quarantine_path).parquet(quarantine_path)
    return df.select(*RAW_COLUMNS, REASON)


def run_feed_ingest(spark: SparkSession, source: str, typed_path: str, quarantine_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                    file_glob: str | None = None) -> DataFrame:
    """Ingest every file now in the ``source`` folder and return all typed rows."""
    stream = read_arriving(spark, source, PURCHASE_FEED, max_files_per_trigger, file_glob)
    query = start_feed_ingest(stream, typed_path, quarantine_path, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_ingested(spark, typed_path)

"""Continuous cleaning and counting of arriving reports (Structured Streaming).

Sources are folders that receive new Parquet files as reports or scored rows
arrive. Every query keeps its progress and its aggregation state in its own
checkpoint folder, so it can stop at any point and restart without loss or
double counting:

- ``stream_silver`` appends cleaned rows under their event-date folders with
  the file sink, whose commit log makes each micro-batch land exactly once.
- Running counts keep one state row per key (city, date or confusion cell) and
  publish the complete, current table each micro-batch, replacing the previous
  snapshot; a replayed micro-batch rewrites the same snapshot. No watermark is
  set, because late reports must still count, however old; the state stays one
  row per key.
- Scored rows are deduplicated on (run_id, ID) before counting, so a retried
  write arriving in a later batch counts once. That state holds every key seen;
  on a large stream give the session a disk-backed state store
  (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).

``run`` drains what is available (``availableNow``) and returns; pass
``continuous=True`` to keep the query running with a processing-time trigger
every ``interval``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlake.operators import evaluation, marts
from roadlake.operators.cleaning import clean_reports
from roadlake.schemas import DATE_PARTS, RAW_SCHEMA

DEFAULT_TRIGGER = "1 minute"


def arriving(spark: SparkSession, source_dir: str, schema: StructType = RAW_SCHEMA,
             files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, continuous: bool, interval: str, spark: SparkSession | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; a new stateful query gets ``state_partitions`` state partitions.

    The number of state partitions is fixed when a query first starts and is
    kept in its checkpoint, so later restarts keep it whatever the session says.
    """
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    if spark is None or state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_silver(reports: DataFrame, silver_path: str, checkpoint: str, continuous: bool = False,
                  interval: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Clean arriving reports and append them under their event-date folders.

    Read the result at ``silver_path`` itself: the file sink's commit log there
    lists exactly the files of finished micro-batches, while a glob below it
    could also see files of an interrupted one. Rows are first brought together by
    date, so that a micro-batch writes few files for each folder, not one for each task.
    """
    writer = (
        clean_reports(reports)
        .hint("rebalance", *DATE_PARTS)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*DATE_PARTS)
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, continuous, interval)


def _snapshot(path: str, shape: Callable[[DataFrame], DataFrame] = lambda df: df):
    def publish(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(path)

    return publish


def stream_counts(rows: DataFrame, keys: Sequence[str], out_path: str, checkpoint: str,
                  shape: Callable[[DataFrame], DataFrame] = lambda df: df,
                  continuous: bool = False, interval: str = DEFAULT_TRIGGER,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Keep running row counts per key and publish the whole table each batch.

    ``state_partitions`` sizes the aggregation state of a new query (default:
    the session's shuffle partitions); size it to the number of keys.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot(out_path, shape))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, continuous, interval, rows.sparkSession, state_partitions)


def stream_city_counts(reports: DataFrame, out_path: str, checkpoint: str, continuous: bool = False,
                       interval: str = DEFAULT_TRIGGER, state_partitions: int | None = None) -> StreamingQuery:
    """Running accident rows per normalized city."""
    rows = clean_reports(reports).select("City")
    return stream_counts(rows, ["City"], out_path, checkpoint, continuous=continuous, interval=interval,
                         state_partitions=state_partitions)


def stream_top_cities(reports: DataFrame, gold_path: str, checkpoint: str, k: int = 20,
                      continuous: bool = False, interval: str = DEFAULT_TRIGGER,
                      state_partitions: int | None = None) -> StreamingQuery:
    """The gold ranking, republished from the running city counts each batch."""
    rows = clean_reports(reports).select("City")
    return stream_counts(
        rows, ["City"], gold_path, checkpoint,
        shape=lambda counts: marts.top_k(counts, k, ties=["City"]),
        continuous=continuous, interval=interval, state_partitions=state_partitions,
    )


def stream_daily_counts(reports: DataFrame, out_path: str, checkpoint: str, continuous: bool = False,
                        interval: str = DEFAULT_TRIGGER, state_partitions: int | None = None) -> StreamingQuery:
    """Running accident rows per event date, late reports included."""
    rows = clean_reports(reports).select(*DATE_PARTS)
    return stream_counts(rows, list(DATE_PARTS), out_path, checkpoint, continuous=continuous, interval=interval,
                         state_partitions=state_partitions)


def stream_confusion_by_run(scored: DataFrame, out_path: str, checkpoint: str, continuous: bool = False,
                            interval: str = DEFAULT_TRIGGER, state_partitions: int | None = None) -> StreamingQuery:
    """Running confusion cells per model run; each (run_id, ID) counts once."""
    rows = evaluation.distinct_scored(scored, labeled_only=True)
    keys = ["run_id", "Severity", "prediction"]
    return stream_counts(rows, keys, out_path, checkpoint, continuous=continuous, interval=interval,
                         state_partitions=state_partitions)

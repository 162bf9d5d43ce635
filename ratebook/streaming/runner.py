"""Sources, exactly-once sinks and triggers shared by the streaming jobs."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ratebook.session import session_settings, filter_unset_settings
from ratebook.sources import scratch
from ratebook.sources.filesystem import Folder
from ratebook.sources.table import MicroBatch, Table

# State is unbounded without watermarks, so store it on disk unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under `path` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", True).parquet(path)


def create_parquet_writer(
    stream_df: DataFrame, output_path: str, checkpoint: str
) -> DataStreamWriter:
    """Create a Parquet append writer. Spark's file sink log hides partially written batches."""
    return stream_df.writeStream.format("parquet").options(
        path=output_path, checkpointLocation=checkpoint
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], object],
    checkpoint: str,
) -> DataStreamWriter:
    """Call `handler` with each batch's new or updated rows. A batch may be replayed after a failure.

    The batch is materialized first, so stateful operators run once however often it is read.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(Folder(spark, checkpoint).read_text("metadata"))["id"]
        with scratch.scope(spark):
            folder = scratch.create_scratch_folder(spark, "batch")
            batch_df.write.mode("append").parquet(folder)
            handler(
                spark.read.schema(batch_df.schema).parquet(folder),
                MicroBatch(stream_id, batch_id),
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint)


def create_merge_writer(
    stream_df: DataFrame,
    table: Table,
    merge_fn: Callable[[Table, DataFrame, MicroBatch], Table],
    checkpoint: str,
) -> DataStreamWriter:
    """Apply `merge_fn` to `table` exactly once per batch. It must pass the batch to its commit."""

    def merge_if_uncommitted(batch_df: DataFrame, batch: MicroBatch) -> None:
        latest_table = table.latest()
        if not latest_table.has_committed(batch):
            merge_fn(latest_table, batch_df, batch)

    return for_each_batch(stream_df, merge_if_uncommitted, checkpoint)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    _start_query(spark, writer.trigger(availableNow=True)).awaitTermination()


def start_with_interval(
    spark: SparkSession, writer: DataStreamWriter, interval: str
) -> StreamingQuery:
    """Start a background query that triggers a batch every `interval`, such as "1 minute"."""
    return _start_query(spark, writer.trigger(processingTime=interval))


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    with session_settings(spark, filter_unset_settings(spark, _STATE_STORE_SETTINGS)):
        return writer.start()

"""Streaming deduplication that handles arbitrarily late and high-volume duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Every row is kept in state, since a duplicate can arrive at any time. Streaming `dropDuplicates`
    shuffles without partial aggregation, so a heavily duplicated row would skew a single task. An
    aggregation combines duplicates map-side first. In a stream, `current_timestamp` is the batch
    timestamp, so a row is new if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

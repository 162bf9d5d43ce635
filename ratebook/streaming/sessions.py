"""Sessionization of the message feed by origin system.

Spark's session windows require a watermark, which would drop late messages, and process all of an
origin's messages in one task. Instead, sessions are built by merging time spans. Each batch is
pre-aggregated to one span per origin and time slot, so even for a skewed origin the row count is
bounded by the number of slots.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebook import schemas
from ratebook.functions.dates import time_slot, timestamp_literal
from ratebook.operators.unions import stack
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.copies import deduplicate_stream
from ratebook.streaming.runner import create_merge_writer

SESSIONS = schemas.columns(
    origin=schemas.STRING,
    first_sent_at=schemas.TIMESTAMP,
    last_sent_at=schemas.TIMESTAMP,
    messages=schemas.LONG,
    newest_rate_date=schemas.DATE,
)


def track_sessions(
    feed: DataFrame, root: str, checkpoint: str, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Maintain one row per session in the table at `root`. Inactivity beyond `gap` ends a session.

    A late message may extend an existing session or merge two sessions.
    """

    def merge_batch(table: Table, spans_df: DataFrame, batch: MicroBatch) -> Table:
        earliest, latest = spans_df.agg(
            F.min("first_sent_at"), F.max("last_sent_at")
        ).first()
        candidate_sessions_df = table.read().filter(
            (F.col("last_sent_at") >= timestamp_literal(earliest) - gap)
            & (F.col("first_sent_at") <= timestamp_literal(latest) + gap)
        )
        # A merged session takes the start time of one of its spans, so it stays in these partitions.
        affected_partitions = table.partitions_of(
            stack(spans_df, candidate_sessions_df)
        )
        sessions_df = merge_spans(stack(table.read(affected_partitions), spans_df), gap)
        return table.replace_partitions(affected_partitions, sessions_df, batch=batch)

    messages_df = deduplicate_stream(
        feed.select("message_id", "origin", "sent_at", "rate_date")
    )
    spans_df = messages_df.select(
        "origin", "sent_at", "sent_at", F.lit(1).cast("bigint"), "rate_date"
    ).toDF(*SESSIONS.names)
    partition_expr = "year(first_sent_at) * 100 + month(first_sent_at)"
    table = Table.open_or_create(
        feed.sparkSession, root, SESSIONS, partition_by=partition_expr
    )
    return create_merge_writer(spans_df, table, merge_batch, checkpoint)


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each origin's spans that overlap or are at most `gap` apart."""
    # Spans that start in the same slot of length `gap` always belong to the same session.
    slots_df = spans_df.groupBy("origin", time_slot(F.col("first_sent_at"), gap)).agg(
        *_span_aggregates()
    )
    window = Window.partitionBy("origin").orderBy("first_sent_at")
    prev_max_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots_df.withColumn("after_pause", F.col("first_sent_at") > prev_max_end + gap)
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy("origin", "session")
        .agg(*_span_aggregates())
        .drop("session")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("messages").alias("messages"),
        F.max("newest_rate_date").alias("newest_rate_date"),
    ]

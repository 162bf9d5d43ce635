"""Hourly metrics for the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebook import schemas
from ratebook.functions.dates import hour_start
from ratebook.operators.unions import stack
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.copies import deduplicate_stream
from ratebook.streaming.runner import create_merge_writer

HOURLY_METRICS = schemas.columns(
    hour_start=schemas.TIMESTAMP,
    messages=schemas.LONG,
    currencies=schemas.LONG,
    late_messages=schemas.LONG,
    incomplete_messages=schemas.LONG,
)


def monitor_feed(feed: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Maintain metrics per hour of `sent_at` in the table at `root`, counting each message once.

    The metrics count messages, distinct currencies, late messages and incomplete messages. A
    message is late if its `rate_date` is earlier than the date it was sent.
    """

    def merge_batch(table: Table, events_df: DataFrame, batch: MicroBatch) -> Table:
        increments_df = events_df.groupBy("hour_start").agg(
            F.count("message_id").alias("messages"),
            F.count("iso_currency").alias("currencies"),
            F.count_if("is_late").alias("late_messages"),
            F.count_if("is_incomplete").alias("incomplete_messages"),
        )
        affected_partitions = table.partitions_of(events_df)
        by_hour = stack(table.read(affected_partitions), increments_df).groupBy(
            "hour_start"
        )
        totals_df = by_hour.agg(
            *(F.sum(name).alias(name) for name in HOURLY_METRICS.names[1:])
        )
        return table.replace_partitions(affected_partitions, totals_df, batch=batch)

    table = Table.open_or_create(
        feed.sparkSession, root, HOURLY_METRICS, partition_by="year(hour_start)"
    )
    return create_merge_writer(
        _build_count_events(feed), table, merge_batch, checkpoint
    )


def _build_count_events(feed: DataFrame) -> DataFrame:
    """Emit one row per new message and one for each currency's first occurrence in an hour.

    This makes the distinct count additive, so no state entry grows with hourly message volume.
    """
    flagged_df = feed.select(
        "message_id",
        "iso_currency",
        hour_start("sent_at").alias("hour_start"),
        (F.col("rate_date") < F.col("sent_at").cast("date")).alias("is_late"),
        F.greatest(*map(F.isnull, schemas.RATES.names)).alias("is_incomplete"),
    )
    hourly_currencies_df = flagged_df.select("hour_start", "iso_currency").dropna()
    return deduplicate_stream(
        stack(flagged_df.drop("iso_currency"), hourly_currencies_df)
    )

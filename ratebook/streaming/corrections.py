"""Alerts for rates that the feed corrects shortly after sending them.

A stream-stream join would send all messages for a currency and date to one task and compare every
pair. Instead, earlier messages are stored in a history table, and only messages with different
rates in the same or adjacent time buckets are joined, with the work distributed across all tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.functions.dates import time_slot
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.unions import stack
from ratebook.schemas import RATE_KEY
from ratebook.sources import scratch
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.copies import deduplicate_stream
from ratebook.streaming.runner import for_each_batch

ALERTS = schemas.columns(
    earlier_id=schemas.LONG,
    later_id=schemas.LONG,
    iso_currency=schemas.STRING,
    rate_date=schemas.DATE,
    earlier_rate=schemas.DOUBLE,
    later_rate=schemas.DOUBLE,
    corrected_at=schemas.TIMESTAMP,
)
SENT_RATES = StructType(
    [
        schemas.FEED[name]
        for name in ("message_id", "sent_at", *RATE_KEY, "exch_rate_usd")
    ]
)

# Each batch adds a folder to every monthly partition it writes to. Compact at this many folders.
BUCKETS_PER_MONTH = 16


def alert_on_corrections(
    feed: DataFrame, root: str, checkpoint: str, within: timedelta = timedelta(days=7)
) -> DataStreamWriter:
    """Append the `corrections` detected in each batch to the table at `root`.

    The message history is part of the stream's state and is stored in `<checkpoint>/sent-rates`.
    """
    spark = feed.sparkSession
    alerts_table = Table.open_or_create(spark, root, ALERTS)
    history_table = Table.open_or_create(
        spark,
        f"{checkpoint}/sent-rates",
        SENT_RATES,
        partition_by="year(rate_date) * 100 + month(rate_date)",
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Commit alerts first: the history must not contain this batch until they are committed.
        alerts = alerts_table.latest()
        history = history_table.latest()
        if not alerts.has_committed(batch):
            history_df = history.read(history.partitions_of(batch_df))
            alerts.append(corrections(batch_df, history_df, within), batch=batch)
        if not history.has_committed(batch):
            partitions_to_compact = history.fragmented(BUCKETS_PER_MONTH)
            combined_df = stack(history.read(partitions_to_compact), batch_df)
            history.replace_partitions(partitions_to_compact, combined_df, batch=batch)

    messages_df = deduplicate_stream(feed.select(*SENT_RATES.names).dropna())
    return for_each_batch(messages_df, process_batch, checkpoint)


def corrections(
    batch_df: DataFrame, history_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return one alert per correction pair that has at least one message in `batch_df`.

    Two messages form a correction pair if they have different USD rates for the same currency and
    date, and the later one was sent strictly after the earlier one and at most `within` after it.
    """
    history_df = skew_aware_join(history_df, batch_df, RATE_KEY, "semi")
    messages_df = _find_conflicting_messages(
        stack(
            batch_df.withColumn("is_new", F.lit(True)),
            history_df.withColumn("is_new", F.lit(False)),
        )
    )
    new_df = _bucket_messages(messages_df.filter("is_new"), "new", within)
    other_df = _bucket_messages(messages_df, "other", within)

    # Join buckets before messages, so equal rates and distant timestamps are never paired.
    new_keys = new_df.columns[:-1]
    other_keys = other_df.columns[:-1]
    # A few buckets can fan out into many alerts, so parallelism must not depend on input size.
    num_partitions = batch_df.sparkSession.sparkContext.defaultParallelism
    new_buckets_df = (
        new_df.select(*new_keys).distinct().repartition(num_partitions, *new_keys)
    )
    nearby_slots = F.explode(F.sequence(F.col("new_slot") - 1, F.col("new_slot") + 1))
    bucket_pairs_df = skew_aware_join(
        new_buckets_df.withColumn("other_slot", nearby_slots),
        other_df.select(*other_keys).distinct(),
        [*RATE_KEY, "other_slot"],
    ).filter(F.col("new_rate") != F.col("other_rate"))
    pairs_df = skew_aware_join(
        skew_aware_join(bucket_pairs_df, new_df, new_keys), other_df, other_keys
    )

    earlier = F.least("new", "other")
    later = F.greatest("new", "other")
    delay = later["sent_at"] - earlier["sent_at"]
    # The self-join matches two new messages in both orders, so keep only one ordering.
    is_canonical_pair = ~F.col("other.is_new") | (
        F.col("new.sent_at") < F.col("other.sent_at")
    )
    return pairs_df.filter(
        is_canonical_pair & (delay > timedelta(0)) & (delay <= within)
    ).select(
        earlier["message_id"].alias("earlier_id"),
        later["message_id"].alias("later_id"),
        *RATE_KEY,
        earlier["exch_rate_usd"].alias("earlier_rate"),
        later["exch_rate_usd"].alias("later_rate"),
        later["sent_at"].alias("corrected_at"),
    )


def _find_conflicting_messages(messages_df: DataFrame) -> DataFrame:
    """Filter to the few rate keys with a new message and multiple distinct rates and send times."""
    rates_differ, times_differ = (
        F.min(name) < F.max(name) for name in ("exch_rate_usd", "sent_at")
    )
    has_conflict = F.bool_or("is_new") & rates_differ & times_differ
    keys_df = (
        messages_df.groupBy(*RATE_KEY)
        .agg(has_conflict.alias("differ"))
        .filter("differ")
    )
    conflicts_df = skew_aware_join(
        messages_df, scratch.materialize(keys_df, "disputes"), RATE_KEY, "semi"
    )
    return scratch.materialize(conflicts_df, "disputed-messages")


def _bucket_messages(messages_df: DataFrame, side: str, within: timedelta) -> DataFrame:
    """Select the bucket key (currency, date, rate, time slot), then the message as struct `side`."""
    return messages_df.select(
        *RATE_KEY,
        F.col("exch_rate_usd").alias(f"{side}_rate"),
        time_slot(F.col("sent_at"), within).alias(f"{side}_slot"),
        F.struct("sent_at", "message_id", "exch_rate_usd", "is_new").alias(side),
    )

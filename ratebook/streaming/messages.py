"""Streaming jobs that ingest the message feed and maintain a table of the latest rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.operators.unions import stack
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.copies import deduplicate_stream
from ratebook.streaming.runner import create_merge_writer

LATEST_RATES = StructType(
    [*schemas.RATES, schemas.FEED["sent_at"], schemas.FEED["message_id"]]
)


def land_messages(feed: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Deduplicate messages on all columns and append them to the table at `root`."""

    def append_batch(target: Table, batch_df: DataFrame, batch: MicroBatch) -> Table:
        return target.append(batch_df, batch=batch)

    table = Table.open_or_create(feed.sparkSession, root, schemas.FEED)
    return create_merge_writer(
        deduplicate_stream(feed), table, append_batch, checkpoint
    )


def keep_board(feed: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Maintain each currency's latest message with a positive USD rate in the table at `root`.

    Messages are ordered by `rate_date` first, so a late correction to an older date has no effect.
    All state lives in the table, so Spark's state store is not used.
    """

    def merge_batch(target: Table, batch_df: DataFrame, batch: MicroBatch) -> Table:
        return target.overwrite(
            _get_latest_per_currency(stack(target.read(), batch_df)), batch=batch
        )

    valid_df = feed.dropna(subset=list(schemas.RATE_KEY)).filter(
        F.col("exch_rate_usd") > 0
    )
    table = Table.open_or_create(feed.sparkSession, root, LATEST_RATES)
    return create_merge_writer(
        valid_df.select(*LATEST_RATES.names), table, merge_batch, checkpoint
    )


def _get_latest_per_currency(messages_df: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "rate_date", "sent_at", "message_id", "exch_rate_usd", "exch_rate_per_usd"
    )
    latest_df = messages_df.groupBy("iso_currency").agg(
        F.max(sort_key).alias("message")
    )
    return latest_df.select("iso_currency", "message.*")

"""Streaming loads into the exchange-rate index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratebook.config import FX_INDEX, RateIndex
from ratebook.operators.pairs import to_observations
from ratebook.operators.unions import stack
from ratebook.operators.versions import (
    get_latest_versions,
    with_load_timestamp,
    version_sort_key,
)
from ratebook.plans.loads.daily import last_loaded_date, rates_after
from ratebook.schemas import OBSERVATION_KEY, OBSERVATIONS
from ratebook.sources import scratch
from ratebook.sources.store import filter_by_index
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.runner import create_parquet_writer, create_merge_writer

_INITIAL_BATCH = MicroBatch("first content", 0)


def load_rates(
    rates_df: DataFrame,
    items_df: DataFrame,
    output_path: str,
    checkpoint: str,
    index: RateIndex = FX_INDEX,
) -> DataStreamWriter:
    """Append both directions of each incoming rate to the Parquet directory at `output_path`.

    Progress is tracked by file rather than by date, so unlike the daily job this loads late rows.
    The item catalog is static: restart the stream to pick up new currency pairs.
    """
    observations_df = to_observations(
        rates_after(rates_df, index.history_start), items_df, index
    )
    return create_parquet_writer(
        with_load_timestamp(observations_df), output_path, checkpoint
    )


def open_live_index(
    observations_df: DataFrame, root: str, index: RateIndex = FX_INDEX
) -> Table:
    """Open the target table for `upsert_feed`, seeding it with the index's latest stored versions.

    Nearly all messages refer to recent dates, so the table is partitioned by month starting from
    the year before the last stored date, and by year for older data.
    """
    spark = observations_df.sparkSession
    stored_df = filter_by_index(observations_df, index.index_id)
    if not Table.exists(spark, root):
        cutoff_year = last_loaded_date(stored_df, index).year - 1
        month_expr = (
            f"if(year(data_timestamp) >= {cutoff_year}, month(data_timestamp), 0)"
        )
        partition_expr = f"coalesce(year(data_timestamp) * 100 + {month_expr}, 0)"
        Table.create(spark, root, OBSERVATIONS, partition_by=partition_expr)
    table = Table.open(spark, root)
    if table.has_committed(_INITIAL_BATCH):
        return table
    return table.append(
        get_latest_versions(stored_df), rebalance=True, batch=_INITIAL_BATCH
    )


def upsert_feed(
    feed: DataFrame,
    items_df: DataFrame,
    table: Table,
    checkpoint: str,
    index: RateIndex = FX_INDEX,
) -> DataStreamWriter:
    """Upsert the feed into `table`, keeping one row per item and date.

    A message's `sent_at` becomes its `createdate`, so a correction overwrites the earlier value,
    while a late-arriving older message is ignored.
    """

    def merge_batch(target: Table, batch_df: DataFrame, batch: MicroBatch) -> Table:
        observations_df = to_observations(
            batch_df, items_df, index, keep=["createdate"]
        )
        return _merge_versions(target, observations_df, batch)

    valid_df = feed.filter(F.col("rate_date").isNotNull()).drop("message_id", "origin")
    return create_merge_writer(
        valid_df.withColumnRenamed("sent_at", "createdate"),
        table,
        merge_batch,
        checkpoint,
    )


def _merge_versions(
    table: Table, observations_df: DataFrame, batch: MicroBatch
) -> Table:
    """Upsert observations, rewriting only the partitions that receive a new key or newer version."""
    incoming_df = scratch.materialize(get_latest_versions(observations_df), "offered")
    stored_df = table.read(table.partitions_of(incoming_df))
    stored_versions_df = stored_df.select(
        *OBSERVATION_KEY, version_sort_key().alias("rival")
    )
    # The join key is unique on both sides, so there is no skew.
    joined_df = incoming_df.join(stored_versions_df, list(OBSERVATION_KEY), "left")
    should_upsert = F.col("rival").isNull() | (version_sort_key() > F.col("rival"))
    upserts_df = scratch.materialize(
        joined_df.filter(should_upsert).drop("rival"), "winners"
    )
    affected_partitions = table.partitions_of(upserts_df)
    if not affected_partitions:
        return table
    unchanged_df = table.read(affected_partitions).join(
        upserts_df, list(OBSERVATION_KEY), "anti"
    )
    return table.replace_partitions(
        affected_partitions, stack(unchanged_df, upserts_df), batch=batch
    )

"""Jobs that remove rows from the store.

Each job rewrites only the index partitions with rows to delete and commits atomically, so a failure
before the commit leaves the store unchanged. A no-op job writes no files or new table version.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.tickers import expand_codes_to_tickers
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import filter_items_by_level
from ratebook.operators.unions import stack
from ratebook.operators.versions import get_latest_versions, with_load_timestamp
from ratebook.plans.ingest.staged import cast_staged_rows, split_and_write_batch
from ratebook.schemas import OBSERVATION_KEY, OBSERVATIONS
from ratebook.sources import scratch
from ratebook.sources.literals import create_literal_df
from ratebook.sources.store import read_indexes
from ratebook.sources.table import Table


def keep_latest_versions(target: Table, listed_indexes: DataFrame) -> Table:
    """Deduplicate the listed indexes, keeping only the latest version of each observation."""
    return merge_observations(
        target, create_literal_df(target.spark, [], OBSERVATIONS), listed_indexes
    )


def merge_observations(
    target: Table, batch_df: DataFrame, listed_indexes: DataFrame
) -> Table:
    """Merge timestamped observations, keeping the latest version per key in the listed indexes.

    One scan of the listed indexes finds duplicate keys, and a second rewrites the partitions that
    contain them. Rows of `batch_df` in all other partitions are simply appended.
    """
    listed_partitions = target.partitions_of(
        listed_indexes.filter(F.col("index_id").isNotNull())
    )
    candidates_df = stack(
        read_indexes(target, listed_partitions),
        batch_df.filter(F.col("index_id").isin(listed_partitions)),
    )
    latest_df = scratch.materialize(
        get_latest_versions(candidates_df, only_repeated=True), "winners"
    )
    affected_partitions = target.partitions_of(latest_df)
    if not affected_partitions and batch_df.isEmpty():
        return target
    combined_df = stack(read_indexes(target, affected_partitions), batch_df)
    # Adaptive query execution can split a hot key in this join, avoiding a third scan to detect it.
    join_condition = [
        combined_df[name].eqNullSafe(latest_df[name]) for name in OBSERVATION_KEY
    ]
    unmatched_df = combined_df.join(latest_df, join_condition, "anti")
    return target.replace_partitions(
        affected_partitions, stack(unmatched_df, latest_df)
    )


def merge_staged_batch(
    target: Table,
    staged_df: DataFrame,
    listed_indexes: DataFrame,
    batch_dir: str,
    *,
    loaded_at: datetime | None = None,
) -> Table:
    """Merge the valid rows of a text-typed batch; the rest go to `<batch_folder>/quarantined`."""
    accepted_df = split_and_write_batch(
        cast_staged_rows(staged_df), batch_dir
    ).accepted.read()
    return merge_observations(
        target, with_load_timestamp(accepted_df, loaded_at), listed_indexes
    )


def purge_excluded(
    target: Table, items: DataFrame, index: RateIndex = FX_INDEX
) -> Table:
    """Delete, from every index, the series of the currencies that `index` excludes."""
    join_keys = ["granularity_item_id"]
    excluded_df = (
        filter_items_by_level(items, index.level_id)
        .filter(F.col("granularity1").isin(expand_codes_to_tickers(index.excluded)))
        .select(F.col("id").alias(*join_keys))
    )
    series_df = target.read().select("index_id", *join_keys)
    affected_partitions = target.partitions_of(
        skew_aware_join(series_df, excluded_df, join_keys, "semi")
    )
    if not affected_partitions:
        return target
    retained_df = skew_aware_join(
        read_indexes(target, affected_partitions), excluded_df, join_keys, "anti"
    )
    return target.replace_partitions(affected_partitions, retained_df, rebalance=False)


def compact(target: Table, partitions: Collection[int]) -> Table:
    """Compact the small files that appends create in `partitions`, leaving the rows unchanged."""
    return target.replace_partitions(partitions, target.read(partitions))

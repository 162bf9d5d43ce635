"""Dry runs of the maintenance jobs. Each returns the full store as it would be after the job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.versions import with_load_timestamp
from ratebook.plans.ingest.staged import cast_staged_rows, split_and_write_batch
from ratebook.plans.maintenance import rewrites
from ratebook.sources import scratch
from ratebook.sources.dataset import Dataset

_BATCH_LOAD_TIME = datetime(2020, 3, 1)


def deduplicated_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store with superseded versions removed from the listed indexes."""
    dataset = Dataset(spark, data_dir)
    target = dataset.writable_copy("indx_index_data")
    return rewrites.keep_latest_versions(target, dataset.listed_indexes).read()


def store_with_batch_merged(
    spark: SparkSession, data_dir: str, loaded_at: datetime = _BATCH_LOAD_TIME
) -> DataFrame:
    """Return the store after merging the staged batch, with upserts in the listed indexes."""
    dataset = Dataset(spark, data_dir)
    return rewrites.merge_staged_batch(
        dataset.writable_copy("indx_index_data"),
        dataset.staged,
        dataset.listed_indexes,
        scratch.create_scratch_folder(spark, "staged-batch"),
        loaded_at=loaded_at,
    ).read()


def store_with_batch_appended(
    spark: SparkSession, data_dir: str, loaded_at: datetime = _BATCH_LOAD_TIME
) -> DataFrame:
    """Return the store after appending the valid staged rows with no duplicate key check."""
    dataset = Dataset(spark, data_dir)
    batch = split_and_write_batch(
        cast_staged_rows(dataset.staged),
        scratch.create_scratch_folder(spark, "staged-batch"),
    )
    accepted_df = with_load_timestamp(batch.accepted.read(), loaded_at)
    return (
        dataset.writable_copy("indx_index_data")
        .append(accepted_df, rebalance=True)
        .read()
    )


def purged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after purging the series of excluded currencies."""
    dataset = Dataset(spark, data_dir)
    return rewrites.purge_excluded(
        dataset.writable_copy("indx_index_data"), dataset.items
    ).read()

"""Dry runs of the loads against a clone of the store, and load audit reports."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import DRAFT_INDEX, FX_INDEX, PREVIEW_ROWS, PSEUDO_CURRENCIES
from ratebook.operators.ordering import sort_rows
from ratebook.operators.unions import stack
from ratebook.plans.loads import audit, by_name, gaps
from ratebook.plans.loads.catch_up import run_catch_up
from ratebook.plans.loads.revisions import load_revised_values
from ratebook.sources import scratch
from ratebook.sources.dataset import Dataset
from ratebook.sources.store import create_store
from ratebook.sources.table import Table

_DRAFT_INDEX_EXCLUDING_PSEUDO = replace(DRAFT_INDEX, excluded=PSEUDO_CURRENCIES)


def load_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations appended by backfilling all gaps."""
    before, after = _dry_run_load(gaps.load_missing_keys, Dataset(spark, data_dir))
    return after.written_since(before).drop("createdate")


def load_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index after backfilling missing dates; `appended` flags the new rows."""
    before, after = _dry_run_load(gaps.load_missing_dates, Dataset(spark, data_dir))
    return _flag_appended_rows(before, after, FX_INDEX.index_id)


def new_ticker_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations appended by backfilling history for currency pairs added late."""
    before, after = _dry_run_load(gaps.load_earlier_history, Dataset(spark, data_dir))
    return after.written_since(before).drop("createdate")


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions appended by loading the vendor's revised values."""
    before, after = _dry_run_load(load_revised_values, Dataset(spark, data_dir))
    return after.written_since(before).drop("createdate")


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log from replaying the entire feed as daily loads into an empty store."""
    dataset = Dataset(spark, data_dir)
    target = create_store(spark, scratch.create_scratch_folder(spark, "catch-up"))
    return run_catch_up(dataset.feed, dataset.items, target).log


def index_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the draft index, sorted by date descending."""
    dataset = Dataset(spark, data_dir)
    history_df = by_name.build_history_by_name(
        dataset.rates, dataset.currencies, dataset.items
    )
    return sort_rows(history_df, [F.desc_nulls_last("data_timestamp")])


def description_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview name-matched history in the staging schema, by descending item, date and value."""
    dataset = Dataset(spark, data_dir)
    history_df = by_name.build_history_by_name(
        dataset.rates, dataset.currencies, dataset.items, _DRAFT_INDEX_EXCLUDING_PSEUDO
    )
    sort_order = map(
        F.desc_nulls_last, ["granularity_item_id", "data_timestamp", "data_value"]
    )
    return (
        history_df.select(*by_name.STAGING_SCHEMA.names)
        .orderBy(*sort_order)
        .limit(rows)
    )


def stage_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft index after inserting name-matched history; `appended` flags new rows."""
    dataset = Dataset(spark, data_dir)
    history_df = by_name.build_history_by_name(
        dataset.rates, dataset.currencies, dataset.items, _DRAFT_INDEX_EXCLUDING_PSEUDO
    )
    before = dataset.writable_copy("indx_index_data")
    return _flag_appended_rows(
        before, by_name.stage_and_insert(history_df, before), DRAFT_INDEX.index_id
    )


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming tickers that are missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    return audit.find_dropped_tickers(
        dataset.rates, dataset.items, dataset.observations
    )


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor quotes by currency and daily load outcome."""
    dataset = Dataset(spark, data_dir)
    return audit.summarize_quote_outcomes(
        dataset.rates, dataset.items, dataset.observations
    )


def source_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that are missing, extra or different compared with vendor data."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile(dataset.rates, dataset.items, dataset.observations)


def _dry_run_load(
    load_fn: Callable[[DataFrame, DataFrame, Table], Table], dataset: Dataset
) -> tuple[Table, Table]:
    """Run `load_fn` on a clone of the store and return the before and after snapshots.

    The load runs twice to simulate a scheduler retry, exposing duplicates if it is not idempotent.
    """
    before = dataset.writable_copy("indx_index_data")
    load_fn(dataset.rates, dataset.items, before)
    return before, load_fn(dataset.rates, dataset.items, before.latest())


def _flag_appended_rows(before: Table, after: Table, index_id: int) -> DataFrame:
    existing_df = before.read([index_id]).withColumn("appended", F.lit(False))
    appended_df = after.written_since(before).withColumn("appended", F.lit(True))
    return stack(existing_df, appended_df).drop("createdate")

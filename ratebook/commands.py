"""CLI entry points for the jobs, taking paths or table names instead of DataFrames."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratebook import schemas
from ratebook.config import DRAFT_INDEX, FX_INDEX, RateIndex
from ratebook.plans.catalog import registration
from ratebook.plans.exports import publications
from ratebook.plans.ingest.rate_files import ingest_rate_files
from ratebook.plans.listing import parse_parameters, discover_queries
from ratebook.plans.loads import by_name, gaps
from ratebook.plans.loads.catch_up import run_catch_up
from ratebook.plans.loads.daily import run_daily_update
from ratebook.plans.loads.database import TableNames, run_database_update
from ratebook.plans.loads.revisions import load_revised_values
from ratebook.plans.maintenance import rewrites
from ratebook.sources.dataset import (
    create_declared_table,
    read_location,
    require_columns,
)
from ratebook.sources.jdbc import Database
from ratebook.sources.store import open_target
from ratebook.sources.table import Table
from ratebook.streaming import corrections, loads, messages, monitor, runner, sessions

_logger = logging.getLogger(__name__)

TABLE_NAMES = tuple(schemas.SCHEMAS_BY_TABLE)
GAP_LOADERS = {
    "keys": gaps.load_missing_keys,
    "dates": gaps.load_missing_dates,
    "history": gaps.load_earlier_history,
    "revisions": load_revised_values,
}
FEED_JOBS = {
    "messages": messages.land_messages,
    "board": messages.keep_board,
    "monitor": monitor.monitor_feed,
    "sessions": sessions.track_sessions,
    "corrections": corrections.alert_on_corrections,
}


def create_table(
    spark: SparkSession, *, table: str, output: str, source: str | None = None
) -> None:
    """Create a writable table, either empty or backed by existing Parquet data."""
    if source is not None:
        require_columns(spark, source, schemas.SCHEMAS_BY_TABLE[table])
    create_declared_table(spark, table, output, source)


def register_index(spark: SparkSession, *, definitions: str, levels: str) -> None:
    """Register the exchange-rate index and its level."""
    registration.insert_row_if_absent(
        Table.open(spark, definitions), registration.FX_DEFINITION
    )
    registration.insert_row_if_absent(
        Table.open(spark, levels), registration.CURRENCY_LEVEL
    )


def register_pairs(
    spark: SparkSession, *, currencies: str, target: str, index: RateIndex = FX_INDEX
) -> None:
    """Insert the currency pairs that are missing from the series catalog."""
    currencies_df = read_location(spark, currencies, schemas.CURRENCIES)
    registration.register_pairs(currencies_df, Table.open(spark, target), index)


def ingest_files(spark: SparkSession, *, inbox: str, output: str) -> None:
    """Ingest new vendor CSV files as typed rates and quarantine invalid records."""
    ingest_rate_files(spark, inbox, output)


def daily_update(
    spark: SparkSession,
    *,
    rates: str,
    items: str,
    target: str,
    index: RateIndex = FX_INDEX,
    since: date | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Append the rates that are newer than the last loaded date."""
    run_daily_update(
        read_location(spark, rates, schemas.RATES),
        read_location(spark, items, schemas.ITEMS),
        open_target(spark, target),
        index,
        since=since,
        loaded_at=loaded_at,
    )


def database_update(
    spark: SparkSession,
    *,
    connections: str,
    source_database: str,
    target_database: str,
    index: RateIndex = FX_INDEX,
    table_names: list[str] | None = None,
) -> None:
    """Run the daily update between two relational databases."""
    jdbc_config = json.loads(Path(connections).read_text(encoding="utf-8"))
    source = Database.named(spark, source_database, jdbc_config)
    target = Database.named(spark, target_database, jdbc_config)
    appended_count = run_database_update(
        source, target, index, TableNames(*table_names or ())
    )
    _logger.info("appended %d observations", appended_count)


def fill_gaps(
    spark: SparkSession,
    *,
    missing: str,
    rates: str,
    items: str,
    target: str,
    index: RateIndex = FX_INDEX,
) -> None:
    """Backfill missing keys, entirely missing dates, history for new pairs, or revised values."""
    GAP_LOADERS[missing](
        read_location(spark, rates, schemas.RATES),
        read_location(spark, items, schemas.ITEMS),
        open_target(spark, target),
        index,
    )


def catch_up(
    spark: SparkSession,
    *,
    feed: str,
    items: str,
    target: str,
    output: str,
    index: RateIndex = FX_INDEX,
) -> None:
    """Load a message backlog one day at a time and append the run log to the output."""
    result = run_catch_up(
        read_location(spark, feed, schemas.FEED),
        read_location(spark, items, schemas.ITEMS),
        open_target(spark, target),
        index,
    )
    result.log.write.mode("append").parquet(output)


def load_by_name(
    spark: SparkSession,
    *,
    rates: str,
    currencies: str,
    items: str,
    target: str,
    index: RateIndex = DRAFT_INDEX,
) -> None:
    """Append the full USD value history of currencies that match a catalog item by name."""
    history_df = by_name.build_history_by_name(
        read_location(spark, rates, schemas.RATES),
        read_location(spark, currencies, schemas.CURRENCIES),
        read_location(spark, items, schemas.ITEMS),
        index,
    )
    by_name.stage_and_insert(history_df, open_target(spark, target))


def merge_batch(
    spark: SparkSession,
    *,
    staged: str,
    listed: str,
    target: str,
    batch_folder: str,
    loaded_at: datetime | None = None,
) -> None:
    """Merge a string-typed staging batch, keeping only latest versions in the listed indexes."""
    rewrites.merge_staged_batch(
        Table.open(spark, target),
        read_location(spark, staged, schemas.STAGED),
        read_location(spark, listed, schemas.INDEX_LIST),
        batch_folder,
        loaded_at=loaded_at,
    )


def deduplicate(spark: SparkSession, *, listed: str, target: str) -> None:
    """Delete all but the latest version of each observation in the listed indexes."""
    listed_indexes_df = read_location(spark, listed, schemas.INDEX_LIST)
    rewrites.keep_latest_versions(Table.open(spark, target), listed_indexes_df)


def purge(
    spark: SparkSession, *, items: str, target: str, index: RateIndex = FX_INDEX
) -> None:
    """Delete the observations of the excluded currencies from every index."""
    items_df = read_location(spark, items, schemas.ITEMS)
    rewrites.purge_excluded(Table.open(spark, target), items_df, index)


def compact(spark: SparkSession, *, target: str, partitions: list[int]) -> None:
    """Compact the small files that repeated appends leave in the given partitions."""
    rewrites.compact(Table.open(spark, target), partitions)


def unused_folders(spark: SparkSession, *, target: str) -> None:
    """List the data directories that the latest table version no longer references."""
    for folder in Table.open(spark, target).unused_folders():
        print(folder)


def export_currencies(
    spark: SparkSession,
    *,
    rates: str,
    items: str,
    currencies: str,
    output: str,
    index: RateIndex = FX_INDEX,
) -> None:
    """Export the code and name of each published currency as CSV and print the output path."""
    export_path = publications.export_currency_map(
        read_location(spark, rates, schemas.RATES),
        read_location(spark, items, schemas.ITEMS),
        read_location(spark, currencies, schemas.CURRENCIES),
        output,
        index,
    )
    print(export_path)


def export_history(
    spark: SparkSession,
    *,
    observations: str,
    items: str,
    output: str,
    index: RateIndex = FX_INDEX,
) -> None:
    """Export the index's current history as CSV partitioned by year and print the output path."""
    export_path = publications.export_history(
        read_location(spark, observations, schemas.OBSERVATIONS),
        read_location(spark, items, schemas.ITEMS),
        output,
        index,
    )
    print(export_path)


def stream_rates(
    spark: SparkSession,
    *,
    inbox: str,
    items: str,
    output: str,
    checkpoint: str,
    index: RateIndex = FX_INDEX,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Load incoming rate files as a stream, including late-arriving rows."""
    rates_df = runner.read_parquet_stream(
        spark, inbox, schemas.RATES, files_per_batch=files_per_batch
    )
    items_df = read_location(spark, items, schemas.ITEMS)
    _run_stream(
        spark, loads.load_rates(rates_df, items_df, output, checkpoint, index), every
    )


def stream_index(
    spark: SparkSession,
    *,
    inbox: str,
    items: str,
    observations: str,
    output: str,
    checkpoint: str,
    index: RateIndex = FX_INDEX,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Upsert the message feed into a live copy of the index."""
    feed_df = runner.read_parquet_stream(
        spark, inbox, schemas.FEED, files_per_batch=files_per_batch
    )
    observations_df = read_location(spark, observations, schemas.OBSERVATIONS)
    items_df = read_location(spark, items, schemas.ITEMS)
    table = loads.open_live_index(observations_df, output, index)
    _run_stream(
        spark, loads.upsert_feed(feed_df, items_df, table, checkpoint, index), every
    )


def stream_feed(
    spark: SparkSession,
    *,
    job: str,
    inbox: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job that ingests or monitors the message feed."""
    feed_df = runner.read_parquet_stream(
        spark, inbox, schemas.FEED, files_per_batch=files_per_batch
    )
    _run_stream(spark, FEED_JOBS[job](feed_df, output, checkpoint), every)


def query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    output: str | None = None,
    parameter: list[str] | None = None,
) -> None:
    """Run a report or dry run. Write the result to a new Parquet directory, or preview it."""
    query_fn = discover_queries()[name]
    result_df = query_fn(spark, data, **parse_parameters(query_fn, parameter or []))
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output)


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, every: str | None
) -> None:
    if every is None:
        runner.run_available_now(spark, writer)
    else:
        runner.start_with_interval(spark, writer, every).awaitTermination()


COMMANDS = (
    create_table,
    register_index,
    register_pairs,
    ingest_files,
    daily_update,
    database_update,
    fill_gaps,
    catch_up,
    load_by_name,
    merge_batch,
    deduplicate,
    purge,
    compact,
    unused_folders,
    export_currencies,
    export_history,
    stream_rates,
    stream_index,
    stream_feed,
    query,
)

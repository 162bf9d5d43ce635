"""Queries over the catalog and currency master, and dry runs of the catalog population jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import DRAFT_INDEX, FX_INDEX, PSEUDO_CURRENCIES
from ratebook.functions.predicates import has_valid_name, is_active
from ratebook.functions.tickers import leading_code
from ratebook.operators.pairs import filter_items_by_level
from ratebook.operators.unions import stack
from ratebook.plans.catalog import coverage, entries
from ratebook.plans.catalog.registration import register_pairs
from ratebook.sources.dataset import Dataset


def active_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active, non-excluded currencies with their names."""
    return entries.get_publishable_currencies(Dataset(spark, data_dir).currencies)


def described_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active currencies that have a valid name, including excluded ones."""
    named_currencies = Dataset(spark, data_dir).currencies.filter(
        is_active() & has_valid_name()
    )
    return named_currencies.select("iso_currency", "currency_desc")


def active_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rate history of the active, non-excluded currencies."""
    dataset = Dataset(spark, data_dir)
    return coverage.filter_active_currency_rates(dataset.rates, dataset.currencies)


def quoted_currency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of active, non-excluded currencies that have rates."""
    dataset = Dataset(spark, data_dir)
    currency_codes = dataset.rates.select("iso_currency").distinct()
    active_codes = coverage.filter_active_currency_rates(
        currency_codes, dataset.currencies
    )
    return active_codes.agg(F.count("*").alias("currencies"))


def pair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two catalog entries for each active, non-excluded currency."""
    return entries.build_pair_entries(Dataset(spark, data_dir).currencies).drop(
        "direction"
    )


def currency_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one catalog entry per active currency, excluding units of account and placeholders."""
    index = replace(DRAFT_INDEX, excluded=PSEUDO_CURRENCIES)
    return entries.stage_currency_entries(
        Dataset(spark, data_dir).currencies, index
    ).read()


def registered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register missing pairs twice to simulate a retry; return the added items with their ids."""
    dataset = Dataset(spark, data_dir)
    initial_items = dataset.writable_copy("indx_granularity_item")
    register_pairs(dataset.currencies, initial_items)
    return register_pairs(dataset.currencies, initial_items.latest()).written_since(
        initial_items
    )


def catalog_lookup(
    spark: SparkSession,
    data_dir: str,
    level_id: int = FX_INDEX.level_id,
    item_id: int = 319971,
) -> DataFrame:
    """Look up items by `level_id` and by `item_id`; `lookup` indicates which filter matched."""
    items = Dataset(spark, data_dir).items
    matches = stack(
        filter_items_by_level(items, level_id).withColumn("lookup", F.lit("level")),
        items.filter(F.col("id") == item_id).withColumn("lookup", F.lit("id")),
    )
    return matches.select(
        "lookup",
        F.col("id").alias("granularity_item_id"),
        "granularity_level_id",
        "granularity1",
        "description",
    )


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction and ticker of each published pair."""
    dataset = Dataset(spark, data_dir)
    return coverage.get_published_tickers(dataset.rates, dataset.items).select(
        "direction", "granularity1"
    )


def ticker_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading three-letter code of each item's ticker, dropping items without one."""
    items = Dataset(spark, data_dir).items
    item_codes = items.select(
        "id", "granularity1", leading_code("granularity1").alias("code")
    )
    return item_codes.filter(F.col("code").isNotNull())


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that are missing, unexpected, repeated or renamed."""
    dataset = Dataset(spark, data_dir)
    return coverage.audit_catalog(dataset.currencies, dataset.items)

"""Exploratory queries on the currency master and the catalog."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.config import EXCLUSION_REASONS, FX_INDEX
from ratebook.functions import tickers
from ratebook.functions.predicates import has_valid_name, is_active
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import filter_items_by_level, to_observations
from ratebook.plans.catalog.coverage import get_quoted_tickers
from ratebook.plans.catalog.entries import currency_entries
from ratebook.plans.loads.by_name import build_history_by_name, match_items_by_name
from ratebook.plans.worksheet.rates import excluded_rates
from ratebook.sources.dataset import Dataset
from ratebook.sources.literals import create_literal_df

_INDEX_WITHOUT_EXCLUSIONS = replace(FX_INDEX, excluded=())


def currencies_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency master rows that are flagged as active."""
    return Dataset(spark, data_dir).currencies.filter(is_active())


def named_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency master rows, active or not, that have a valid name."""
    return Dataset(spark, data_dir).currencies.filter(has_valid_name())


def currency_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the to-USD and per-USD tickers for each currency in the master."""
    return Dataset(spark, data_dir).currencies.select(
        "iso_currency",
        tickers.to_usd_ticker("iso_currency").alias("to_usd"),
        tickers.per_usd_ticker("iso_currency").alias("per_usd"),
    )


def pair_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the to-USD and per-USD pair descriptions for each currency in the master."""
    return Dataset(spark, data_dir).currencies.select(
        "iso_currency",
        tickers.to_usd_description("currency_desc").alias("to_usd"),
        tickers.per_usd_description("currency_desc").alias("per_usd"),
    )


def proposed_currency_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog entry for each active currency, before exclusions are applied."""
    return currency_entries(Dataset(spark, data_dir).currencies, FX_INDEX.level_id)


def exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each excluded currency code with its exclusion reason and vendor row count."""
    schema = schemas.columns(iso_currency=schemas.STRING, reason=schemas.STRING)
    reasons_df = create_literal_df(spark, EXCLUSION_REASONS.items(), schema)
    excluded_by_currency = excluded_rates(spark, data_dir).groupBy("iso_currency")
    counts_df = excluded_by_currency.agg(F.count("*").alias("rate_rows"))
    return reasons_df.join(counts_df, "iso_currency", "left").fillna(0, ["rate_rows"])


def catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ticker and description, with `id` aliased to join with observations."""
    items_df = Dataset(spark, data_dir).items
    return items_df.select(
        F.col("id").alias("granularity_item_id"), "granularity1", "description"
    )


def rates_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join rates to the currency master to add the currency name and active flag."""
    dataset = Dataset(spark, data_dir)
    return skew_aware_join(dataset.rates, dataset.currencies, ["iso_currency"])


def resolved_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all vendor rates, including null dates, to observations by matching item tickers."""
    dataset = Dataset(spark, data_dir)
    return to_observations(dataset.rates, dataset.items, _INDEX_WITHOUT_EXCLUSIONS)


def uncatalogued_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the vendor's rate history that are missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    catalog_df = filter_items_by_level(dataset.items, FX_INDEX.level_id)
    quoted_df = get_quoted_tickers(dataset.rates, _INDEX_WITHOUT_EXCLUSIONS)
    return skew_aware_join(quoted_df, catalog_df, ["granularity1"], "anti")


def name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each currency to catalog items by case-insensitive name."""
    dataset = Dataset(spark, data_dir)
    return match_items_by_name(dataset.currencies, dataset.items, FX_INDEX.level_id)


def name_matched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count and date range for each item matched by name."""
    dataset = Dataset(spark, data_dir)
    return (
        build_history_by_name(dataset.rates, dataset.currencies, dataset.items)
        .groupBy("granularity_item_id")
        .agg(
            F.count("*").alias("observations"),
            F.min("data_timestamp").alias("first_date"),
            F.max("data_timestamp").alias("last_date"),
        )
    )

"""Dry runs of the exports. Each writes to scratch space and returns the data read back."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.plans.catalog.coverage import filter_active_currency_rates
from ratebook.plans.exports import publications
from ratebook.schemas import RATES
from ratebook.sources import scratch
from ratebook.sources.csv_export import read_export, write_export
from ratebook.sources.dataset import Dataset


def currency_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the code and name of each published currency."""
    dataset = Dataset(spark, data_dir)
    root = scratch.create_scratch_folder(spark, "currency-map")
    publications.export_currency_map(
        dataset.rates, dataset.items, dataset.currencies, root
    )
    return read_export(spark, root, publications.CURRENCY_MAP_SCHEMA)


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the history of the exchange-rate index."""
    dataset = Dataset(spark, data_dir)
    root = scratch.create_scratch_folder(spark, "history")
    publications.export_history(dataset.observations, dataset.items, root)
    return read_export(spark, root, publications.HISTORY_SCHEMA)


def active_rates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the vendor rates of the active, non-excluded currencies."""
    dataset = Dataset(spark, data_dir)
    root = scratch.create_scratch_folder(spark, "active-rates")
    write_export(filter_active_currency_rates(dataset.rates, dataset.currencies), root)
    return read_export(spark, root, RATES)

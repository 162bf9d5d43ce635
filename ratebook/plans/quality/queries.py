"""Queries that run the data quality checks over the vendor's full rate history."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.plans.quality import checks
from ratebook.sources.dataset import Dataset


def reciprocal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor rows whose direct and inverse rates are invalid or inconsistent."""
    return checks.find_inconsistent_rates(Dataset(spark, data_dir).rates)


def stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged rates, which indicate a stale feed or a USD peg."""
    return checks.find_unchanged_runs(Dataset(spark, data_dir).rates)


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier rates, such as misplaced decimal points or inverted quotes."""
    return checks.find_spikes(Dataset(spark, data_dir).rates)

"""Reports on the stored observations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.ordering import sort_rows
from ratebook.operators.versions import with_version_number
from ratebook.plans.store import health, series
from ratebook.sources.dataset import Dataset
from ratebook.sources.store import filter_by_index


def series_history(
    spark: SparkSession, data_dir: str, index_id: int = FX_INDEX.index_id
) -> DataFrame:
    """Return all versions of one index's observations, sorted by date descending."""
    observations = filter_by_index(Dataset(spark, data_dir).observations, index_id)
    return sort_rows(observations, [F.desc_nulls_last("data_timestamp")])


def numbered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed indexes' rows with version number `rn`; deduplication would drop rn > 1."""
    dataset = Dataset(spark, data_dir)
    listed_observations = skew_aware_join(
        dataset.observations, dataset.listed_indexes, ["index_id"], "semi"
    )
    return with_version_number(listed_observations)


def index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, date range and last load time of every index, to identify stale ones."""
    dataset = Dataset(spark, data_dir)
    return health.summarize_freshness(dataset.observations, dataset.definitions)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored series whose index, item or level is not registered."""
    dataset = Dataset(spark, data_dir)
    return health.find_orphaned_series(
        dataset.observations, dataset.definitions, dataset.items, dataset.levels
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations that have multiple versions, with their original and current values."""
    return health.revisions(Dataset(spark, data_dir).observations)


def series_gaps(
    spark: SparkSession, data_dir: str, index_id: int = FX_INDEX.index_id
) -> DataFrame:
    """Find ranges of missing weekdays within each series of one index."""
    observations = filter_by_index(Dataset(spark, data_dir).observations, index_id)
    return health.find_weekday_gaps(observations).drop("index_id")


def index_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with estimated distinct observations to find indexes to deduplicate."""
    return health.estimate_cardinality(Dataset(spark, data_dir).observations)


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-index percentiles of the days between an observation's date and its load."""
    return health.compute_load_delay_percentiles(Dataset(spark, data_dir).observations)


def as_of_snapshot(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2020, 1, 2)
) -> DataFrame:
    """Return a snapshot of the store as of `moment`, excluding later loads and revisions."""
    return series.get_observations_as_of(Dataset(spark, data_dir).observations, moment)


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every series and its change from the previous value."""
    dataset = Dataset(spark, data_dir)
    return series.latest_values(
        dataset.observations, dataset.definitions, dataset.items
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every series into monthly OHLC bars."""
    return series.monthly_bars(Dataset(spark, data_dir).observations)


def converted_dollar_series(
    spark: SparkSession, data_dir: str, currency: str = "CAD"
) -> DataFrame:
    """Convert all USD-denominated series to `currency`."""
    dataset = Dataset(spark, data_dir)
    return series.convert_dollar_series(
        dataset.observations, dataset.definitions, dataset.rates, currency
    )

"""Exploratory queries on store contents and load progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, PREVIEW_ROWS
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import to_observations
from ratebook.operators.unions import stack
from ratebook.plans.loads.daily import last_loaded_date, rates_after
from ratebook.plans.loads.gaps import exclude_stored_dates, exclude_stored_keys
from ratebook.sources.dataset import Dataset
from ratebook.sources.store import filter_by_index


def whole_table(
    spark: SparkSession, data_dir: str, name: str = "indx_index_data"
) -> DataFrame:
    """Return all rows and columns of the table `name`."""
    return Dataset(spark, data_dir).read(name)


def index_preview(
    spark: SparkSession, data_dir: str, index_id: int = 4787, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `rows` arbitrary observations of one index. The scan stops at the limit."""
    return filter_by_index(Dataset(spark, data_dir).observations, index_id).limit(rows)


def listed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored observations of the indexes listed for cleanup."""
    dataset = Dataset(spark, data_dir)
    return skew_aware_join(
        dataset.observations, dataset.listed_indexes, ["index_id"], "semi"
    )


def earliest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest date in the vendor rates and in the FX index."""
    dataset = Dataset(spark, data_dir)
    stored_df = filter_by_index(dataset.observations, FX_INDEX.index_id)
    return stack(
        dataset.rates.agg(
            F.lit("rates").alias("source"), F.min("rate_date").alias("first_date")
        ),
        stored_df.agg(
            F.lit("index").alias("source"), F.min("data_timestamp").alias("first_date")
        ),
    )


def last_loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation date for each stored index."""
    by_index = Dataset(spark, data_dir).observations.groupBy("index_id")
    return by_index.agg(F.max("data_timestamp").alias("last_date"))


def next_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defined index's high-water mark, after which its next daily load would start."""
    index_ids_df = Dataset(spark, data_dir).definitions.select(
        F.col("id").alias("index_id")
    )
    return index_ids_df.join(
        last_loaded_dates(spark, data_dir), "index_id", "left"
    ).select(
        "index_id", F.coalesce("last_date", F.lit(FX_INDEX.history_start)).alias("mark")
    )


def pending_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor rates dated after the last loaded date of the FX index."""
    dataset = Dataset(spark, data_dir)
    return rates_after(dataset.rates, last_loaded_date(dataset.observations))


def rates_on_absent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor rates for dates that are missing from the FX index."""
    dataset = Dataset(spark, data_dir)
    return exclude_stored_dates(
        dataset.rates, filter_by_index(dataset.observations, FX_INDEX.index_id)
    )


def unstored_feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed observations whose (item, date) key is missing from the FX index."""
    dataset = Dataset(spark, data_dir)
    stored_df = filter_by_index(dataset.observations, FX_INDEX.index_id)
    return exclude_stored_keys(
        to_observations(dataset.feed, dataset.items, FX_INDEX), stored_df
    )

"""Versioning and deduplication of observations.

The store may contain multiple rows for the same index, item and date. The latest version is the
most recently loaded one; ties within a load go to the greatest value, with nulls ranked lowest.
Null dates are grouped as a single date.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.dates import timestamp_literal, utc_now
from ratebook.operators.ordering import with_row_number_by_key
from ratebook.schemas import OBSERVATION_KEY


def with_load_timestamp(
    observations: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Set `createdate` on all rows to `loaded_at`, defaulting to the current UTC time."""
    load_timestamp = utc_now() if loaded_at is None else timestamp_literal(loaded_at)
    return observations.withColumn("createdate", load_timestamp)


def get_latest_versions(
    observations: DataFrame, *, only_repeated: bool = False
) -> DataFrame:
    """Return the latest version of each observation.

    If `only_repeated` is set, return only observations that have multiple versions. Partial
    aggregation runs before the shuffle, so each task emits at most one row per key regardless of
    the number of versions.
    """
    latest_by_key = observations.groupBy(*OBSERVATION_KEY).agg(
        F.max(version_sort_key()).alias("newest"), F.count("*").alias("versions")
    )
    selected = (
        latest_by_key.filter(F.col("versions") > 1) if only_repeated else latest_by_key
    )
    return selected.select(*OBSERVATION_KEY, "newest.data_value", "newest.createdate")


def version_sort_key() -> Column:
    """Return a sort key that orders versions from oldest to newest."""
    return F.struct("createdate", "data_value")


def get_current_observations(observations: DataFrame) -> DataFrame:
    """Return the store's current view: the latest value, even null, of each dated observation."""
    dated_observations = observations.filter(F.col("data_timestamp").isNotNull())
    return get_latest_versions(dated_observations).drop("createdate")


def with_version_number(observations: DataFrame) -> DataFrame:
    """Add `rn`, the row number of each version within its observation key, newest first."""
    newest_first = [F.desc("createdate"), F.desc_nulls_last("data_value")]
    return with_row_number_by_key(observations, OBSERVATION_KEY, newest_first, "rn")

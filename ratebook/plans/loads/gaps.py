"""Backfill data that the daily job skips because it is at or before the watermark.

These loads are idempotent and never change stored values; see `revisions` for that.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import to_observations
from ratebook.operators.versions import with_load_timestamp
from ratebook.plans.loads.daily import last_loaded_date, rates_after
from ratebook.sources import scratch
from ratebook.sources.store import Target, read_indexes


def exclude_stored_keys(observations: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the `observations` whose (item, date) key is not in `stored_df`."""
    join_keys = ["granularity_item_id", "data_timestamp"]
    return skew_aware_join(observations, stored_df, join_keys, "anti", nulls_match=True)


def exclude_stored_dates(rates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the `rates` whose date is not in `stored_df`, using a null-safe comparison."""
    dates_df = stored_df.select(F.col("data_timestamp").alias("rate_date")).distinct()
    dates_df = scratch.materialize(dates_df, "dates")
    return skew_aware_join(rates, dates_df, ["rate_date"], "anti", nulls_match=True)


def load_missing_keys(
    rates: DataFrame,
    items: DataFrame,
    target: Target,
    index: RateIndex = FX_INDEX,
    *,
    loaded_at: datetime | None = None,
) -> Target:
    """Backfill all gaps by appending every observation whose (item, date) key is not yet stored."""
    observations = to_observations(_drop_null_dates(rates), items, index)
    missing_df = exclude_stored_keys(
        observations, read_indexes(target, [index.index_id])
    )
    return target.append(with_load_timestamp(missing_df, loaded_at))


def load_missing_dates(
    rates: DataFrame,
    items: DataFrame,
    target: Target,
    index: RateIndex = FX_INDEX,
    *,
    loaded_at: datetime | None = None,
) -> Target:
    """Backfill dates that have no rows in the index, such as days when the job did not run."""
    missing_df = exclude_stored_dates(
        _drop_null_dates(rates), read_indexes(target, [index.index_id])
    )
    return target.append(
        with_load_timestamp(to_observations(missing_df, items, index), loaded_at)
    )


def load_earlier_history(
    rates: DataFrame,
    items: DataFrame,
    target: Target,
    index: RateIndex = FX_INDEX,
    *,
    loaded_at: datetime | None = None,
) -> Target:
    """Backfill each series' history before its first stored date, for currency pairs added late.

    Rows after the watermark are not loaded, so the next daily run's starting point is unchanged.
    """
    stored_df = read_indexes(target, [index.index_id])
    history_df = rates_after(rates, index.history_start).filter(
        F.col("rate_date") <= F.lit(last_loaded_date(stored_df, index))
    )
    start_dates_df = stored_df.groupBy("granularity_item_id").agg(
        F.min("data_timestamp").alias("start")
    )
    joined_df = skew_aware_join(
        to_observations(history_df, items, index),
        scratch.materialize(start_dates_df, "series-starts"),
        ["granularity_item_id"],
        "left",
    )
    backfill_df = joined_df.filter(
        F.col("start").isNull() | (F.col("data_timestamp") < F.col("start"))
    )
    return target.append(with_load_timestamp(backfill_df.drop("start"), loaded_at))


def _drop_null_dates(rates: DataFrame) -> DataFrame:
    return rates.filter(F.col("rate_date").isNotNull())

"""Consumer-facing views of the stored series, deduplicated to one value per series and date."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import timestamp_literal
from ratebook.functions.tickers import USD_CODE
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.quotes import get_daily_quotes, forward_fill_daily_rates
from ratebook.operators.versions import get_current_observations, get_latest_versions
from ratebook.schemas import OBSERVATION_KEY, SERIES_KEY
from ratebook.sources import scratch

# A mean this close to zero is treated as floating-point error from summing values that cancel.
_CANCELLATION_TOLERANCE = 1e-9


def get_observations_as_of(observations: DataFrame, moment: datetime) -> DataFrame:
    """Return the latest version of each observation loaded at or before `moment`."""
    return get_latest_versions(
        observations.filter(F.col("createdate") <= timestamp_literal(moment))
    )


def latest_values(
    observations: DataFrame, definitions: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each series' latest value, its tickers and its change from the previous value."""
    latest = _get_last_two_values(observations)
    index_tickers = definitions.select(F.col("id").alias("index_id"), "ticker")
    item_tickers = items.select(
        F.col("id").alias("granularity_item_id"), "granularity1"
    )
    with_index_tickers = skew_aware_join(latest, index_tickers, ["index_id"], "left")
    # Each item now occurs at most once per index, so this join key cannot be skewed.
    return with_index_tickers.join(item_tickers, "granularity_item_id", "left").select(
        *SERIES_KEY,
        "ticker",
        "granularity1",
        "data_timestamp",
        "data_value",
        "previous_date",
        "previous_value",
        (F.col("data_value") - F.col("previous_value")).alias("value_change"),
    )


def _get_last_two_values(observations: DataFrame) -> DataFrame:
    # Values are deduplicated first, so each window partition holds at most one row per date.
    date_desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("data_timestamp"))
    return (
        _get_current_values(observations)
        .withColumn("age", F.row_number().over(date_desc_window))
        .filter(F.col("age") <= 2)
        .withColumn("previous_date", F.lead("data_timestamp").over(date_desc_window))
        .withColumn("previous_value", F.lead("data_value").over(date_desc_window))
        .filter(F.col("age") == 1)
    )


def monthly_bars(observations: DataFrame) -> DataFrame:
    """Compute the monthly open, high, low, close and mean values of each series."""
    mean = F.avg("data_value")
    return (
        _get_current_values(observations)
        .groupBy(*SERIES_KEY, F.trunc("data_timestamp", "month").alias("month_start"))
        .agg(
            F.min_by("data_value", "data_timestamp").alias("open_value"),
            F.max("data_value").alias("high_value"),
            F.min("data_value").alias("low_value"),
            F.max_by("data_value", "data_timestamp").alias("close_value"),
            F.when(F.abs(mean) <= _CANCELLATION_TOLERANCE, 0.0)
            .otherwise(mean)
            .alias("mean_value"),
            F.count("*").alias("day_count"),
        )
    )


def convert_dollar_series(
    observations: DataFrame, definitions: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Convert USD-denominated indexes to `currency` at the rate effective on each date.

    `rate_date` is the latest date with a rate on or before the observation's date. To avoid a
    range join, the rates are forward-filled to every calendar day and equi-joined on the date.
    """
    usd_indexes = definitions.filter(F.col("unit_type") == USD_CODE).select(
        F.col("id").alias("index_id")
    )
    usd_observations = get_current_observations(
        skew_aware_join(observations, usd_indexes, ["index_id"], "semi")
    )
    quotes = get_daily_quotes(
        rates.filter(F.col("iso_currency") == currency), "exch_rate_per_usd"
    )
    effective_rates = scratch.materialize(
        forward_fill_daily_rates(quotes).drop("iso_currency"), "rates-in-force"
    )
    # Cap the lookup date so that later observations use the last available rate.
    lookup_date = F.least(
        "data_timestamp", F.lit(effective_rates.agg(F.max("calendar_date")).first()[0])
    )
    keyed_observations = usd_observations.withColumn("calendar_date", lookup_date)
    return skew_aware_join(
        keyed_observations, effective_rates, ["calendar_date"], "left"
    ).select(
        *OBSERVATION_KEY,
        "data_value",
        F.col("quoted_on").alias("rate_date"),
        (F.col("data_value") * F.col("rate")).alias("converted_value"),
    )


def _get_current_values(observations: DataFrame) -> DataFrame:
    """Return the current observations, excluding those whose latest version has a null value."""
    return get_current_observations(observations).filter(
        F.col("data_value").isNotNull()
    )

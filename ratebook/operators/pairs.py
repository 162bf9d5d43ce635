"""Reshaping and catalog lookup shared by all loads to convert vendor rates to observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import RateIndex
from ratebook.functions.predicates import is_publishable
from ratebook.functions.tickers import (
    PER_USD,
    TO_USD,
    extract_currency_code,
    pair_ticker,
)
from ratebook.operators.joins import skew_aware_join, fits_broadcast
from ratebook.schemas import RATES
from ratebook.sources import scratch


def explode_pair_tickers(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `direction`, with the pair ticker as `granularity1`."""
    ticker = pair_ticker("iso_currency", F.col("direction"))
    return _explode_directions(df).withColumn("granularity1", ticker)


def unpivot_rates(rates: DataFrame) -> DataFrame:
    """Unpivot each rate row into one quote per direction (`data_value`) in a single scan."""
    quotes = explode_pair_tickers(rates).withColumn("data_value", _rate_for_direction())
    return quotes.drop("exch_rate_usd", "exch_rate_per_usd")


def filter_items_by_level(items: DataFrame, level_id: int) -> DataFrame:
    """Return the catalog items at the given granularity level."""
    return items.filter(F.col("granularity_level_id") == level_id)


def to_observations(
    rates: DataFrame, items: DataFrame, index: RateIndex, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one observation of `index` per quote and catalog item with a matching ticker.

    Excluded currencies and tickers missing from the catalog are dropped; duplicates are preserved.
    The columns in `keep` are passed through from `rates`, which may be a streaming DataFrame.

    The join key is parsed from the catalog tickers instead of building two tickers per rate. Each
    rate row is therefore looked up or shuffled only once, and the join expands it to both
    directions.
    """
    series = _explode_directions(filter_items_by_level(items, index.level_id)).select(
        extract_currency_code(F.col("granularity1"), F.col("direction")).alias(
            "iso_currency"
        ),
        "direction",
        F.col("id").alias("granularity_item_id"),
    )
    series = series.dropna()
    if not fits_broadcast(series):
        # Spark's size estimate ignores filters, so it covers all levels. Once materialized, a
        # single level may be small enough to broadcast.
        series = scratch.materialize(series, "series")
    publishable_rates = rates.filter(is_publishable(index.excluded)).select(
        *RATES.names, *keep
    )
    return skew_aware_join(publishable_rates, series, ["iso_currency"]).select(
        F.lit(index.index_id).cast("bigint").alias("index_id"),
        "granularity_item_id",
        F.col("rate_date").alias("data_timestamp"),
        _rate_for_direction().alias("data_value"),
        *keep,
    )


def _explode_directions(df: DataFrame) -> DataFrame:
    return df.withColumn("direction", F.explode(F.lit([TO_USD, PER_USD])))


def _rate_for_direction() -> Column:
    """Select the vendor's rate for `direction`, even if null; never invert the opposite rate."""
    to_usd = F.col("exch_rate_usd")
    per_usd = F.col("exch_rate_per_usd")
    return F.when(F.col("direction") == TO_USD, to_usd).otherwise(per_usd)

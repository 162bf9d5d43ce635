"""Cleaned daily time series used as input to the vendor rate analytics.

`get_daily_quotes` aggregates before the shuffle and returns one row per currency and day. A window
partition over a currency's quotes is therefore bounded by the date range (about 37,000 rows per
century), regardless of how many vendor rows the currency has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.functions.numeric import array_median, log_ratio
from ratebook.schemas import RATE_KEY


def currency_date_window() -> WindowSpec:
    """Return a window partitioned by currency and ordered by ascending date."""
    return Window.partitionBy("iso_currency").orderBy("rate_date")


def get_daily_quotes(rates: DataFrame, column: str = "exch_rate_usd") -> DataFrame:
    """Return the maximum positive value of `column` per currency and date as `rate`."""
    has_key = F.col("iso_currency").isNotNull() & F.col("rate_date").isNotNull()
    valid_rates = rates.filter(has_key & (F.col(column) > 0))
    return valid_rates.groupBy(*RATE_KEY).agg(F.max(column).alias("rate"))


def with_log_returns(quotes: DataFrame) -> DataFrame:
    """Add `log_return` relative to the currency's previous quote, or null for its first quote."""
    previous_rate = F.lag("rate").over(currency_date_window())
    return (
        quotes.withColumn("_previous_rate", previous_rate)
        .withColumn("log_return", log_ratio(F.col("rate"), F.col("_previous_rate")))
        .drop("_previous_rate")
    )


def compute_daily_returns(rates: DataFrame) -> DataFrame:
    """Return the daily quotes with their `log_return`, dropping rows where it is null."""
    return with_log_returns(get_daily_quotes(rates)).filter(
        F.col("log_return").isNotNull()
    )


def with_rolling_median(quotes: DataFrame, half_window: int) -> DataFrame:
    """Add `median_rate`, a centered rolling median with up to `half_window` quotes on each side."""
    window_rates = F.collect_list("rate").over(
        currency_date_window().rowsBetween(-half_window, half_window)
    )
    return (
        quotes.withColumn("_nearby", window_rates)
        .withColumn("median_rate", array_median("_nearby"))
        .drop("_nearby")
    )


def forward_fill_daily_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill rates for each `calendar_date` from a currency's first quote to its last.

    Each day takes the rate of the latest quote on or before it; `quoted_on` is that quote's date.
    """
    next_date = F.lead("rate_date").over(currency_date_window())
    intervals = quotes.withColumn(
        "valid_until", F.coalesce(F.date_sub(next_date, 1), "rate_date")
    )
    return intervals.select(
        "iso_currency",
        F.explode(
            F.sequence(F.unix_date("rate_date"), F.unix_date("valid_until"))
        ).alias("day"),
        F.col("rate_date").alias("quoted_on"),
        "rate",
    ).select(
        "iso_currency",
        F.date_from_unix_date("day").alias("calendar_date"),
        "quoted_on",
        "rate",
    )

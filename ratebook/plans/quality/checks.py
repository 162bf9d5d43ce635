"""Data quality checks that detect suspect vendor rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.quotes import (
    currency_date_window,
    get_daily_quotes,
    with_rolling_median,
)


def find_inconsistent_rates(rates: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return rows whose direct and inverse rates are invalid or inconsistent.

    `problem` is the first failed check: missing, not_positive or not_reciprocal (the product of
    the two rates differs from 1 by more than `tolerance`).
    """
    to_usd = F.col("exch_rate_usd")
    per_usd = F.col("exch_rate_per_usd")
    problem = (
        F.when(to_usd.isNull() | per_usd.isNull(), "missing")
        .when((to_usd <= 0) | (per_usd <= 0), "not_positive")
        .when(F.abs(to_usd * per_usd - 1) > tolerance, "not_reciprocal")
    )
    return rates.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def find_unchanged_runs(rates: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Return each maximal run of at least `min_quotes` consecutive quotes with the same rate."""
    date_window = currency_date_window()
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        get_daily_quotes(rates)
        .withColumn("moved", F.col("rate") != F.lag("rate").over(date_window))
        .withColumn("run", F.count_if("moved").over(cumulative_window))
        .groupBy("iso_currency", "run")
        .agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.count("*").alias("quotes"),
            F.min("rate").alias("rate"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("run")
    )


def find_spikes(
    rates: DataFrame, window_radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return quotes that differ from their rolling median by more than a factor of `factor`."""
    rate, median = F.col("rate"), F.col("median_rate")
    quotes_with_median = with_rolling_median(get_daily_quotes(rates), window_radius)
    return quotes_with_median.filter(
        (rate > median * factor) | (rate < median / factor)
    )

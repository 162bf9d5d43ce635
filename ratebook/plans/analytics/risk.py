"""Currency risk metrics. Returns are logarithmic, and no metric is annualized."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.quotes import (
    currency_date_window,
    get_daily_quotes,
    compute_daily_returns,
    with_log_returns,
)
from ratebook.operators.smoothing import with_exponential_moving_average
from ratebook.schemas import RATE_KEY

# The quantile sketch has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def rolling_volatility(rates: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each quote's `log_return` and its rolling sample standard deviation, `volatility`.

    The window covers the last `window_size` returns; `volatility` is null until it is full.
    """
    rolling_window = currency_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    is_full_window = F.count("log_return").over(rolling_window) == window_size
    volatility = F.when(
        is_full_window, F.stddev_samp("log_return").over(rolling_window)
    )
    return with_log_returns(get_daily_quotes(rates)).select(
        *RATE_KEY, "log_return", volatility.alias("volatility")
    )


def smoothed_volatility(rates: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute volatility as the square root of the EWMA of all squared returns to date."""
    squared_return = F.col("log_return") * F.col("log_return")
    variances = with_exponential_moving_average(
        compute_daily_returns(rates),
        ["iso_currency"],
        "rate_date",
        squared_return,
        decay,
        "variance",
    )
    return variances.select(*RATE_KEY, F.sqrt("variance").alias("volatility"))


def compute_max_drawdowns(rates: DataFrame) -> DataFrame:
    """Compute each currency's maximum drawdown, with its peak and trough dates.

    `max_fall` is a fraction of the peak. Tied drawdowns and tied peaks go to the earliest date.
    """
    running_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    date_tiebreaker = -F.unix_date("rate_date")
    peak = F.max(F.struct("rate", date_tiebreaker, "rate_date")).over(running_window)
    drawdown = F.struct(
        (1 - F.col("rate") / F.col("peak.rate")).alias("max_fall"),
        date_tiebreaker,
        F.col("peak.rate_date").alias("peak_date"),
        F.col("rate_date").alias("trough_date"),
    )
    return (
        get_daily_quotes(rates)
        .withColumn("peak", peak)
        .groupBy("iso_currency")
        .agg(F.max(drawdown).alias("deepest"))
        .select(
            "iso_currency",
            "deepest.max_fall",
            "deepest.peak_date",
            "deepest.trough_date",
        )
    )


def compute_yearly_return_quantiles(
    rates: DataFrame, percentiles: tuple[int, ...] = (1, 50, 99)
) -> DataFrame:
    """Compute approximate yearly return percentiles across currencies using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_stats = (
        compute_daily_returns(rates)
        .groupBy(F.year("rate_date").alias("rate_year"))
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx("log_return", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_cols = (
        F.col("quantiles")[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    )
    return yearly_stats.select("rate_year", "return_count", *percentile_cols)

"""One-step-ahead rate forecasts per currency, for validating the next vendor delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.quotes import currency_date_window, compute_daily_returns

# A larger absolute predicted log return indicates a fit to bad quotes, so the forecast is null.
_MAX_PREDICTED_RETURN = 10


def forecast_next_rates(rates: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Forecast each currency's next rate with a least-squares AR(1) model of its log returns.

    Requires at least `min_pairs` pairs of consecutive returns, with non-constant lagged returns.
    The models are fitted with Spark aggregates that reuse the existing partitioning of the returns.
    """
    return_pairs = compute_daily_returns(rates).withColumn(
        "earlier", F.lag("log_return").over(currency_date_window())
    )
    fits = return_pairs.groupBy("iso_currency").agg(
        F.count("earlier").alias("pair_count"),
        (F.min("earlier") < F.max("earlier")).alias("varies"),
        F.regr_slope("log_return", "earlier").alias("slope"),
        F.regr_intercept("log_return", "earlier").alias("intercept"),
        F.max("rate_date").alias("last_date"),
        F.max_by("rate", "rate_date").alias("last_rate"),
        F.max_by("log_return", "rate_date").alias("last_return"),
    )
    predicted_return = F.col("intercept") + F.col("slope") * F.col("last_return")
    is_plausible = F.abs(predicted_return) <= _MAX_PREDICTED_RETURN
    return fits.filter((F.col("pair_count") >= min_pairs) & F.col("varies")).select(
        "iso_currency",
        "pair_count",
        "slope",
        "last_date",
        F.when(is_plausible, F.col("last_rate") * F.exp(predicted_return)).alias(
            "forecast_rate"
        ),
    )

"""Cross rates against a base currency other than USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import skew_aware_join
from ratebook.operators.quotes import get_daily_quotes
from ratebook.sources import scratch


def compute_cross_rates(rates: DataFrame, base: str) -> DataFrame:
    """Compute every other currency's cross rates against `base` on dates when both are quoted.

    `to_base` is the units of `base` per unit of the currency, and `per_base` is its inverse.
    """
    is_base = F.col("iso_currency") == base
    base_quotes = get_daily_quotes(rates.filter(is_base)).select(
        "rate_date", F.col("rate").alias("base_rate")
    )
    base_quotes = scratch.materialize(base_quotes, "base-quotes")
    return skew_aware_join(
        get_daily_quotes(rates.filter(~is_base)), base_quotes, ["rate_date"]
    ).select(
        "iso_currency",
        "rate_date",
        (F.col("rate") / F.col("base_rate")).alias("to_base"),
        (F.col("base_rate") / F.col("rate")).alias("per_base"),
    )

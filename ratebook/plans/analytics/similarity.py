"""Similarity search over currency returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.neighbours import SearchConfig, find_nearest_neighbours
from ratebook.operators.quotes import compute_daily_returns


def find_similar_currencies(
    rates: DataFrame, config: SearchConfig = SearchConfig(), min_returns: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each currency with at least `min_returns` non-zero returns.

    `similarity` is the cosine similarity of two currencies' returns over all dates, with missing
    returns treated as zero. The score is exact, while neighbour selection is approximate within the
    tolerance of `config`.
    """
    # A currency has at most one return per day, so the date range bounds the vector length.
    entry = F.struct(
        F.unix_date("rate_date").alias("position"), F.col("log_return").alias("value")
    )
    vectors = (
        compute_daily_returns(rates)
        .filter(F.col("log_return") != 0)
        .groupBy(F.col("iso_currency").alias("id"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size("entries") >= min_returns)
        .select(
            "id",
            F.col("entries.position").alias("positions"),
            F.col("entries.value").alias("values"),
        )
    )
    return find_nearest_neighbours(vectors, config).withColumnRenamed(
        "id", "iso_currency"
    )

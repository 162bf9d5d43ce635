"""Health reports that detect stale, inconsistent or duplicate data in the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import count_weekdays_between
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.unions import stack
from ratebook.schemas import OBSERVATION_KEY, SERIES_KEY
from ratebook.sources import scratch

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def summarize_freshness(observations: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the size, date range and last load time of every stored or defined index.

    `days_behind` is the number of days its latest date lags the latest date in the store.
    """
    series_stats = observations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("data_timestamp").alias("first_date"),
        F.max("data_timestamp").alias("last_date"),
        F.max("createdate").alias("last_loaded_at"),
    )
    index_stats = series_stats.groupBy("index_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("series_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    # Used twice below; materialize so that the observations are scanned only once.
    index_stats = scratch.materialize(index_stats, "index-sizes")
    latest_date = index_stats.agg(F.max("last_date")).scalar()
    return (
        definitions.select(F.col("id").alias("index_id"), "ticker")
        .join(index_stats, "index_id", "full")
        .fillna(0, ["row_count", "series_count"])
        .withColumn("days_behind", F.datediff(latest_date, "last_date"))
    )


def find_orphaned_series(
    observations: DataFrame, definitions: DataFrame, items: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return stored series whose index, item or level is not registered, with their `row_count`."""
    row_counts = observations.groupBy(*SERIES_KEY).agg(F.count("*").alias("row_count"))
    series = scratch.materialize(row_counts, "series-sizes")
    for dimension, join_key, flag_col in [
        (definitions.select("id"), "index_id", "index_found"),
        (
            items.select("id", "granularity_level_id"),
            "granularity_item_id",
            "item_found",
        ),
        (levels.select("id"), "granularity_level_id", "level_found"),
    ]:
        lookup = dimension.withColumnRenamed("id", join_key).withColumn(
            flag_col, F.lit(True)
        )
        series = skew_aware_join(series, lookup, [join_key], "left")
    return series.select(
        *SERIES_KEY,
        F.col("index_found").isNull().alias("no_index"),
        F.col("item_found").isNull().alias("no_item"),
        (F.col("item_found").isNotNull() & F.col("level_found").isNull()).alias(
            "no_level"
        ),
        "row_count",
    ).filter(F.col("no_index") | F.col("no_item") | F.col("no_level"))


def revisions(observations: DataFrame) -> DataFrame:
    """Return each observation that has multiple versions, with its original and current values.

    `distinct_values` counts null as a value, and is 1 if every reload had the same value.
    """
    value_stats = observations.groupBy(*OBSERVATION_KEY, "data_value").agg(
        F.count("*").alias("versions"),
        F.min("createdate").alias("first_loaded_at"),
        F.max("createdate").alias("last_loaded_at"),
    )
    version_stats = value_stats.groupBy(*OBSERVATION_KEY).agg(
        F.sum("versions").alias("versions"),
        F.count("*").alias("distinct_values"),
        F.min(F.struct("first_loaded_at", "data_value")).alias("original"),
        F.max(F.struct("last_loaded_at", "data_value")).alias("current"),
    )
    return version_stats.filter(F.col("versions") > 1).select(
        *OBSERVATION_KEY,
        "versions",
        "distinct_values",
        F.col("original.data_value").alias("original_value"),
        F.col("current.data_value").alias("current_value"),
        "original.first_loaded_at",
        "current.last_loaded_at",
    )


def find_weekday_gaps(observations: DataFrame) -> DataFrame:
    """Return each pair of consecutive dates in a series with missing weekdays between them."""
    # Deduplicate first, so each window partition holds at most one row per calendar day.
    dates = (
        observations.select(*OBSERVATION_KEY).dropna(subset="data_timestamp").distinct()
    )
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("data_timestamp")
    return (
        dates.select(
            *SERIES_KEY,
            F.lag("data_timestamp").over(date_window).alias("date_before"),
            F.col("data_timestamp").alias("date_after"),
        )
        .withColumn(
            "missing_weekdays",
            count_weekdays_between(F.col("date_before"), F.col("date_after")),
        )
        .filter(F.col("missing_weekdays") > 0)
    )


def estimate_cardinality(observations: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct series and observation counts per index.

    Only HyperLogLog sketches are shuffled. A grand total row with a null `index_id` is appended;
    it is the sum of the per-index counts, since indexes share no series.
    """
    keys_by_estimate = {
        "series_estimate": SERIES_KEY,
        "observation_estimate": OBSERVATION_KEY,
    }
    index_counts = observations.groupBy("index_id").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_PRECISION)
            ).alias(name)
            for name, key in keys_by_estimate.items()
        ),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ["row_count", *keys_by_estimate]
    )
    return stack(index_counts, index_counts.agg(*totals))


def compute_load_delay_percentiles(
    observations: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute per-index percentiles of the days between an observation's date and its load.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    delay = F.datediff(F.col("createdate").cast("date"), "data_timestamp")
    histogram = (
        observations.filter(F.col("data_timestamp").isNotNull())
        .groupBy("index_id", delay.alias("delay"))
        .agg(F.count("*").alias("rows"))
    )
    index_window = Window.partitionBy("index_id")
    cumulative_counts = histogram.withColumns(
        {
            "rows_so_far": F.sum("rows").over(index_window.orderBy("delay")),
            "row_count": F.sum("rows").over(index_window),
        }
    )
    percentile_columns = (
        F.min(
            F.when(
                F.col("rows_so_far") * 100 >= F.col("row_count") * percentile,
                F.col("delay"),
            )
        ).alias(f"p{percentile}_days")
        for percentile in percentiles
    )
    return cumulative_counts.groupBy("index_id", "row_count").agg(*percentile_columns)

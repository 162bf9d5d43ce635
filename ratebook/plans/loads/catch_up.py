"""Process a backlog of feed messages as if the daily job had run on each delivery date.

Each run advances the watermark to the latest date in its input. The watermark is therefore a
running maximum over run dates, so all runs are computed together rather than sequentially.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.config import FX_INDEX, RateIndex
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import to_observations
from ratebook.operators.unions import stack
from ratebook.operators.versions import with_load_timestamp
from ratebook.plans.loads.daily import last_loaded_date
from ratebook.sources import scratch
from ratebook.sources.named_table import NamedTable
from ratebook.sources.store import read_indexes
from ratebook.sources.table import Table


class CatchUpResult(NamedTuple):
    """The target table after the last run, and a log with one row per run."""

    target: Table | NamedTable
    log: DataFrame


def run_catch_up(
    feed: DataFrame,
    items: DataFrame,
    target: Table | NamedTable,
    index: RateIndex = FX_INDEX,
    *,
    loaded_at: datetime | None = None,
) -> CatchUpResult:
    """Simulate one daily run per `sent_at` date and append the results in a single commit.

    The log contains `run_date`, the watermarks `mark_before` and `mark_after`, and counts of
    observations `appended` and `skipped` (at or before the watermark). Messages are deduplicated.
    """
    messages_df = feed.select(
        "message_id",
        F.col("sent_at").cast("date").alias("run_date"),
        *schemas.RATES.names,
    )
    deduplicated_df = messages_df.filter(F.col("rate_date").isNotNull()).distinct()
    incoming_df = scratch.materialize(
        to_observations(deduplicated_df, items, index, keep=["run_date"]), "offers"
    )
    initial_watermark = last_loaded_date(read_indexes(target, [index.index_id]), index)
    watermarks_df = scratch.materialize(
        _compute_watermarks(messages_df, incoming_df, initial_watermark), "marks"
    )

    joined_df = skew_aware_join(incoming_df, watermarks_df, ["run_date"])
    is_new = F.col("data_timestamp") > F.col("mark_before")
    new_df = joined_df.filter(is_new).select(*schemas.OBSERVATION_KEY, "data_value")
    counts_df = joined_df.groupBy("run_date").agg(
        F.count_if(is_new).alias("appended"), F.count_if(~is_new).alias("skipped")
    )
    log_df = watermarks_df.join(counts_df, "run_date", "left").fillna(
        0, ["appended", "skipped"]
    )
    return CatchUpResult(target.append(with_load_timestamp(new_df, loaded_at)), log_df)


def _compute_watermarks(
    messages_df: DataFrame, incoming_df: DataFrame, initial_watermark: date
) -> DataFrame:
    """Return the watermark before and after each run, including runs with no observations."""
    runs_df = (
        stack(
            messages_df.select("run_date"),
            incoming_df.select("run_date", "data_timestamp"),
        )
        .groupBy("run_date")
        .agg(F.max("data_timestamp").alias("newest"))
    )
    # An unpartitioned window is safe because the data is already aggregated to one row per day.
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark_before = F.greatest(
        F.max("newest").over(prior_runs_window), F.lit(initial_watermark)
    )
    return runs_df.withColumn("mark_before", watermark_before).select(
        "run_date",
        "mark_before",
        F.greatest("mark_before", "newest").alias("mark_after"),
    )

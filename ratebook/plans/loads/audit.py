"""Audit what a load would write or drop, and reconcile the store against vendor data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.predicates import is_publishable
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import (
    explode_pair_tickers,
    filter_items_by_level,
    to_observations,
)
from ratebook.operators.unions import stack, append_row
from ratebook.plans.catalog.coverage import get_quoted_tickers
from ratebook.plans.loads.daily import last_loaded_date, rates_after
from ratebook.plans.loads.gaps import exclude_stored_keys
from ratebook.sources.store import filter_by_index


def find_dropped_tickers(
    rates: DataFrame,
    items: DataFrame,
    observations: DataFrame,
    index: RateIndex = FX_INDEX,
) -> DataFrame:
    """Return tickers missing from the catalog, which the next daily run would silently drop."""
    incoming_df = get_quoted_tickers(
        rates_after(rates, last_loaded_date(observations, index)), index
    )
    catalog_df = filter_items_by_level(items, index.level_id)
    unmatched_df = skew_aware_join(incoming_df, catalog_df, ["granularity1"], "anti")
    return unmatched_df.select("granularity1").distinct()


def summarize_quote_outcomes(
    rates: DataFrame,
    items: DataFrame,
    observations: DataFrame,
    index: RateIndex = FX_INDEX,
) -> DataFrame:
    """Count the next daily run's `quotes` and loaded `observations` by currency and outcome.

    The outcome (`fate`) is the first match among no_code, excluded, no_date, not_new, unmatched and
    loaded. Rates are pre-aggregated, so the catalog join processes only a few rows per
    currency.
    """
    rejection_reason = (
        F.when(F.col("iso_currency").isNull(), "no_code")
        .when(~is_publishable(index.excluded), "excluded")
        .when(F.col("rate_date").isNull(), "no_date")
        .when(
            F.col("rate_date") <= F.lit(last_loaded_date(observations, index)),
            "not_new",
        )
    )
    quote_counts_df = rates.groupBy(
        "iso_currency", rejection_reason.alias("turned_away")
    ).agg(F.count("*").alias("quotes"))
    item_counts_df = (
        filter_items_by_level(items, index.level_id)
        .groupBy("granularity1")
        .agg(F.count("*").alias("entries"))
    )
    match_status = F.when(F.col("entries").isNull(), "unmatched").otherwise("loaded")
    loaded_count = F.when(
        F.col("fate") == "loaded", F.col("quotes") * F.col("entries")
    ).otherwise(0)
    return (
        skew_aware_join(
            explode_pair_tickers(quote_counts_df),
            item_counts_df,
            ["granularity1"],
            "left",
        )
        .withColumn("fate", F.coalesce("turned_away", match_status))
        .groupBy("iso_currency", "fate")
        .agg(F.sum("quotes").alias("quotes"), F.sum(loaded_count).alias("observations"))
    )


def reconcile(
    rates: DataFrame,
    items: DataFrame,
    observations: DataFrame,
    index: RateIndex = FX_INDEX,
) -> DataFrame:
    """Return each item and date where the store differs from the vendor data.

    `status` is missing (vendor only), extra (store only) or different. The maximum quoted rate is
    compared with the latest stored version. A union followed by a single aggregation replaces a
    full outer join.
    """
    key_columns = ["granularity_item_id", "data_timestamp"]
    source_df = to_observations(rates, items, index).select(
        *key_columns, F.struct("data_value").alias("quote")
    )
    stored_df = filter_by_index(observations, index.index_id).select(
        *key_columns, F.struct("createdate", "data_value").alias("version")
    )
    source_value = F.col("quote.data_value")
    stored_value = F.col("version.data_value")
    status = (
        F.when(F.col("version").isNull(), "missing")
        .when(F.col("quote").isNull(), "extra")
        .when(~source_value.eqNullSafe(stored_value), "different")
    )
    return (
        stack(source_df, stored_df)
        .filter(F.col("data_timestamp").isNotNull())
        .groupBy(*key_columns)
        .agg(F.max("quote").alias("quote"), F.max("version").alias("version"))
        .select(
            *key_columns,
            status.alias("status"),
            source_value.alias("source_value"),
            stored_value.alias("stored_value"),
        )
        .filter(F.col("status").isNotNull())
    )


def find_missing_after_load(
    rates: DataFrame,
    items: DataFrame,
    observations: DataFrame,
    index: RateIndex = FX_INDEX,
    *,
    canary: Sequence | None = None,
) -> DataFrame:
    """Return vendor observations whose keys would still be missing after the next daily run.

    Nothing is written.

    Args:
        canary: A synthetic observation (index, item, date, value) added to the expected rows. It
            is returned with `planted` set to true, confirming that the check can detect a gap.
    """
    stored_df = filter_by_index(observations, index.index_id)
    history_df = rates_after(rates, index.history_start)
    delta_df = to_observations(
        rates_after(history_df, last_loaded_date(stored_df, index)), items, index
    )
    expected_df = to_observations(history_df, items, index).withColumn(
        "planted", F.lit(False)
    )
    if canary is not None:
        expected_df = append_row(expected_df, [*canary, True])
    return exclude_stored_keys(expected_df, stack(stored_df, delta_df))

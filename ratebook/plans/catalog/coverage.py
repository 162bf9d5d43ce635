"""Catalog coverage of the vendor's currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.predicates import is_publishable
from ratebook.functions.tickers import TO_USD
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import explode_pair_tickers, filter_items_by_level
from ratebook.operators.unions import stack
from ratebook.plans.catalog.entries import (
    build_pair_entries,
    get_publishable_currencies,
)


def filter_active_currency_rates(
    rates: DataFrame, currencies: DataFrame, index: RateIndex = FX_INDEX
) -> DataFrame:
    """Filter `rates` to active, non-excluded currencies."""
    return skew_aware_join(
        rates, get_publishable_currencies(currencies, index), ["iso_currency"], "semi"
    )


def get_quoted_tickers(rates: DataFrame, index: RateIndex = FX_INDEX) -> DataFrame:
    """Return `iso_currency`, `direction` and `granularity1` for each quoted, non-excluded pair."""
    currency_codes = (
        rates.filter(is_publishable(index.excluded)).select("iso_currency").distinct()
    )
    return explode_pair_tickers(currency_codes)


def get_published_tickers(
    rates: DataFrame, items: DataFrame, index: RateIndex = FX_INDEX
) -> DataFrame:
    """Return the tickers from `get_quoted_tickers` that are in the catalog and thus get loaded."""
    level_items = filter_items_by_level(items, index.level_id)
    return skew_aware_join(
        get_quoted_tickers(rates, index), level_items, ["granularity1"], "semi"
    )


def get_published_currencies(
    rates: DataFrame,
    items: DataFrame,
    currencies: DataFrame,
    index: RateIndex = FX_INDEX,
) -> DataFrame:
    """Return the currency master rows, active or not, whose to-USD pair is published."""
    to_usd_tickers = get_published_tickers(rates, items, index).filter(
        F.col("direction") == TO_USD
    )
    return skew_aware_join(currencies, to_usd_tickers, ["iso_currency"], "semi")


def audit_catalog(
    currencies: DataFrame, items: DataFrame, index: RateIndex = FX_INDEX
) -> DataFrame:
    """Reconcile the catalog with the currency master and return the mismatched tickers.

    `entries` is the ticker's catalog entry count. `problem` is the first match among missing (no
    entry), unexpected (no publishable currency has this pair), repeated (duplicate entries) and
    renamed (description mismatch).
    """
    expected = build_pair_entries(currencies, index).select(
        "granularity1", F.col("description").alias("expected")
    )
    actual = filter_items_by_level(items, index.level_id).select(
        "granularity1", "id", "description"
    )
    tickers = (
        stack(expected, actual)
        .filter(F.col("granularity1").isNotNull())
        .groupBy("granularity1")
        .agg(
            # Currency codes are unique, so a ticker is expected at most once per direction.
            F.array(F.min("expected"), F.max("expected")).alias("expected"),
            F.count("id").alias("entries"),
            F.max("description").alias("description"),
        )
    )
    description_matches = F.coalesce(
        F.array_contains("expected", F.col("description")), F.lit(False)
    )
    problem = (
        F.when(F.col("entries") == 0, "missing")
        .when(F.col("expected")[0].isNull(), "unexpected")
        .when(F.col("entries") > 1, "repeated")
        .when(~description_matches, "renamed")
    )
    findings = tickers.select("granularity1", problem.alias("problem"), "entries")
    return findings.filter(F.col("problem").isNotNull())

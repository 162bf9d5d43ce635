"""Exploratory queries on the vendor rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import EXCLUDED_CODES, PREVIEW_ROWS
from ratebook.functions.predicates import is_publishable
from ratebook.functions.tickers import TO_USD, per_usd_ticker, to_usd_ticker
from ratebook.operators.ordering import with_global_row_number, sort_rows
from ratebook.operators.pairs import unpivot_rates
from ratebook.operators.unions import stack
from ratebook.sources.dataset import Dataset
from ratebook.sources.working_table import WorkingTable

_QUOTE_COLUMNS = ("direction", "granularity1", "rate_date", "data_value")


def currency_rates(spark: SparkSession, data_dir: str, code: str = "CAD") -> DataFrame:
    """Return all rates for one currency."""
    return Dataset(spark, data_dir).rates.filter(F.col("iso_currency") == code)


def rate_history(
    spark: SparkSession,
    data_dir: str,
    code: str = "CAD",
    after: date = date(2019, 1, 1),
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the latest rates for one currency after the given date."""
    recent_df = currency_rates(spark, data_dir, code).filter(F.col("rate_date") > after)
    return recent_df.orderBy(*_newest_first_order()).limit(rows)


def rates_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rate history sorted by date descending."""
    return sort_rows(Dataset(spark, data_dir).rates, _newest_first_order())


def newest_rates(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest rates across all currencies."""
    return Dataset(spark, data_dir).rates.orderBy(*_newest_first_order()).limit(rows)


def numbered_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global `row_position` to all rates, ordered by date, then USD rate descending."""
    rates_df = Dataset(spark, data_dir).rates
    numbered_df = with_global_row_number(
        rates_df, _oldest_and_strongest_first_order(), "row_position"
    )
    return numbered_df.select("row_position", *rates_df.columns)


def excluded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that the loads skip because their currency code is excluded."""
    return Dataset(spark, data_dir).rates.filter(
        F.col("iso_currency").isin(*EXCLUDED_CODES)
    )


def publishable_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates whose currency code is present and not excluded."""
    return Dataset(spark, data_dir).rates.filter(is_publishable(EXCLUDED_CODES))


def rates_above_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates where one currency unit is worth more than 1 USD."""
    return Dataset(spark, data_dir).rates.filter(F.col("exch_rate_usd") > 1)


def strong_rates_since(
    spark: SparkSession, data_dir: str, after: date = date(2000, 1, 1)
) -> DataFrame:
    """Return the publishable rates above 1 USD after the given date."""
    condition = is_publishable(EXCLUDED_CODES) & (F.col("rate_date") > after)
    return rates_above_par(spark, data_dir).filter(condition)


def first_strong_rates(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest publishable rates above 1 USD, highest rate first within each date."""
    above_par_df = rates_above_par(spark, data_dir).filter(
        is_publishable(EXCLUDED_CODES)
    )
    return above_par_df.orderBy(*_oldest_and_strongest_first_order()).limit(rows)


def strong_pairs(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Unpivot a snapshot of `first_strong_rates`, deduplicating only the to-USD quotes."""
    snapshot = WorkingTable.snapshot(
        "strong_rates", first_strong_rates(spark, data_dir, rows)
    )
    quotes_df = unpivot_rates(snapshot.read()).select(*_QUOTE_COLUMNS)
    is_to_usd = F.col("direction") == TO_USD
    return stack(quotes_df.filter(is_to_usd).distinct(), quotes_df.filter(~is_to_usd))


def rates_with_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the to-USD and per-USD tickers under which each rate row would be published."""
    return Dataset(spark, data_dir).rates.withColumns(
        {
            "to_usd": to_usd_ticker("iso_currency"),
            "per_usd": per_usd_ticker("iso_currency"),
        }
    )


def quotes_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the rate history to long format, producing two quotes per input row."""
    return unpivot_rates(Dataset(spark, data_dir).rates).select(*_QUOTE_COLUMNS)


def distinct_dollar_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct to-USD quotes in the full rate history."""
    ticker = to_usd_ticker("iso_currency").alias("granularity1")
    return (
        Dataset(spark, data_dir)
        .rates.select(ticker, "rate_date", "exch_rate_usd")
        .distinct()
    )


def quoted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw currency codes in the rates, including null."""
    return Dataset(spark, data_dir).rates.select("iso_currency").distinct()


def _newest_first_order() -> list[Column]:
    return [
        F.desc_nulls_last("rate_date"),
        F.asc_nulls_last("iso_currency"),
        F.desc_nulls_last("exch_rate_usd"),
        F.desc_nulls_last("exch_rate_per_usd"),
    ]


def _oldest_and_strongest_first_order() -> list[Column]:
    return [
        F.asc_nulls_first("rate_date"),
        F.desc_nulls_last("exch_rate_usd"),
        F.asc_nulls_first("iso_currency"),
        F.desc_nulls_last("exch_rate_per_usd"),
    ]

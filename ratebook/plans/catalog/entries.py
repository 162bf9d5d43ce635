"""Catalog entries derived from the currency master."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.predicates import is_active, is_publishable
from ratebook.functions.tickers import TO_USD, per_usd_description, to_usd_description
from ratebook.operators.pairs import explode_pair_tickers
from ratebook.sources.working_table import WorkingTable


def get_publishable_currencies(
    currencies: DataFrame, index: RateIndex = FX_INDEX
) -> DataFrame:
    """Return the code and name of each active currency not excluded by `index`."""
    publishable = currencies.filter(is_active() & is_publishable(index.excluded))
    return publishable.select("iso_currency", "currency_desc")


def build_pair_entries(currencies: DataFrame, index: RateIndex = FX_INDEX) -> DataFrame:
    """Build one catalog entry per publishable currency and `direction`, without ids."""
    description = F.when(
        F.col("direction") == TO_USD, to_usd_description("currency_desc")
    ).otherwise(per_usd_description("currency_desc"))
    return explode_pair_tickers(get_publishable_currencies(currencies, index)).select(
        *_build_entry_columns(index.level_id, F.col("granularity1"), description),
        "direction"
    )


def currency_entries(currencies: DataFrame, level_id: int) -> DataFrame:
    """Build one catalog entry per active currency, without an id, using its code as the ticker."""
    return currencies.filter(is_active()).select(
        *_build_entry_columns(level_id, F.col("iso_currency"), F.col("currency_desc"))
    )


def stage_currency_entries(
    currencies: DataFrame, index: RateIndex, *, working_table: str = "currency_entries"
) -> WorkingTable:
    """Stage one entry per active currency in a new working table, then delete the excluded ones."""
    table = WorkingTable.snapshot(
        working_table, currency_entries(currencies, index.level_id)
    )
    table.delete(F.col("granularity1").isin(list(index.excluded)))
    return table


def _build_entry_columns(
    level_id: int, ticker: Column, description: Column
) -> list[Column]:
    return [
        F.lit(level_id).cast("bigint").alias("granularity_level_id"),
        ticker.alias("granularity1"),
        F.lit(None).cast("string").alias("granularity2"),
        description.alias("description"),
        F.lit(None).cast("string").alias("shapefile"),
    ]

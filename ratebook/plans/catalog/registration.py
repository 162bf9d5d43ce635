"""Idempotent registration of indexes, levels and series in their tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.text import match_key
from ratebook.functions.tickers import TO_USD
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.ordering import with_global_row_number
from ratebook.operators.pairs import filter_items_by_level
from ratebook.plans.catalog.entries import build_pair_entries
from ratebook.sources.literals import create_literal_df
from ratebook.sources.table import Table


class IndexDefinition(NamedTuple):
    """A row in the index definitions table."""

    id: int
    ticker: str
    unit_type: str
    description: str


class GranularityLevel(NamedTuple):
    """A row in the granularity levels table."""

    id: int
    granularity_name: str
    description: str
    code: str


# The exchange-rate index and its granularity level, as registered in the store.
FX_DEFINITION = IndexDefinition(
    FX_INDEX.index_id, "FX", "RATIO", "Currency Exchange Rates"
)
CURRENCY_LEVEL = GranularityLevel(
    FX_INDEX.level_id, "Currency", "National Currencies", "CURRENCY"
)


def insert_row_if_absent(table: Table, values: Sequence) -> Table:
    """Insert one literal row into a table keyed by `id`, unless that id already exists."""
    new_row = create_literal_df(table.spark, [values], table.schema)
    existing_rows = table.read().filter(
        F.col("id") == values[table.schema.names.index("id")]
    )
    return table.append(new_row) if existing_rows.isEmpty() else table


def find_definitions(definitions: DataFrame, ticker: str) -> DataFrame:
    """Return the definitions matching `ticker`, ignoring case and trailing spaces."""
    return definitions.filter(match_key("ticker") == match_key(F.lit(ticker)))


def list_registry_entries(definitions: DataFrame, levels: DataFrame) -> DataFrame:
    """Union definitions and levels, tagged by `kind`, for review after registration."""
    registry = definitions.select(
        F.lit("definition"), "id", "ticker", "unit_type", "description"
    )
    registry = registry.union(
        levels.select(F.lit("level"), "id", "granularity_name", "code", "description")
    )
    return registry.toDF("kind", "id", "name", "detail", "description")


def append_catalog_items(items: Table, entries: DataFrame) -> Table:
    """Append `entries` to the catalog, assigning ids in ticker order after the current maximum."""
    max_id = items.read().agg(F.max("id")).first()[0] or 0
    numbered_entries = with_global_row_number(entries, ["granularity1"], "id")
    return items.append(numbered_entries.withColumn("id", F.col("id") + max_id))


def register_pairs(
    currencies: DataFrame, items: Table, index: RateIndex = FX_INDEX
) -> Table:
    """Insert the publishable currency pairs that are missing from the index's level.

    A ticker generated by two entries, such as USDUSD, is deduplicated to the to-USD pair.
    """
    candidate_entries = build_pair_entries(currencies, index)
    existing_items = filter_items_by_level(items.read(), index.level_id)
    missing_entries = (
        skew_aware_join(candidate_entries, existing_items, ["granularity1"], "anti")
        .groupBy("granularity_level_id", "granularity1", "granularity2", "shapefile")
        .agg(F.max_by("description", F.col("direction") == TO_USD).alias("description"))
    )
    return append_catalog_items(items, missing_entries)

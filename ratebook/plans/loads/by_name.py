"""Build the draft index of USD values by matching currencies to catalog items by name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.config import DRAFT_INDEX, RateIndex
from ratebook.functions.text import match_key
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.pairs import filter_items_by_level
from ratebook.operators.versions import with_load_timestamp
from ratebook.plans.catalog.entries import get_publishable_currencies
from ratebook.sources import scratch
from ratebook.sources.store import Target
from ratebook.sources.working_table import WorkingTable

# Schema used to stage observations for review before they are inserted.
STAGING_SCHEMA = schemas.columns(
    data_timestamp=schemas.DATE,
    data_value=schemas.DOUBLE,
    granularity_item_id=schemas.LONG,
    index_id=schemas.LONG,
)


def match_items_by_name(
    currencies: DataFrame, items: DataFrame, level_id: int
) -> DataFrame:
    """Map `iso_currency` to `granularity_item_id` by joining currency names to item descriptions.

    Matching ignores case and trailing spaces. Duplicate names produce every matching combination.
    """
    currency_names_df = currencies.select(
        "iso_currency", match_key("currency_desc").alias("name")
    )
    item_names_df = filter_items_by_level(items, level_id).select(
        F.col("id").alias("granularity_item_id"), match_key("description").alias("name")
    )
    return skew_aware_join(currency_names_df, item_names_df, ["name"]).drop("name")


def build_history_by_name(
    rates: DataFrame,
    currencies: DataFrame,
    items: DataFrame,
    index: RateIndex = DRAFT_INDEX,
) -> DataFrame:
    """Return one USD value observation per rate row and name-matched item.

    Only active currencies that `index` does not exclude are matched.
    """
    matches_df = match_items_by_name(
        get_publishable_currencies(currencies, index), items, index.level_id
    )
    # Materialize first: Spark estimates join size as the product of inputs and would shuffle rates.
    matches_df = scratch.materialize(matches_df, "name-matches")
    usd_rates_df = rates.select("iso_currency", "rate_date", "exch_rate_usd")
    return skew_aware_join(usd_rates_df, matches_df, ["iso_currency"]).select(
        F.lit(index.index_id).cast("bigint").alias("index_id"),
        "granularity_item_id",
        F.col("rate_date").alias("data_timestamp"),
        F.col("exch_rate_usd").alias("data_value"),
    )


def stage_and_insert(
    observations: DataFrame,
    target: Target,
    *,
    working_table: str = "observations_to_insert",
    loaded_at: datetime | None = None,
) -> Target:
    """Stage `observations` in a new working table, then append them with no duplicate key check.

    The working table is retained so that the inserted rows can be queried by table name.
    """
    staging_table = WorkingTable.create(target.spark, working_table, STAGING_SCHEMA)
    staging_table.insert(observations)
    return target.append(with_load_timestamp(staging_table.read(), loaded_at))

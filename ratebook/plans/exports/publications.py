"""The two published exports: the currency map and the index history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.config import FX_INDEX, RateIndex
from ratebook.functions.text import empty_as_null
from ratebook.operators.versions import get_current_observations
from ratebook.plans.catalog.coverage import get_published_currencies
from ratebook.sources.csv_export import write_export
from ratebook.sources.store import filter_by_index

CURRENCY_MAP_SCHEMA = schemas.columns(
    iso_currency=schemas.STRING, currency_description=schemas.STRING
)
HISTORY_SCHEMA = schemas.columns(
    granularity_item_id=schemas.LONG,
    granularity1=schemas.STRING,
    description=schemas.STRING,
    data_timestamp=schemas.DATE,
    data_value=schemas.DOUBLE,
    data_year=schemas.INT,
)


def export_currency_map(
    rates: DataFrame,
    items: DataFrame,
    currencies: DataFrame,
    root: str,
    index: RateIndex = FX_INDEX,
) -> str:
    """Export the code and name of each published currency, and return the output directory."""
    currency_map = get_published_currencies(rates, items, currencies, index).select(
        "iso_currency", empty_as_null("currency_desc").alias("currency_description")
    )
    return write_export(currency_map, root)


def export_history(
    observations: DataFrame, items: DataFrame, root: str, index: RateIndex = FX_INDEX
) -> str:
    """Export the index's current values with tickers and descriptions, partitioned by year."""
    item_labels = items.select(
        F.col("id").alias("granularity_item_id"),
        empty_as_null("granularity1").alias("granularity1"),
        empty_as_null("description").alias("description"),
    )
    current_observations = get_current_observations(
        filter_by_index(observations, index.index_id)
    )
    # After deduplication an item has at most one row per day, so the join has no hot keys.
    enriched = current_observations.join(item_labels, "granularity_item_id", "left")
    history = enriched.withColumn("data_year", F.year("data_timestamp")).select(
        *HISTORY_SCHEMA.names
    )
    return write_export(history, root, partition_by=["data_year"])

"""The time-series store: an observations table partitioned by `index_id`.

Most loads and rewrites touch only a few indexes, so the remaining partitions are pruned.
"""

from collections.abc import Collection
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.schemas import OBSERVATIONS
from ratebook.sources.named_table import CATALOG_PREFIX, NamedTable
from ratebook.sources.table import Table

STORE_PARTITIONING = "index_id"

# Target table type for append-only loads, which return the same type they are given.
Target = TypeVar("Target", Table, NamedTable)


def create_store(spark: SparkSession, root: str) -> Table:
    """Create an empty store at `root`."""
    return Table.create(spark, root, OBSERVATIONS, partition_by=STORE_PARTITIONING)


def open_target(spark: SparkSession, location: str) -> Table | NamedTable:
    """Open the store to append to: the `Table` at `location`, or `catalog:<db.table>`."""
    if location.startswith(CATALOG_PREFIX):
        return NamedTable(spark, location.removeprefix(CATALOG_PREFIX))
    return Table.open(spark, location)


def read_indexes(store: Table | NamedTable, index_ids: Collection[int]) -> DataFrame:
    """Read the observations for `index_ids`. Raise if a `Table` isn't partitioned by `index_id`."""
    if isinstance(store, NamedTable):
        df = store.read().select(*OBSERVATIONS.names).to(OBSERVATIONS)
        return df.filter(F.col("index_id").isin(*index_ids))
    if store.manifest.partition_by != STORE_PARTITIONING:
        raise ValueError(
            f"the table at {store.root} is not partitioned by {STORE_PARTITIONING}"
        )
    return store.read(index_ids)


def filter_by_index(observations_df: DataFrame, index_id: int) -> DataFrame:
    """Filter `observations_df` to a single index."""
    return observations_df.filter(F.col("index_id") == index_id)

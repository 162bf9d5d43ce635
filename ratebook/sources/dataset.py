"""Read a folder of input tables using their declared schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.sources import scratch
from ratebook.sources.named_table import CATALOG_PREFIX
from ratebook.sources.store import STORE_PARTITIONING
from ratebook.sources.table import Table, read_parquet

_COLUMN_RENAMES_PATTERN = re.compile(r"(.+)#(\w+=[^,/]+(?:,\w+=[^,/]+)*)")


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from a `Table`, plain Parquet, or `catalog:<db.table>`.

    If the source column names differ, append a mapping to `location`, e.g. `rates#rate_date=date`.
    """
    location, renames = split_renames(location)
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    elif Table.exists(spark, location):
        df = Table.open(spark, location).read()
    else:
        source_schema = schemas.columns(
            **{renames.get(c.name, c.name): c.dataType for c in schema}
        )
        require_columns(spark, location, source_schema)
        df = spark.read.schema(source_schema).parquet(location)
    selected_df = df.select(*(f"`{renames.get(name, name)}`" for name in schema.names))
    return selected_df.toDF(*schema.names).to(schema)


def split_renames(location: str) -> tuple[str, dict[str, str]]:
    """Split `<path>#target=source,...` into the path and a target-to-source column mapping."""
    if match := _COLUMN_RENAMES_PATTERN.fullmatch(location):
        return match[1], dict(pair.split("=", 1) for pair in match[2].split(","))
    return location, {}


def require_columns(spark: SparkSession, location: str, schema: StructType) -> None:
    """Raise if the Parquet data is missing a `schema` column, which Spark would read as null."""
    source_columns = {name.lower() for name in spark.read.parquet(location).columns}
    if missing_columns := [
        name for name in schema.names if name.lower() not in source_columns
    ]:
        raise ValueError(f"{location} lacks the columns {missing_columns}")


def create_declared_table(
    spark: SparkSession, name: str, root: str, source: str | None = None
) -> Table:
    """Create the table `name` at `root`, empty or as a clone of the Parquet data at `source`."""
    schema = schemas.SCHEMAS_BY_TABLE[name]
    partition_by = STORE_PARTITIONING if schema == schemas.OBSERVATIONS else None
    return Table.create(spark, root, schema, partition_by=partition_by, source=source)


@dataclass(frozen=True)
class Dataset:
    """The tables under `folder`, accessed by their names in `schemas.SCHEMAS_BY_TABLE`.

    Each name resolves to the `Table` at `<folder>/<name>` if it exists, and otherwise to the plain
    Parquet file or folder `<folder>/<name>.parquet`.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table `name`."""
        location = f"{self.folder}/{name}"
        if Table.exists(self.spark, location):
            return Table.open(self.spark, location).read()
        return read_parquet(
            self.spark, f"{location}.parquet", schemas.SCHEMAS_BY_TABLE[name]
        )

    def writable_copy(self, name: str) -> Table:
        """Create a copy-on-write clone of the table `name` in scratch space, for a dry run."""
        location = f"{self.folder}/{name}"
        root = scratch.create_scratch_folder(self.spark, name)
        if Table.exists(self.spark, location):
            return Table.open(self.spark, location).clone(root)
        return create_declared_table(self.spark, name, root, f"{location}.parquet")

    @property
    def rates(self) -> DataFrame:
        """Vendor rates, expected to have one row per currency and date."""
        return self.read("fx_rates_usd")

    @property
    def currencies(self) -> DataFrame:
        """The vendor's currency master."""
        return self.read("iso_currency_map")

    @property
    def feed(self) -> DataFrame:
        """Raw rates from the message feed."""
        return self.read("fx_rate_feed")

    @property
    def rate_lines(self) -> DataFrame:
        """The vendor's CSV history files, one row per line."""
        return self.read("fx_rate_lines")

    @property
    def observations(self) -> DataFrame:
        """The stored observations of all indexes."""
        return self.read("indx_index_data")

    @property
    def items(self) -> DataFrame:
        """The series catalog."""
        return self.read("indx_granularity_item")

    @property
    def definitions(self) -> DataFrame:
        """Index definitions, one row per published index."""
        return self.read("indx_index_definition")

    @property
    def levels(self) -> DataFrame:
        """Granularity levels, one row per series type."""
        return self.read("indx_granularity_levels")

    @property
    def staged(self) -> DataFrame:
        """A staged batch of observations to merge, with ids and values as strings."""
        return self.read("staged_index_data")

    @property
    def listed_indexes(self) -> DataFrame:
        """The indexes that retain only the latest version of each observation."""
        return self.read("index_id_list")

"""Use an existing Spark catalog table as the target of append-only loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources import scratch

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class NamedTable:
    """A Spark catalog table that any reader can query by `name`.

    Whether appends are atomic depends on the table format. With plain Parquet or ORC, files are
    committed one by one at the end of the job, so a failure during the commit leaves a partial
    write. The last loaded date may then be later than the missing rows, so backfill the missing
    keys before the next daily run. Nothing prevents concurrent runs from both appending, either.
    """

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> NamedTable:
        """Append `df`, matching columns by name. Omitted columns get their default values."""
        self.spark.sql(
            "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
            args={"name": self.name},
            rows=scratch.materialize(df, "append"),
        )
        return self

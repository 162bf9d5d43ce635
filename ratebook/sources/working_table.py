"""Session-scoped temporary tables for a job's intermediate results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.sources import scratch

# Maps each table to its backing scratch folder.
_folders: dict[WorkingTable, str] = {}


@dataclass(frozen=True)
class WorkingTable:
    """A temporary view backed by Parquet files in scratch space, queryable from SQL.

    The view is session-scoped, so jobs in other sessions can use the same name.
    """

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: StructType) -> WorkingTable:
        """Create an empty table with `schema`, replacing any left by a previous run."""
        return cls(spark, name)._name_folder(
            scratch.create_scratch_folder(spark, name), schema
        )

    @classmethod
    def snapshot(cls, name: str, df: DataFrame) -> WorkingTable:
        """Materialize `df` as a table, replacing any left by a previous run."""
        folder = scratch.create_scratch_folder(df.sparkSession, name)
        df.write.mode("append").parquet(folder)
        return cls(df.sparkSession, name)._name_folder(folder, df.schema)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def insert(self, df: DataFrame) -> None:
        """Insert `df`, matching columns by name. Missing columns are filled with null."""
        self.spark.sql(
            f"INSERT INTO `{self.name}` BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def delete(self, condition: Column) -> None:
        """Delete rows where `condition` is true. Rows where it evaluates to null are kept."""
        self.snapshot(
            self.name, self.read().filter(~F.coalesce(condition, F.lit(False)))
        )

    def drop(self) -> None:
        """Drop the table and its files if it exists, invalidating any DataFrames read from it."""
        self.spark.catalog.dropTempView(self.name)
        if folder := _folders.pop(self, None):
            scratch.delete_scratch_folder(self.spark, folder)

    def _name_folder(self, folder: str, schema: StructType) -> WorkingTable:
        self.spark.read.schema(schema).parquet(folder).createOrReplaceTempView(
            self.name
        )
        _folders[self] = folder
        return self

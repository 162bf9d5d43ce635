"""Dry-run queries for parsing and validating text input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.parsing import parse_date
from ratebook.operators.unions import stack
from ratebook.plans.ingest import staged
from ratebook.sources import scratch
from ratebook.sources.dataset import Dataset


def validated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row with its status, read from the accepted and quarantine tables."""
    dataset = Dataset(spark, data_dir)
    validated_df = staged.flag_unregistered_ids(
        staged.cast_staged_rows(dataset.staged), dataset.definitions, dataset.items
    )
    batch = staged.split_and_write_batch(
        validated_df, scratch.create_scratch_folder(spark, "staged-batch")
    )
    accepted_df = batch.accepted.read().withColumn("status", F.lit(staged.STATUS_OK))
    return stack(accepted_df, batch.quarantined.read().select(*accepted_df.columns))


def converted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed numeric values of every staged row."""
    return staged.cast_staged_rows(Dataset(spark, data_dir).staged).drop("status")


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the vendor files with its parsed date and line count."""
    fields = F.split("line_text", ",", 5)
    records_df = Dataset(spark, data_dir).rate_lines.filter(F.size(fields) == 4)
    counts_df = records_df.groupBy(F.get(fields, 1).alias("date_text")).agg(
        F.count("*").alias("lines")
    )
    return counts_df.select(
        "date_text", parse_date("date_text").alias("rate_date"), "lines"
    )

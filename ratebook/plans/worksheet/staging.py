"""Stage rows in working tables that SQL in the same session can query by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.plans.catalog.entries import build_pair_entries
from ratebook.plans.ingest import staged
from ratebook.plans.loads.by_name import STAGING_SCHEMA
from ratebook.plans.quality.checks import find_inconsistent_rates
from ratebook.plans.worksheet.progress import pending_rates
from ratebook.schemas import ITEMS
from ratebook.sources.dataset import Dataset
from ratebook.sources.working_table import WorkingTable


def typed_batch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create `typed_batch` with the staging schema and insert the staged rows that cast cleanly."""
    typed_df = staged.cast_staged_rows(Dataset(spark, data_dir).staged)
    table = WorkingTable.create(spark, "typed_batch", STAGING_SCHEMA)
    table.insert(
        typed_df.filter(F.col("status") == staged.STATUS_OK).select(
            *staged.ACCEPTED_SCHEMA.names
        )
    )
    return table.read()


def trial_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the catalog to `trial_catalog` and insert all generated pairs, with null ids."""
    dataset = Dataset(spark, data_dir)
    table = WorkingTable.create(spark, "trial_catalog", ITEMS)
    table.insert(dataset.items)
    table.insert(build_pair_entries(dataset.currencies).drop("direction"))
    return table.read()


def pending_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the rates awaiting the daily job as `pending_rates`, unaffected by later loads."""
    return WorkingTable.snapshot("pending_rates", pending_rates(spark, data_dir)).read()


def suspect_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate `suspect_messages` from the messages whose two rates are inconsistent."""
    WorkingTable(spark, "suspect_messages").drop()
    problems_df = find_inconsistent_rates(Dataset(spark, data_dir).feed)
    inconsistent_df = problems_df.filter(F.col("problem") != "missing")
    return WorkingTable.snapshot("suspect_messages", inconsistent_df).read()

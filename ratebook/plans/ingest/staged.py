"""Cast and validate staged batches of observations that arrive as strings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.parsing import is_blank, parse_id, parse_number
from ratebook.operators.joins import skew_aware_join
from ratebook.sources import scratch
from ratebook.sources.table import Table

STATUS_OK = "ok"

ACCEPTED_SCHEMA = schemas.OBSERVATIONS[:4]
QUARANTINE_SCHEMA = schemas.columns(
    **{field.name: field.dataType for field in ACCEPTED_SCHEMA},
    status=schemas.STRING,
    index_id_text=schemas.STRING,
    granularity_item_id_text=schemas.STRING,
    data_value_text=schemas.STRING,
)


class ValidatedBatch(NamedTuple):
    """A batch split into accepted and quarantined rows."""

    accepted: Table
    quarantined: Table


def cast_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Cast staged rows, keep the raw strings in `*_text` columns, and add a `status` column.

    The status is the first match among bad_id, no_date, bad_value and ok. A blank value is valid
    and becomes null.
    """
    text_columns = ["index_id", "granularity_item_id", "data_value"]
    typed_df = staged_df.select(
        parse_id("index_id").alias("index_id"),
        parse_id("granularity_item_id").alias("granularity_item_id"),
        "data_timestamp",
        parse_number("data_value").alias("data_value"),
        *(F.col(name).alias(f"{name}_text") for name in text_columns),
    )
    status = (
        F.when(
            F.col("index_id").isNull() | F.col("granularity_item_id").isNull(), "bad_id"
        )
        .when(F.col("data_timestamp").isNull(), "no_date")
        .when(F.col("data_value").isNull() & ~is_blank("data_value_text"), "bad_value")
        .otherwise(STATUS_OK)
    )
    return typed_df.withColumn("status", status)


def flag_unregistered_ids(
    typed_df: DataFrame, definitions: DataFrame, items: DataFrame
) -> DataFrame:
    """Flag ok rows that reference an unregistered ID as unknown_index or unknown_item."""
    result_df = typed_df
    for join_key, lookup_df, error_status in [
        ("index_id", definitions, "unknown_index"),
        ("granularity_item_id", items, "unknown_item"),
    ]:
        ids_df = lookup_df.select(
            F.col("id").alias(join_key), F.lit(True).alias("registered")
        )
        is_unregistered = (F.col("status") == STATUS_OK) & F.col("registered").isNull()
        result_df = (
            skew_aware_join(result_df, ids_df, [join_key], "left")
            .withColumn(
                "status",
                F.when(is_unregistered, error_status).otherwise(F.col("status")),
            )
            .drop("registered")
        )
    return result_df


def split_and_write_batch(typed_df: DataFrame, batch_dir: str) -> ValidatedBatch:
    """Write the ok rows to `<folder>/accepted` and the others to `<folder>/quarantined`.

    The folder belongs to one batch: a second run replaces what the first one wrote.
    """
    spark = typed_df.sparkSession
    typed_df = scratch.materialize(typed_df, "converted")
    accepted_table = Table.open_or_create(
        spark, f"{batch_dir}/accepted", ACCEPTED_SCHEMA
    )
    quarantine_table = Table.open_or_create(
        spark, f"{batch_dir}/quarantined", QUARANTINE_SCHEMA
    )
    is_valid = F.col("status") == STATUS_OK
    return ValidatedBatch(
        accepted_table.overwrite(
            typed_df.filter(is_valid).select(*ACCEPTED_SCHEMA.names)
        ),
        quarantine_table.overwrite(typed_df.filter(~is_valid)),
    )

"""Ingest the vendor's historical rate CSV files.

Files are read as text and split here because Spark's CSV reader interprets quote characters,
accepts `NaN` and `1.5d` as numbers, and does not report why it rejected a line.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.functions.parsing import is_blank, parse_date, parse_number
from ratebook.sources.table import MicroBatch, Table
from ratebook.streaming.runner import run_available_now, for_each_batch

# Header row of a vendor file.
HEADER = "iso_currency,date,exch_rate_usd,exch_rate_per_usd"

INGESTED_RATES_SCHEMA = StructType(
    [*schemas.columns(file_name=schemas.STRING), *schemas.RATES]
)
REJECTED_LINES_SCHEMA = schemas.columns(
    file_name=schemas.STRING, status=schemas.STRING, rejected_line=schemas.STRING
)


class IngestedFiles(NamedTuple):
    """Parsed rates and rejected lines (with reasons) from all files ingested so far."""

    rates: Table
    quarantined: Table


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the `line_text` column of `lines_df`, skipping headers and blank lines.

    `status` is the first match among bad_fields (field count is not four), no_code, bad_date,
    bad_rate and ok. Valid lines populate the four typed columns; invalid lines populate
    `rejected_line` instead.
    """
    line = F.col("line_text")
    raw_code, raw_date, raw_usd, raw_per_usd = (
        F.get("fields", position) for position in range(4)
    )
    parsed_df = (
        lines_df.filter(~is_blank(line) & (line != HEADER))
        # Limit the split to five parts so that a long comment is not split any further.
        .withColumn("fields", F.split(line, ",", 5)).withColumns(
            {
                "iso_currency": F.trim(raw_code),
                "rate_date": parse_date(raw_date),
                "exch_rate_usd": parse_number(raw_usd),
                "exch_rate_per_usd": parse_number(raw_per_usd),
            }
        )
    )
    status = (
        F.when(F.size("fields") != 4, "bad_fields")
        .when(is_blank(raw_code), "no_code")
        .when(F.col("rate_date").isNull(), "bad_date")
        .when(F.col("exch_rate_usd").isNull() & ~is_blank(raw_usd), "bad_rate")
        .when(F.col("exch_rate_per_usd").isNull() & ~is_blank(raw_per_usd), "bad_rate")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        "file_name",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in schemas.RATES.names),
        F.when(~is_valid, line).alias("rejected_line"),
    )


def ingest_rate_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = 10_000,
) -> IngestedFiles:
    """Incrementally ingest the files in `input_dir` not yet loaded into `output_dir`.

    Valid lines go to the `<output_dir>/rates` table and invalid ones to `<output_dir>/quarantined`.
    The stream checkpoint tracks processed files, so they are never reopened. Each table records
    its committed micro-batches, so a failure between the two writes causes no duplicates on retry.
    Files whose names start with a dot or an underscore are treated as uploads in progress.

    A large file may arrive in parts, in a directory named `file_name=<original name>`.
    """
    rates_table = Table.open_or_create(
        spark, f"{output_dir}/rates", INGESTED_RATES_SCHEMA
    )
    quarantine_table = Table.open_or_create(
        spark, f"{output_dir}/quarantined", REJECTED_LINES_SCHEMA
    )
    is_valid = F.col("status") == "ok"

    def write_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        for table, condition in (rates_table.latest(), is_valid), (
            quarantine_table.latest(),
            ~is_valid,
        ):
            if not table.has_committed(batch):
                table.append(
                    parsed_df.filter(condition).select(*table.schema.names), batch=batch
                )

    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    lines_df = (
        reader.text(input_dir)
        .select(_decode_file_name(), "value")
        .toDF("file_name", "line_text")
    )
    run_available_now(
        spark,
        for_each_batch(parse_lines(lines_df), write_batch, f"{output_dir}/checkpoint"),
    )
    return IngestedFiles(rates_table.latest(), quarantine_table.latest())


def _decode_file_name() -> Column:
    """Decode the file name from Spark's path URI; `file_name=` directories are encoded twice."""

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    base_name = percent_decode(F.col("_metadata.file_name"))
    return F.when(partition_value == "", base_name).otherwise(
        percent_decode(percent_decode(partition_value))
    )

"""Versioned CSV exports with atomic replacement.

Each export is written as a new numbered edition, e.g. `<root>/edition-000002/`. It supersedes
earlier editions once Spark writes its `_SUCCESS` marker. A failed export therefore leaves the
previous edition intact, and a mistyped `root` never overwrites existing data.

External consumers read the current edition's folder name from the `<root>/_CURRENT_EDITION` file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook.sources.filesystem import Folder

# RFC 4180 quoting. Leading and trailing whitespace is significant, so never trim on read or write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is set to a sentinel that never occurs in the data.
_READ_OPTIONS = {"nullValue": "\0null\0", "multiLine": True, "mode": "FAILFAST"}
_EDITION_NAME_PATTERN = re.compile(r"edition-(\d+)")
_POINTER_FILE = "_CURRENT_EDITION"

# Fields may contain line breaks, so the files are not splittable and must stay small.
_ROWS_PER_FILE = 1_000_000


def write_export(df: DataFrame, root: str, *, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as the new current edition of the export at `root` and return its path."""
    edition_number = max(_list_edition_numbers(df.sparkSession, root), default=0) + 1
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    edition_path = _get_edition_folder(root, edition_number)
    writer.partitionBy(*partition_by).csv(edition_path)
    Folder(df.sparkSession, root).update_text(
        _POINTER_FILE, edition_path.rpartition("/")[2]
    )
    return edition_path


def get_current_edition(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete edition at `root`."""
    for edition_number in sorted(_list_edition_numbers(spark, root), reverse=True):
        if Folder(spark, _get_edition_folder(root, edition_number)).has("_SUCCESS"):
            return _get_edition_folder(root, edition_number)
    raise FileNotFoundError(f"no complete export at {root}")


def read_export(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the current edition, failing on any row that does not match `schema`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **_READ_OPTIONS)
    return reader.csv(get_current_edition(spark, root)).select(*schema.names)


def _list_edition_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = map(_EDITION_NAME_PATTERN.fullmatch, Folder(spark, root).names())
    return [int(match[1]) for match in matches if match]


def _get_edition_folder(root: str, edition_number: int) -> str:
    return f"{root}/edition-{edition_number:06d}"

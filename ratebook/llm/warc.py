"""Write web pages to WARC archives and read archives record by record.

Each task writes or reads whole files through `pyarrow.fs`, so a folder can be on any filesystem
that both PyArrow and Spark can access from every executor. Archives are not splittable, so
parallelism depends on the number of files: one is written per partition of the pages.
"""

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.llm.warc_records import STATUS_OK, encode_record, read_records
from ratebook.operators.joins import skew_aware_join
from ratebook.sources.filesystem import Folder
from ratebook.sources.scratch import materialize

# Below this size, storing a duplicate payload is cheaper than writing a revisit record.
MIN_REVISIT_BYTES = 100

_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, status string, headers map<string, string>, "
    "http_headers map<string, string>, payload_bytes bigint, payload_sha256 string, payload binary"
)
_BUFFER_BYTES = 1 << 20
_BYTES_PER_BATCH = 1 << 22
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row of `page_id`, `url` and `html`, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is
    written as a response and the others as revisits. Null ids sort last, and rows tied for the
    lowest id are all responses. A null `html` is an empty payload, and a null `url` becomes
    "about:blank".

    The folder must be empty. A `_SUCCESS` marker is written on completion. Each task writes a
    hidden temporary file and renames it to its partition's file name, so retries are idempotent.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = output_folder.uri()
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            records = (
                _encode_page_record(row, warc_date) for row in chain([first_row], rows)
            )
            yield pa.record_batch({"records": [_write_partition(records, uri)]})

    partition_counts = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_batches, "records bigint"
    )
    record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    output_folder.publish_text("_SUCCESS", "")
    return record_count


def read_archives(
    spark: SparkSession, folder: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` files in `folder`, one row per record with the `WarcRecord` fields.

    Digests and framing are verified. Corrupt records are returned with the error in `status`.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_filesystem(uri)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
                for record in read_records(archive, keep_payloads):
                    rows.append({"archive": uri, **vars(record)})
                    batch_bytes += record.length + len(record.payload or b"")
                    if batch_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select("path").mapInArrow(read_files, schema)


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the pages in `records`, with the size and digest of their full payloads.

    Fails on a corrupt record rather than silently dropping its page.
    """

    def get_header(name: str) -> Column:
        return F.col("headers")[name]

    error_message = F.format_string(
        "%s at byte %d of %s", "status", "offset", "archive"
    )
    record_type = F.when(
        F.col("status") == STATUS_OK, get_header("warc-type")
    ).otherwise(F.raise_error(error_message))
    is_revisit = record_type == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].try_cast("long")
    declared_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    payload_bytes = F.when(is_revisit, declared_bytes).otherwise(F.col("payload_bytes"))
    payload_digest = F.when(is_revisit, declared_digest).otherwise(
        F.col("payload_sha256")
    )
    return records.where(record_type.isin("response", "revisit")).select(
        get_header("page-id").cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        payload_digest.alias("payload_digest"),
        record_type.alias("record_type"),
        get_header("refers-to-page-id").cast("long").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `payload`, `digest` and, for revisits, the original page's id as `refers_to`."""
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    joined = skew_aware_join(
        payloads, materialize(originals, "originals"), ["digest"], "left"
    )
    return joined.withColumn("refers_to", F.nullif("original", "page_id")).drop(
        "original"
    )


def _encode_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, page['digest'] + str(page_id)).urn}>"

    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(page["refers_to"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    http_header_block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return encode_record(
        headers, http_header_block.encode() + (b"" if is_revisit else page["payload"])
    )


def _write_partition(records: Iterator[bytes], uri: str) -> int:
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for record in records:
            archive.write(record)
            record_count += 1
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz")
    return record_count


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI.

    Hadoop does not percent-encode paths, but Arrow expects them encoded.
    """
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))

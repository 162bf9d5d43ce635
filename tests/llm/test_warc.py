"""Test WARC round trips and the handling of deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from ratebook.llm import queries, warc
from ratebook.llm.warc_records import encode_record, read_records
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"payload")


def expected_record_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def make_corrupted_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, as_if_huge):
    duplicate_html = "é" * 50
    short_html = "é" * 49 + "x"
    large_html = "<p>long</p>" * 300_000
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    response_pages = [
        (3, duplicate_html),
        (3, duplicate_html),
        (1, short_html),
        (2, short_html),
        (4, None),
        (5, ""),
        (6, injected_header),
    ]
    response_pages += [(None, large_html), (None, large_html)]
    revisit_pages = [(page_id, duplicate_html) for page_id in (None, *range(10, 30))]
    urls = [None, "http://example.org/ü?a=b c\r\nWARC-Type: warcinfo"]
    rows = [
        (page_id, urls[i % 2], html)
        for i, (page_id, html) in enumerate(response_pages + revisit_pages)
    ]
    output_dir = str(tmp_path / "odd name 100%")

    written_count = warc.write_archives(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), output_dir
    )

    records_df = warc.read_archives(spark, output_dir)
    expected = [expected_record_summary(*page) for page in response_pages] + [
        expected_record_summary(*page, 3) for page in revisit_pages
    ]
    assert written_count == len(rows) and to_multiset(
        warc.build_page_index(records_df).drop("url")
    ) == to_multiset(expected)
    records_by_type = {"response": [], "revisit": []}
    for record in records_df.collect():
        records_by_type[record.headers["warc-type"]].append(record)
    payloads = sorted(record.payload.decode() for record in records_by_type["response"])
    assert payloads == sorted(html or "" for _, html in response_pages)
    assert {
        record.headers["warc-refers-to"] for record in records_by_type["revisit"]
    } < {record.headers["warc-record-id"] for record in records_by_type["response"]}
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, rows, PAGES_SCHEMA), output_dir)


def test_archived_pages_query_returns_every_sample_page(spark, medium_data):
    pages = queries.read_table(spark, medium_data, "pages").collect()

    archived_df = queries.archived_pages(spark, medium_data)

    assert to_multiset(archived_df) == to_multiset(
        (*expected_record_summary(page.page_id, page.html), page.url) for page in pages
    )


def test_failed_or_retried_tasks_write_each_record_exactly_once(spark, tmp_path):
    def yield_record_then_fail():
        yield VALID_RECORD
        raise OSError("the executor is lost")

    with patch.object(warc, "TaskContext") as mock_task_context:
        mock_task_context.get().partitionId.return_value = 3
        for _ in range(2):
            warc._write_partition(iter([VALID_RECORD, VALID_RECORD]), tmp_path.as_uri())
        with pytest.raises(OSError, match="lost"):
            warc._write_partition(yield_record_then_fail(), tmp_path.as_uri())

    assert to_multiset(
        warc.read_archives(spark, str(tmp_path)).select("status")
    ) == to_multiset([("ok",)] * 2)


def test_each_record_is_a_standalone_gzip_member():
    blocks = [
        random.Random(size).randbytes(size) for size in (0, 1, 16_200, 16_384, 100_000)
    ]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )

    records = list(read_records(io.BytesIO(archive)))

    assert [record.payload for record in records if record.status == "ok"] == blocks
    for record in records:
        member = gzip.decompress(archive[record.offset : record.offset + record.length])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.payload + b"\r\n\r\n"
        )


def test_verifies_record_from_third_party_writer():
    block = b"HTTP/1.0 200 OK\nServer: test\n\nhello"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;"
    header += b"\r\n msgtype=response"
    header += b"\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n" % (
        digest,
        len(block),
    )

    (record,) = read_records(io.BytesIO(gzip.compress(header + block + b"\r\n\r\n")))

    assert (record.status, record.payload) == ("ok", b"hello")
    assert record.http_headers == {"server": "test"}


@pytest.mark.parametrize(
    ("status", "damaged"),
    [
        ("bad_block_digest", make_corrupted_record(b"payload", b"paylord")),
        (
            "bad_payload_digest",
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
        ),
        ("bad_framing", make_corrupted_record(b"Length: 7", b"Length: 6")),
        ("bad_framing", make_corrupted_record(b"Length: 7", b"Length: 99")),
        ("bad_framing", make_corrupted_record(b"Length: 7", b"Length: -7")),
        ("bad_framing", gzip.compress(gzip.decompress(VALID_RECORD + VALID_RECORD))),
        ("bad_gzip", VALID_RECORD[:-8] + bytes(8)),
        ("bad_gzip", b"?" * 16_384),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_flags_corrupt_record_and_continues(status, damaged):
    records = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD + VALID_RECORD[:-20])
    )

    assert [record.status for record in records] == ["ok", status, "ok", "truncated"]


def test_verifies_large_record_with_bounded_memory():
    archive = io.BytesIO(encode_record({}, bytes(30_000_000)))

    tracemalloc.start()
    (record,) = read_records(archive, keep_payloads=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (record.status, record.payload_bytes) == (
        "ok",
        30_000_000,
    ) and peak_bytes < 1_000_000


def test_build_page_index_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-20])

    with pytest.raises(
        SparkRuntimeException, match=f"truncated at byte {len(VALID_RECORD)}"
    ):
        warc.build_page_index(warc.read_archives(spark, str(tmp_path))).collect()

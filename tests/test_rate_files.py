"""Test ingestion of vendor CSV files. The files and their malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from ratebook.plans.ingest.rate_files import HEADER, ingest_rate_files, parse_lines
from tests.helpers import to_multiset, dying_before_commit, make_df

DAY = date(2019, 3, 7)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def ingest(spark, input_dir):
    tables = ingest_rate_files(
        spark, str(input_dir), str(input_dir.with_name("output"))
    )
    return to_multiset(tables.rates.read()), to_multiset(tables.quarantined.read())


def test_malformed_lines_get_first_matching_rejection_reason(spark):
    reasons = {
        "CAD;20190307;1;1": "bad_fields",
        "CAD,20190307,1,5,1": "bad_fields",
        '"CAD,X",20190307,1,1': "bad_fields",
        " ,never,x,x": "no_code",
        "CAD,2019-02-29,x,1": "bad_date",
        f" {HEADER}": "bad_date",
        "CAD,20190307,NaN,1": "bad_rate",
        "CAD,20190307,,1.5d ": "bad_rate",
    }
    lines = [("f", line) for line in [*reasons, HEADER, "", "   "]]

    parsed_df = parse_lines(make_df(spark, lines, "file_name string, line_text string"))

    null_fields = [None] * 4
    assert to_multiset(parsed_df) == to_multiset(
        ("f", status, *null_fields, line) for line, status in reasons.items()
    )


def test_each_file_is_ingested_exactly_once(spark, inbox):
    (inbox / "a b+c.csv").write_bytes(
        f"{HEADER}\r\n cad , 2019/3/7 ,.5,\r\nbroken\r\n".encode()
    )
    initial_rows = [("a b+c.csv", "cad", DAY, 0.5, None)]
    rejected = to_multiset([("a b+c.csv", "bad_fields", "broken")])
    assert (
        ingest(spark, inbox)
        == ingest(spark, inbox)
        == (to_multiset(initial_rows), rejected)
    )

    (inbox / "later.csv.gz").write_bytes(gzip.compress(b"EUR,20190307,2,.5\n" * 2))

    new_rows = [("later.csv.gz", "EUR", DAY, 2.0, 0.5)] * 2
    assert ingest(spark, inbox) == (to_multiset(initial_rows + new_rows), rejected)


def test_partitioned_input_preserves_original_file_names(spark, inbox):
    names = ["a b+c%20.csv", "_é:{x}[1]*.gz"]
    rows = [(name, "EUR,20190307,2,.5") for name in names] * 4
    lines_df = make_df(spark, rows, "file_name string, line_text string").repartition(4)
    lines_df.write.mode("append").partitionBy("file_name").text(str(inbox))

    assert len(list(inbox.glob("*/part-*"))) > len(names)
    assert ingest(spark, inbox)[0] == to_multiset(
        [(name, "EUR", DAY, 2.0, 0.5) for name in names] * 4
    )


def test_retry_after_crash_between_table_commits_writes_no_duplicates(spark, inbox):
    ingest(spark, inbox)
    (inbox / "rates.csv").write_text("CAD,20190307,1,1\nbroken\n")

    with dying_before_commit(after=1):
        ingest(spark, inbox)

    valid_row = ("rates.csv", "CAD", DAY, 1.0, 1.0)
    rejected_row = ("rates.csv", "bad_fields", "broken")
    assert ingest(spark, inbox) == (
        to_multiset([valid_row]),
        to_multiset([rejected_row]),
    )

"""Test atomic commits on versioned tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratebook import ConcurrentWriteError, Table, schemas
from ratebook.sources.table import MicroBatch
from tests.helpers import to_multiset, make_df, write_rows

SCHEMA = schemas.columns(group=schemas.LONG, label=schemas.STRING)
INITIAL_ROWS = [(1, "a"), (1, "a"), (2, None), (-3, "c")]


@pytest.fixture
def table(spark, tmp_path):
    source = write_rows(tmp_path / "source.parquet", INITIAL_ROWS, SCHEMA)
    return Table.create(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="group", source=source
    )


def test_append_matches_columns_by_name_and_keeps_earlier_versions(spark, table):
    updated = table.append(make_df(spark, [("d", 2)], "label string, group long"))

    assert to_multiset(table.latest().read()) == to_multiset([*INITIAL_ROWS, (2, "d")])
    assert to_multiset(updated.written_since(table)) == to_multiset([(2, "d")])
    assert to_multiset(Table.open(spark, table.root, version=0).read()) == to_multiset(
        INITIAL_ROWS
    )


def test_empty_append_creates_no_version(spark, table):
    assert table.append(make_df(spark, [], SCHEMA)).latest().version == 0


@pytest.mark.parametrize("columns", ["group long", "group int, label string"])
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(ValueError, match="the table has"):
        table.append(make_df(spark, [], columns))


def test_append_rejects_null_partition_value(spark, table):
    with pytest.raises(ValueError, match="not null"):
        table.append(make_df(spark, [(None, "x")], SCHEMA))
    assert table.latest().version == 0


def test_replace_partitions_clears_partition_without_new_rows_and_preserves_source(
    spark, table
):
    source = Path(table.root).with_name("source.parquet")
    original_bytes = source.read_bytes()

    updated = table.append(make_df(spark, [(1, "b"), (4, "d")], SCHEMA))
    updated = updated.replace_partitions(
        [1, 2], make_df(spark, [(2, "new"), (4, "more")], SCHEMA)
    )

    assert to_multiset(updated.read()) == to_multiset(
        [(-3, "c"), (2, "new"), (4, "d"), (4, "more")]
    )
    assert source.read_bytes() == original_bytes


def test_read_prunes_unrequested_partitions(spark, table):
    updated = table.overwrite(make_df(spark, [(1, "x"), (2, "y")], SCHEMA))

    assert to_multiset(updated.read([2])) == to_multiset([(2, "y")])
    assert [Path(file).parent.name for file in updated.read([2]).inputFiles()] == [
        "part=2"
    ]


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    label = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("x")
    failing_df = spark.range(8, numPartitions=8).select("id", label).toDF(*SCHEMA.names)

    with pytest.raises(PySparkException):
        table.replace_partitions([1, 2], failing_df, rebalance=False)

    assert to_multiset(table.latest().read()) == to_multiset(INITIAL_ROWS)


def test_conflicting_write_fails_and_leaves_only_unreferenced_files(spark, table):
    table.append(make_df(spark, [(5, "fast")], SCHEMA))

    with pytest.raises(ConcurrentWriteError):
        table.append(make_df(spark, [(6, "slow")], SCHEMA))

    assert to_multiset(table.latest().read()) == to_multiset(
        [*INITIAL_ROWS, (5, "fast")]
    )
    (unreferenced_dir,) = table.latest().unused_folders()
    assert [folder.name for folder in Path(unreferenced_dir).glob("part=*")] == [
        "part=6"
    ]


def test_only_replaced_partitions_become_unreferenced(spark, table):
    overwritten = table.overwrite(make_df(spark, [(1, "x"), (2, "y")], SCHEMA))

    updated = overwritten.replace_partitions([1], make_df(spark, [(1, "z")], SCHEMA))

    assert [Path(folder).name for folder in updated.unused_folders()] == ["part=1"]


def test_writes_to_clone_do_not_affect_original(spark, table, tmp_path):
    original = table.append(make_df(spark, [(5, "shared")], SCHEMA))
    clone = original.clone(str(tmp_path / "clone"))

    clone = clone.replace_partitions([1], make_df(spark, [(6, "own")], SCHEMA))

    assert to_multiset(clone.read()) == to_multiset(
        [(2, None), (-3, "c"), (5, "shared"), (6, "own")]
    )
    assert to_multiset(original.latest().read()) == to_multiset(
        [*INITIAL_ROWS, (5, "shared")]
    )


def test_latest_resolves_current_version_and_tracks_committed_batches(spark, table):
    for batch_id in range(9):
        table = table.append(
            make_df(spark, [], SCHEMA), batch=MicroBatch("feed", batch_id)
        )
        assert table.latest().version == batch_id + 1

    assert table.latest().has_committed(MicroBatch("feed", 8))
    assert not table.has_committed(MicroBatch("feed", 9))
    assert not table.has_committed(MicroBatch("other", 0))


def test_opening_missing_table_or_creating_existing_table_raises(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ConcurrentWriteError):
        Table.create(spark, table.root, SCHEMA)

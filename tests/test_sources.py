"""Test scratch storage, working tables, CSV exports and dataset directories."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ratebook import Dataset, schemas
from ratebook.sources import scratch
from ratebook.sources.csv_export import read_export, write_export
from ratebook.sources.dataset import create_declared_table, read_location
from ratebook.sources.literals import create_literal_df
from ratebook.sources.working_table import WorkingTable
from tests.awkward_tables import NAMES
from tests.helpers import to_multiset, make_df, write_dataset

LABELS_SCHEMA = schemas.columns(id=schemas.LONG, label=schemas.STRING)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")

    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_scope_deletes_only_folders_created_inside_it(spark):
    outer_dir = scratch.create_scratch_folder(spark, "outside")
    with scratch.scope(spark):
        inner_dir = scratch.create_scratch_folder(spark, "inside")
        assert Path(inner_dir).is_dir()

    assert Path(outer_dir).is_dir() and not Path(inner_dir).exists()


def test_materialize_steps_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def compute_total():
        numbers_df = scratch.materialize(spark.range(3).repartition(2), "numbers")
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()
        )
        return numbers_df.agg(F.sum("id").alias("total"))

    assert to_multiset(
        scratch.materialize_steps(spark, compute_total, "total")
    ) == to_multiset([(3,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_delete_scratch_folder_ignores_non_scratch_paths(spark, tmp_path):
    scratch_dir = scratch.create_scratch_folder(spark, "own")

    scratch.delete_scratch_folder(spark, scratch_dir)
    scratch.delete_scratch_folder(spark, str(tmp_path))

    assert tmp_path.is_dir() and not Path(scratch_dir).exists()


def test_literal_df_preserves_types_and_wall_clock_times(spark, far_from_utc):
    row = (2**40, 1, None, None, datetime(2019, 3, 10, 2, 30, 0, 1))
    df = create_literal_df(spark, [row], schemas.OBSERVATIONS)

    assert to_multiset(df) == to_multiset([row])
    assert df.schema.simpleString() == schemas.OBSERVATIONS.simpleString()


def test_working_table_replaces_existing_table_and_inserts_by_name(spark):
    WorkingTable.snapshot("labels", spark.range(5))

    table = WorkingTable.create(spark, "labels", LABELS_SCHEMA)
    assert table.read().isEmpty()
    table.insert(make_df(spark, [("a", 1)], "label string, id long"))
    table.insert(make_df(spark, [(2,)], "id long"))

    assert to_multiset(spark.sql("SELECT * FROM labels")) == to_multiset(
        [(1, "a"), (2, None)]
    )
    table.drop()
    assert not spark.catalog.tableExists("labels")


def test_delete_keeps_rows_where_condition_is_null(spark):
    table = WorkingTable.snapshot(
        "labels", make_df(spark, [(1, "a"), (2, "b"), (3, None)], LABELS_SCHEMA)
    )

    table.delete(F.col("label") == "a")

    assert to_multiset(table.read()) == to_multiset([(2, "b"), (3, None)])


def test_export_round_trips_special_characters_and_full_precision(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, None]
    rows = [(name, number) for name in NAMES for number in numbers]
    df = make_df(spark, rows, "name string, number double")

    write_export(df, str(tmp_path))

    assert to_multiset(read_export(spark, str(tmp_path), df.schema)) == to_multiset(
        rows
    )


def test_export_writes_standard_csv_with_header(spark, tmp_path):
    export_dir = write_export(
        make_df(spark, [(1, 'É, "x"'), (2, None)], LABELS_SCHEMA).coalesce(1), tmp_path
    )

    (file,) = Path(export_dir).glob("*.csv")
    assert file.read_text(encoding="utf-8") == 'id,label\n1,"É, ""x"""\n2,\n'


def test_only_a_complete_export_replaces_the_previous_version(spark, tmp_path):
    root = str(tmp_path)
    write_export(
        make_df(spark, [(1, "old"), (2, "gone")], LABELS_SCHEMA),
        root,
        partition_by=["id"],
    )
    (tmp_path / "edition-000002" / "id=1").mkdir(parents=True)
    assert to_multiset(read_export(spark, root, LABELS_SCHEMA)) == to_multiset(
        [(1, "old"), (2, "gone")]
    )

    export_dir = write_export(
        make_df(spark, [(1, "new")], LABELS_SCHEMA), root, partition_by=["id"]
    )

    assert to_multiset(read_export(spark, root, LABELS_SCHEMA)) == to_multiset(
        [(1, "new")]
    )
    assert [folder.name for folder in Path(export_dir).glob("id=*")] == ["id=1"]
    assert tmp_path / (tmp_path / "_CURRENT_EDITION").read_text() == Path(export_dir)


def test_dataset_prefers_live_table_and_writable_copy_does_not_modify_it(
    spark, tmp_path
):
    dataset = Dataset(spark, write_dataset(tmp_path, index_id_list=[(1,)]))
    root = f"{tmp_path}/index_id_list"
    live_table = create_declared_table(spark, "index_id_list", root, f"{root}.parquet")
    live_table.append(make_df(spark, [(2,)], schemas.INDEX_LIST))

    table_copy = dataset.writable_copy("index_id_list").append(
        make_df(spark, [(3,)], schemas.INDEX_LIST)
    )

    assert to_multiset(table_copy.read()) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(dataset.listed_indexes) == to_multiset([(1,), (2,)])


def test_catalog_table_is_read_with_declared_schema(spark):
    make_df(
        spark, [("a", "unwanted", 1)], "label string, note string, id int"
    ).createTempView("raw")

    df = read_location(spark, "catalog:raw", LABELS_SCHEMA)

    assert df.dtypes == [("id", "bigint"), ("label", "string")]
    assert to_multiset(df) == to_multiset([(1, "a")])

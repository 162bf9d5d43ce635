"""Test store maintenance: deduplication, merges, purges and compaction."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ratebook import Table, schemas
from ratebook.plans.maintenance import rewrites
from tests.helpers import to_multiset, dying_before_commit, make_df
from tests.worked_example import OBSERVATIONS, STORED

LOAD_TIME = datetime(2020, 3, 1)


@pytest.fixture
def store(store):
    """Rewrite the example observations into store-managed partition directories, one per index."""
    return store.overwrite(store.read())


def list_index_files(store, index_id):
    return sorted(store.latest().read([index_id]).inputFiles())


def test_deduplication_is_idempotent_and_skips_unlisted_indexes(example, store):
    unlisted_files = list_index_files(store, 4789)

    for _ in range(2):
        deduplicated = rewrites.keep_latest_versions(
            store.latest(), example.listed_indexes
        )
        assert to_multiset(deduplicated.read()) == to_multiset(OBSERVATIONS[1:])

    assert list_index_files(store, 4789) == unlisted_files


def test_repeated_deduplication_creates_no_new_files_or_version(example, store):
    deduplicated = rewrites.keep_latest_versions(store, example.listed_indexes)
    files_before = sorted(Path(store.root).rglob("*"))

    assert (
        rewrites.keep_latest_versions(deduplicated, example.listed_indexes).version
        == deduplicated.version
    )
    assert sorted(Path(store.root).rglob("*")) == files_before


def test_small_batch_merge_rewrites_only_partitions_with_updated_rows(spark, store):
    index_list_df = make_df(spark, [(4884,), (4789,), (99,)], schemas.INDEX_LIST)
    deduplicated = rewrites.keep_latest_versions(store, index_list_df)
    unaffected_files = list_index_files(store, 4789)
    files_before_append = list_index_files(store, 99)
    batch = [(4884, 1, STORED, 9.0, LOAD_TIME), (99, 7, None, 1.0, LOAD_TIME)]

    merged = rewrites.merge_observations(
        deduplicated, make_df(spark, batch, schemas.OBSERVATIONS), index_list_df
    )

    assert to_multiset(merged.read()) == to_multiset(
        [*batch, OBSERVATIONS[2], *OBSERVATIONS[4:]]
    )
    assert list_index_files(store, 4789) == unaffected_files and set(
        list_index_files(store, 99)
    ) > set(files_before_append)


def test_purge_can_empty_a_partition_without_rewriting_others(example, store):
    unaffected_files = list_index_files(store, 4884)

    purged = rewrites.purge_excluded(store, example.items)

    assert to_multiset(purged.read()) == to_multiset(OBSERVATIONS[:-1])
    assert list_index_files(store, 4884) == unaffected_files
    assert rewrites.purge_excluded(purged, example.items).version == purged.version


def test_rewrite_failure_before_commit_loses_no_data(example, store):
    with dying_before_commit():
        rewrites.keep_latest_versions(store, example.listed_indexes)
    with dying_before_commit():
        rewrites.purge_excluded(store, example.items)
    with dying_before_commit():
        rewrites.merge_observations(store, example.observations, example.listed_indexes)

    assert to_multiset(store.latest().read()) == to_multiset(OBSERVATIONS)


def test_merge_is_idempotent_for_listed_indexes(spark, example, store, tmp_path):
    # The malformed value is synthetic test data.
    batch = [
        (STORED, "", "1", "4884"),
        (STORED, "3f", "2", "4884"),
        (date.min, "2", "30", "4789"),
    ]
    staged_df = make_df(spark, batch, schemas.STAGED)

    for _ in range(2):
        merged = rewrites.merge_staged_batch(
            store.latest(),
            staged_df,
            example.listed_indexes,
            str(tmp_path),
            loaded_at=LOAD_TIME,
        )

    added_rows = [(4884, 1, STORED, None, LOAD_TIME)] + [
        (4789, 30, date.min, 2.0, LOAD_TIME)
    ] * 2
    assert to_multiset(merged.read()) == to_multiset(OBSERVATIONS[2:] + added_rows)
    quarantined_df = Table.open(spark, f"{tmp_path}/quarantined").read()
    assert to_multiset(
        quarantined_df.select("data_value_text", "status")
    ) == to_multiset([("3f", "bad_value")])


def test_compaction_preserves_rows_and_reduces_file_count(example, store):
    fragmented = store.append(example.observations).append(example.observations)

    compacted = rewrites.compact(fragmented, [4884])

    assert to_multiset(compacted.read()) == to_multiset(OBSERVATIONS * 3)
    assert len(list_index_files(compacted, 4884)) == 1

"""Test physical plan operators, shuffle and scan counts, and the index preview."""

import re

import pytest
from ratebook.plans.listing import discover_queries
from ratebook.plans.worksheet.progress import index_preview
from tests.helpers import to_multiset, get_physical_plan, scans_of

QUERIES = discover_queries()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("analytics.forward_fill", 2),
        ("analytics.rolling_volatility", 2),
        ("analytics.smoothed_volatility", 2),
        ("analytics.unstable_currencies", 2),
        ("loads.source_target_reconcile", 1),
        ("models.next_rate_forecast", 2),
        ("quality.reciprocal_check", 0),
        ("quality.stale_runs", 2),
        ("store.as_of_snapshot", 1),
        ("store.latest_values", 2),
        ("store.monthly_bars", 2),
        ("store.numbered_versions", 1),
        ("store.revision_report", 2),
        ("store.series_gaps", 2),
        ("worksheet.newest_rates", 0),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, small_data, name, shuffles
):
    operators = get_plan_operators(QUERIES[name](spark, small_data))

    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("maintenance.deduplicated_store", 3),
        ("maintenance.store_with_batch_merged", 3),
        ("store.latest_values", 1),
        ("store.monthly_bars", 1),
        ("store.revision_report", 1),
        ("store.series_gaps", 1),
    ],
)
def test_store_is_scanned_once_by_reports_and_three_times_by_rewrites(
    spark, small_data, name, scans
):
    with scans_of(spark, "indx_index_data.parquet") as plans:
        QUERIES[name](spark, small_data).toArrow()

    assert len(plans) == scans


@pytest.mark.parametrize(("rows", "expected"), [(2, 2), (1000, 3)])
def test_preview_returns_limited_rows_from_requested_index(
    spark, example, rows, expected
):
    preview = to_multiset(index_preview(spark, example.folder, 4884, rows))

    assert preview.total() == expected
    assert preview <= to_multiset(example.observations.where("index_id = 4884"))

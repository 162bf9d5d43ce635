"""Test that every deterministic query matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratebook.plans.listing import get_reference_sql, discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
TOPICS = sorted({name.partition(".")[0] for name in QUERIES_WITH_SQL})

# Queries whose plans change most when broadcast joins are unavailable and keys are skewed.
SIZE_DEPENDENT_QUERIES = [
    "catalog.registered_pairs",
    "ingest.validated_batch",
    "loads.daily_update",
    "loads.index_by_description",
    "loads.load_accounting",
    "loads.load_missing_keys",
    "maintenance.purged_store",
    "store.latest_values",
    "store.monthly_bars",
    "store.numbered_versions",
    "store.orphan_check",
    "store.revision_report",
    "store.series_gaps",
    "worksheet.rates_beside_feed",
]


def assert_queries_match_sql(spark, names, data_dir):
    """Check queries against their SQL concurrently, since each is mostly idle on small tables."""

    def check_query(name):
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir),
                get_reference_sql(QUERIES[name]),
                data_dir,
            )
        except Exception as error:
            raise AssertionError(
                f"{name} does not return what its SQL states"
            ) from error

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_query, names))


def get_topic_queries(topic):
    return [name for name in QUERIES_WITH_SQL if name.startswith(f"{topic}.")]


@pytest.mark.parametrize("topic", TOPICS)
def test_matches_sql_on_sample_tables(spark, small_data, topic):
    assert_queries_match_sql(spark, get_topic_queries(topic), small_data)


@pytest.mark.parametrize("topic", TOPICS)
def test_matches_sql_on_edge_case_tables(spark, awkward_data, far_from_utc, topic):
    assert_queries_match_sql(spark, get_topic_queries(topic), awkward_data)


@pytest.mark.parametrize("topic", TOPICS)
def test_matches_sql_on_empty_tables(spark, empty_data, topic):
    assert_queries_match_sql(spark, get_topic_queries(topic), empty_data)

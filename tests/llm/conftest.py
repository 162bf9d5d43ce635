"""Shared fixtures for the corpus operator tests."""

import pytest

from ratebook.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions so these jobs' many short stages don't launch eight tasks each."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield

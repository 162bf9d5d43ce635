"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import sys
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from ratebook import Dataset, build_session
from ratebook.operators.skew import HOT_KEY_ROWS_CONF
from ratebook.session import session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_dataset
from tests.worked_example import write_example

JVM_OPTIONS = [
    # Tests are too short to benefit from the optimizing (C2) JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    # Without its native library, Hadoop spawns a process for each local file it creates.
    *["-Djdk.lang.Process.launchMechanism=vfork"] * (sys.platform == "linux"),
]

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force large-input code paths: disable auto-broadcast and set the hot-key threshold to 3 rows."""
    overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "3"}
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def far_from_utc(spark):
    """Use a session time zone with a DST gap from 02:00 to 03:00 on 2019-03-10."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        yield


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    return Dataset(spark, write_example(tmp_path_factory.mktemp("example")))


@pytest.fixture
def store(example):
    return example.writable_copy("indx_index_data")

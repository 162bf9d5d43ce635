"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratebook.session import session_settings
from ratebook.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark otherwise keeps the shuffle files of a finished query until its next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    local_temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri())
    context.setCheckpointDir(local_temp_dir.new_child("ratebook", until_exit=True))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder, deleted when the enclosing `scope` or application exits."""
    if scope_folder := _scope_folder.get():
        return Folder(spark, scope_folder).new_child(prefix)
    return Folder(spark, get_scratch_root(spark)).new_child(prefix, until_exit=True)


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that `create_scratch_folder` marked for deletion on exit; ignore others."""
    Folder(spark, folder).remove_early()


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in a `with` block when it exits, for long-running jobs."""
    with Folder(spark, get_scratch_root(spark)).short_lived_child("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates the lineage and lets Spark plan downstream joins using the actual data size.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate tables and shuffle files."""
    folder = create_scratch_folder(spark, prefix)
    with scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read(build_df(), folder)


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that every subsequent read sees the same partitions in the same order."""
    spark = df.sparkSession
    scratch_root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root)
    return df.checkpoint()

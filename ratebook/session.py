"""Spark session settings. They tune performance and do not affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied unless already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use all cores even for small shuffles that feed window functions or many output partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each streaming query start gets a new class loader and recompiles all code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single multi-step job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("ratebook").config(map=STARTUP_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in filter_unset_settings(
        spark, SQL_DEFAULTS | _get_local_mode_defaults(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def _get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core and driver-side file listing."""
    if not spark.sparkContext.master.startswith("local"):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Equi-joins that stay parallel regardless of input size and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.skew import uniform_salt_buckets, salt_buckets_per_key
from ratebook.sources import scratch

_JOIN_TYPES = ("inner", "left", "semi", "anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys`, broadcasting the right side or salting hot keys to handle skew.

    The join keys must have the same names and types on both sides, and appear once in the output.

    `right` is broadcast if its estimated size allows, which avoids shuffling `left`. Otherwise
    both sides are shuffled and hot keys are salted across many tasks. Adaptive query execution
    (AQE) is not enough: it skips skew handling if one side was just aggregated by the join key.
    Detecting hot keys takes an extra scan, so materialize inputs that are expensive to compute.
    A stream's hot keys cannot be known in advance, so all of its keys are salted.

    Args:
        how: "inner", "left", "semi" or "anti".
        nulls_match: Whether to compare join keys with null-safe equality.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    is_semi_or_anti = how in ("semi", "anti")
    if is_semi_or_anti:
        right = right.select(*keys)
    if fits_broadcast(right):
        return _join_on_keys(left, F.broadcast(right), keys, how, nulls_match)
    if is_semi_or_anti:
        right = right.distinct()

    left_buckets = (
        uniform_salt_buckets(left)
        if left.isStreaming
        else salt_buckets_per_key(left, keys)
    )
    right_buckets = salt_buckets_per_key(right, keys) if how == "inner" else None
    salt_cols = []
    if left_buckets is not None:
        salt_cols.append("_left_salt")
        left, right = _add_salt(left, right, left_buckets, salt_cols[-1])
    if right_buckets is not None:
        salt_cols.append("_right_salt")
        right, left = _add_salt(right, left, right_buckets, salt_cols[-1])
    return _join_on_keys(left, right, [*keys, *salt_cols], how, nulls_match).drop(
        *salt_cols
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Run a null-safe inner join on `keys`, adding `suffixes` to overlapping non-key columns."""
    overlapping_cols = set(left.columns).intersection(right.columns).difference(keys)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    return skew_aware_join(left, right, keys, nulls_match=True)


def with_key_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-`key` aggregates to each row, avoiding a window that sends a hot key to one task.

    The aggregates are materialized so that AQE can also split skewed keys too small to be salted.
    Rows with a null key get null aggregates.
    """
    aggregated = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_aware_join(df, scratch.materialize(aggregated, "totals"), [key], "left")


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of `skewed_df`, and replicate `replicated_df` across its key's salt buckets.

    The salt is a hash of the row and its input partition id. This spreads even identical rows
    across buckets, and is deterministic across task retries.
    """
    salt = F.pmod(F.hash(*skewed_df.columns, F.spark_partition_id()), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return skewed_df.withColumn(salt_col, salt), replicated_df.withColumn(
        salt_col, all_salts
    )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )

"""Detection of hot keys, which have too many rows for a single task.

Sampling only selects the execution path for a key. Every path gives the exact result, so a
misclassified key affects performance but never correctness.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is considered hot and spread across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.ratebook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the top MAX_HOT_KEYS holds under 0.01% of the rows and is not treated as hot.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Salt buckets are hash-partitioned, so the load only balances if each task gets several.
_SALT_BUCKETS_PER_TASK = 4


def salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each row's salt bucket count (1 unless its key is hot), or None if no key is hot.

    The expression works on any DataFrame whose `keys` have the same types. Null keys can be hot.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    hash_expr = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    hot_keys = (
        df.select(*keys)
        .sample(fraction=sample_threshold / threshold, seed=0)
        .groupBy(F.expr(hash_expr))
        .count()
        .filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None

    # Round up to powers of two so each row needs only a few set lookups, however many keys are hot.
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, sample_count in hot_keys:
        num_tasks = min(
            2 ** math.ceil(math.log2(sample_count / sample_threshold)),
            shuffle_partitions,
        )
        hashes_by_bucket_count[num_tasks * _SALT_BUCKETS_PER_TASK].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {num_buckets}"
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a never-null predicate matching the hot keys of `df`, or None if there are none."""
    num_buckets = salt_buckets_per_key(df, keys)
    return None if num_buckets is None else num_buckets > 1


def uniform_salt_buckets(df: DataFrame) -> Column:
    """Return a fixed salt bucket count for all keys, for use when `df` cannot be sampled.

    The other side of a join is replicated once per bucket, so the count scales with the square root
    of the number of shuffle partitions.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.lit(_SALT_BUCKETS_PER_TASK * math.ceil(math.sqrt(shuffle_partitions)))

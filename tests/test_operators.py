"""Test the shared operators against brute-force references and check their skew handling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.operators.components import connected_components
from ratebook.operators.joins import skew_aware_join, with_key_aggregates
from ratebook.operators.ordering import with_global_row_number, with_row_number_by_key
from ratebook.operators.skew import HOT_KEY_ROWS_CONF, hot_key_condition
from ratebook.operators.smoothing import with_exponential_moving_average
from ratebook.operators.unions import append_row
from ratebook.session import session_settings
from tests.helpers import to_multiset, make_df

SKEWED_ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, with partition coalescing disabled."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_CONF: "1000",
    }
    with session_settings(spark, settings):
        key = F.col("id") * (F.col("id") % 2)
        yield spark.range(SKEWED_ROW_COUNT, numPartitions=48).select(key.alias("key"))


def largest_task_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count") / F.sum("count")).first()[0]


def nested_loop_join(left, right, how, nulls_match):
    for key, a in left:
        matches = [
            b
            for right_key, b in right
            if key == right_key and (nulls_match or key is not None)
        ]
        if how in ("semi", "anti"):
            yield from [(key, a)] * (bool(matches) == (how == "semi"))
        else:
            yield from ((key, a, b) for b in matches or [None] * (how == "left"))


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("salted", [False, True])
def test_skew_aware_join_matches_nested_loop_join(
    spark, request, salted, how, nulls_match
):
    if salted:
        request.getfixturevalue("as_if_huge")
    left_keys = (
        ["both"] * 9 + ["left"] * 9 + [None] * 5 + ["alone"] * 4 + ["right", "cold", ""]
    )
    right_keys = ["both"] * 7 + ["right"] * 7 + [None] * 4 + ["left", "cold", "unused"]
    left = [(key, n % 4) for n, key in enumerate(left_keys)]
    right = [(key, n % 3) for n, key in enumerate(right_keys)]

    joined_df = skew_aware_join(
        make_df(spark, left, "key string, a int"),
        make_df(spark, right, "key string, b int"),
        ["key"],
        how,
        nulls_match=nulls_match,
    )

    assert to_multiset(joined_df) == to_multiset(
        nested_loop_join(left, right, how, nulls_match)
    )


def test_skew_aware_join_rejects_joins_unsafe_to_salt(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="how must be"):
        skew_aware_join(df, df, ["id"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew_aware_join(df, df.select(F.col("id").cast("int")), ["id"])


def test_hot_key_condition_matches_only_the_hot_key(skewed):
    is_hot = hot_key_condition(skewed, ["key"])

    assert to_multiset(skewed.filter(is_hot).distinct()) == to_multiset([(0,)])
    assert hot_key_condition(skewed.filter(~is_hot), ["key"]) is None


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(SKEWED_ROW_COUNT).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )

    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(skew_aware_join(skewed, lookup_df, ["key"])) < 0.25
    assert largest_task_share(skew_aware_join(lookup_df, skewed, ["key"])) < 0.25


def test_global_row_number_is_ordered_and_consecutive_without_skew(skewed):
    numbered_df = with_global_row_number(skewed, [F.desc("key")], "place")

    keys = sorted((row.key for row in skewed.collect()), reverse=True)
    assert [(row.place, row.key) for row in numbered_df.collect()] == list(
        enumerate(keys, start=1)
    )
    assert to_multiset(numbered_df.filter(F.col("key") == keys[5])) == to_multiset(
        [(keys[5], 6)]
    )
    assert largest_task_share(numbered_df) < 0.25


def test_row_number_by_key_spreads_hot_key_across_partitions(skewed):
    numbered_df = with_row_number_by_key(skewed, ["key"], ["key"], "place")

    expected = [
        (key, n + 1)
        for (key,), count in to_multiset(skewed).items()
        for n in range(count)
    ]
    assert to_multiset(numbered_df) == to_multiset(expected)
    assert largest_task_share(numbered_df) < 0.25


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 340))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]

    components_df = connected_components(make_df(spark, edges, "one int, other int"))

    expected = [(node, 0) for node in range(1, 200)] + [(501, 500), (502, 500)]
    assert to_multiset(components_df) == to_multiset(
        expected + [(node, 300) for node in [*range(301, 340), 399]]
    )


@pytest.mark.parametrize("decay", [0.94, 0.2, 1e-60])
def test_exponential_moving_average_matches_recurrence_across_blocks(spark, decay):
    values = np.random.default_rng(0).exponential(size=8000)
    values[3700:3900] = 0
    expected = [values[0]]
    for value in values[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    rows = [("long", n, value) for n, value in enumerate(values)] + [("short", 0, 7.0)]

    smoothed_df = with_exponential_moving_average(
        make_df(spark, rows, "key string, n int, x double"),
        ["key"],
        "n",
        F.col("x"),
        decay,
        "mean",
    )

    means = [row.mean for row in smoothed_df.orderBy("key", "n").collect()]
    np.testing.assert_allclose(means, [*expected, 7.0], rtol=1e-11, atol=1e-300)


def test_append_row_preserves_column_types(spark):
    df = make_df(spark, [(1, 0.5)], "id smallint, value float")
    assert append_row(df, [2, 1]).dtypes == df.dtypes


def test_key_aggregates_are_added_to_every_row_without_skew(skewed):
    counted_df = with_key_aggregates(skewed, "key", copies=F.count("*"))

    half = SKEWED_ROW_COUNT // 2
    assert to_multiset(counted_df.groupBy("copies").count()) == to_multiset(
        [(1, half), (half, half)]
    )
    assert largest_task_share(counted_df) < 0.3

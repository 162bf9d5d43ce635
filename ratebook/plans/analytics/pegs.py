"""Detection of currency groups that are pegged one to one.

Two currencies share a quote if they have the same rate on the same date. They are linked if their
shared quotes contain enough distinct rates, and a group is a connected component of those links.
Very many currencies can share one quote, so a full pairwise self-join is avoided in two steps:

1. Pair each currency with the quote's anchors, the few members with the most shared quotes. This
   is linear in the number of quotes and connects almost every group.
2. Only links between the resulting groups can still change the result, so run an exact search for
   them among the quotes shared by multiple groups. Where many groups share a quote, currencies
   become candidate pairs only if they also share a second quote, a third, and so on.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.components import connected_components
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.quotes import get_daily_quotes
from ratebook.operators.unions import stack
from ratebook.sources import scratch

_QUOTE_KEY = ["rate_date", "rate"]


def group_by_peg(
    rates: DataFrame, min_shared_rates: int = 5, anchors: int = 8
) -> DataFrame:
    """Return each quoted currency with its `group_code` (the group's lowest code) and `group_size`.

    The number of `anchors` per quote shifts work between the two steps without changing the result.
    """
    quotes = scratch.materialize(get_daily_quotes(rates), "quotes")
    shared_quotes = scratch.materialize(
        _find_shared_quotes(quotes, min_shared_rates), "shared-quotes"
    )

    groups = connected_components(
        _find_linked_pairs(
            _match_with_anchors(shared_quotes, anchors), min_shared_rates
        )
    )
    has_unchecked_pairs = not shared_quotes.filter(
        F.col("members") > anchors + 1
    ).isEmpty()
    if has_unchecked_pairs:
        cross_group_matches = _match_across_groups(
            groups, shared_quotes, min_shared_rates, anchors
        )
        groups = connected_components(
            groups.union(_find_linked_pairs(cross_group_matches, min_shared_rates))
        )

    members = _with_group_code(quotes.select("iso_currency").distinct(), groups)
    group_sizes = groups.groupBy(F.col("component").alias("group_code")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_with_size = skew_aware_join(members, group_sizes, ["group_code"], "left")
    return members_with_size.fillna(1, ["group_size"])


def _find_shared_quotes(quotes: DataFrame, min_rates: int) -> DataFrame:
    """Return quotes with multiple `members`, for currencies sharing at least `min_rates` rates.

    `seniority` is the currency's number of shared quotes.
    """
    member_counts = quotes.groupBy(*_QUOTE_KEY).agg(F.count("*").alias("members"))
    currency_window = Window.partitionBy("iso_currency")
    return (
        skew_aware_join(quotes, member_counts.filter(F.col("members") > 1), _QUOTE_KEY)
        .withColumn("rate_number", F.dense_rank().over(currency_window.orderBy("rate")))
        .withColumn("rates", F.max("rate_number").over(currency_window))
        .withColumn("seniority", F.count("*").over(currency_window))
        .filter(F.col("rates") >= min_rates)
        .drop("rate_number", "rates")
    )


def _find_linked_pairs(matches: DataFrame, min_rates: int) -> DataFrame:
    """Return the (`iso_currency`, `partner`) pairs matching on `min_rates` or more unique rates."""
    pair_key = F.least("iso_currency", "partner"), F.greatest("iso_currency", "partner")
    rate_counts = matches.groupBy(*pair_key).agg(
        F.count_distinct("rate").alias("rates")
    )
    return (
        rate_counts.filter(F.col("rates") >= min_rates)
        .drop("rates")
        .toDF("one", "other")
    )


def _match_with_anchors(shared_quotes: DataFrame, anchors: int) -> DataFrame:
    """Join each currency's shared quotes to those quotes' anchors as `partner`, skipping itself."""
    # Spark applies this limit within each task first, so a hot quote is not shuffled whole to one.
    anchor_window = Window.partitionBy(*_QUOTE_KEY).orderBy(
        F.desc("seniority"), "iso_currency"
    )
    partners = (
        shared_quotes.withColumn("place", F.row_number().over(anchor_window))
        .filter(F.col("place") <= anchors)
        .select(*_QUOTE_KEY, F.col("iso_currency").alias("partner"))
    )
    return skew_aware_join(shared_quotes, partners, _QUOTE_KEY).filter(
        F.col("iso_currency") != F.col("partner")
    )


def _match_across_groups(
    groups: DataFrame, shared_quotes: DataFrame, min_rates: int, few: int
) -> DataFrame:
    """Return quote matches across `groups`, covering enough pairs to merge all linked groups."""
    cross_group_quotes = scratch.materialize(
        _find_cross_group_quotes(groups, shared_quotes), "contested-quotes"
    )
    candidates = scratch.materialize(
        _candidate_pairs(cross_group_quotes, min_rates, few), "candidates"
    )
    partner_quotes = cross_group_quotes.select(
        F.col("iso_currency").alias("partner"), *_QUOTE_KEY
    )
    candidate_quotes = skew_aware_join(cross_group_quotes, candidates, ["iso_currency"])
    return skew_aware_join(
        candidate_quotes, partner_quotes, ["partner", *_QUOTE_KEY], "semi"
    )


def _candidate_pairs(contested: DataFrame, min_rates: int, few: int) -> DataFrame:
    """Generate cross-group candidate pairs, linear in the number of currencies per bucket.

    A bucket (the `table` column) holds the currencies that share one quote. If at most `few` are
    outside its largest group, those are paired with the members of all other groups. Otherwise the
    bucket is split into buckets keyed on two shared quotes, then three, and so on. In a bucket keyed
    on `min_rates` quotes all members are linked, so each is paired only with the bucket's `host`.

    Quotes are added to the key from the rarest rate to the most common. A linked pair must still
    share its remaining rates, so a currency's most common rates, such as 1.0, are not used in a
    bucket key until they are needed.
    """
    bucket_members = contested.filter(F.col("crowding_rank") >= min_rates).select(
        "iso_currency",
        "group_code",
        "crowding_rank",
        F.xxhash64(*_QUOTE_KEY).alias("table"),
    )
    next_quotes = contested.select(
        "iso_currency", *_QUOTE_KEY, F.col("crowding_rank").alias("next_rank")
    )
    candidate_dfs = []
    for remaining_rates in reversed(range(min_rates)):
        bucket_members = _filter_multi_group_buckets(bucket_members)
        small_buckets = bucket_members.filter(F.col("outsiders") <= few)
        large_buckets = bucket_members.filter(F.col("outsiders") > few)
        candidate_dfs.append(_match_outside_largest_group(small_buckets))
        if large_buckets.isEmpty():
            break
        if not remaining_rates:
            candidate_dfs.append(
                large_buckets.select("iso_currency", F.col("host").alias("partner"))
            )
            break
        bucket_members = (
            skew_aware_join(large_buckets, next_quotes, ["iso_currency"])
            .filter(
                F.col("next_rank").between(remaining_rates, F.col("crowding_rank") - 1)
            )
            .select(
                "iso_currency",
                "group_code",
                "next_rank",
                F.xxhash64("table", *_QUOTE_KEY),
            )
            .toDF("iso_currency", "group_code", "crowding_rank", "table")
        )
    return (
        reduce(stack, candidate_dfs)
        .filter(F.col("iso_currency") != F.col("partner"))
        .distinct()
    )


def _filter_multi_group_buckets(bucket_members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple groups, and add per-bucket statistics.

    These are the `largest_group`, the number of members outside it (`outsiders`) and the lowest
    currency code, which represents the bucket (`host`).
    """
    bucket_stats = (
        bucket_members.groupBy("table", "group_code")
        .agg(F.count("*").alias("count"), F.min("iso_currency").alias("host"))
        .groupBy("table")
        .agg(
            F.max(F.struct("count", "group_code"))["group_code"].alias("largest_group"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.min("host").alias("host"),
        )
    )
    multi_group_buckets = scratch.materialize(
        bucket_stats.filter(F.col("outsiders") > 0), "tables"
    )
    return scratch.materialize(
        skew_aware_join(bucket_members, multi_group_buckets, ["table"]), "seats"
    )


def _match_outside_largest_group(bucket_members: DataFrame) -> DataFrame:
    """Pair each currency outside its bucket's largest group with the members of other groups.

    This finds every cross-group pair, since at least one side is outside the largest group.
    """
    minority_members = bucket_members.filter(
        F.col("group_code") != F.col("largest_group")
    )
    partners = bucket_members.selectExpr(
        "`table`", "iso_currency AS partner", "group_code AS theirs"
    )
    pairs = skew_aware_join(minority_members, partners, ["table"])
    return pairs.filter(F.col("group_code") != F.col("theirs")).select(
        "iso_currency", "partner"
    )


def _find_cross_group_quotes(groups: DataFrame, shared_quotes: DataFrame) -> DataFrame:
    """Return the quotes shared by multiple groups, with each currency's `group_code`.

    `crowding_rank` ranks a currency's rates by the most currencies sharing the rate on any one
    date, in descending order.
    """
    labelled_quotes = _with_group_code(
        shared_quotes.select("iso_currency", *_QUOTE_KEY), groups
    )
    multi_group_keys = (
        labelled_quotes.groupBy(*_QUOTE_KEY)
        .agg(
            F.count_distinct("group_code").alias("groups"),
            F.count("*").alias("members"),
        )
        .filter(F.col("groups") > 1)
        # There is now one row per rate and date, so the date range bounds each window partition.
        .withColumn("crowd", F.max("members").over(Window.partitionBy("rate")))
        .drop("groups", "members")
    )
    frequency_window = Window.partitionBy("iso_currency").orderBy(
        F.desc("crowd"), "rate"
    )
    cross_group_quotes = skew_aware_join(
        labelled_quotes,
        scratch.materialize(multi_group_keys, "mixed-quotes"),
        _QUOTE_KEY,
    )
    return cross_group_quotes.withColumn(
        "crowding_rank", F.dense_rank().over(frequency_window)
    )


def _with_group_code(rows: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = rows.join(
        groups.toDF("iso_currency", "group_code"), "iso_currency", "left"
    )
    return labelled.withColumn("group_code", F.coalesce("group_code", "iso_currency"))

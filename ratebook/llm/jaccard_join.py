"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Under any global ordering of shingles, two similar sets share at least one prefix token. A candidate
pair must therefore pass the prefix filter under each of several orderings before it is verified
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The steps are:

1. Deduplicate identical shingle sets, keeping a count of the documents for each.
2. Prune sets with enough shingles unique to one document to fill an entire prefix.
3. Build prefixes for the remaining sets in the first ordering, rarest first, which puts
   boilerplate last.
4. Group sets of equal size that differ only in their unique shingles, such as the same page with
   different serial numbers. Members of such a prefix group are equally similar to any other set,
   so one representative is enough.
5. Partition sets that share a prefix token into bounded-size `tiles`, which apply the filters of
   all orderings and verify the remaining pairs.
6. Merge the edges from all tiles with connected components.

There are no false negatives, barring 64-bit hash collisions. Exact duplicates and prefix groups
take linear time. Counting links among n other near duplicates of one text takes O(n^2) time, spread
over as many tiles as needed. Dropping near duplicates does not need link counts, so it skips pairs
already known to be connected.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ratebook.llm import tiles
from ratebook.llm.batches import map_texts
from ratebook.llm.columns import document_key
from ratebook.llm.shingles import SimilarityConfig, build_shingle_set
from ratebook.operators.components import connected_components
from ratebook.operators.joins import skew_aware_join, with_key_aggregates
from ratebook.sources.scratch import materialize, materialize_steps

_LinkFinder = Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame]

# Extra fraction of the hash range probed in step 2, on top of the fraction a prefix covers.
_PROBE_MARGIN = 0.15

_PREFIX_GROUP_KEY = ["shared_digest", "size", "n_shared", "prefix"]


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row of `docs`.

    `component_id` is the minimum id in the connected component, and is null only if all its ids are
    null. `n_links` counts the other rows that meet the similarity threshold, including duplicates
    of the row itself. Rows with null text or no words have no shingles and no links.
    """
    return _assign_clusters(docs, config, tiles.all_links).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, unchanged. Null ids sort last.

    Rows with no words are retained, but rows with the same id and text are always deduplicated.
    """
    clusters = _assign_clusters(docs, config, tiles.spanning_links)
    leader_keys = clusters.filter(F.col("key") == F.col("leader")).select("key")
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduped = rows.withColumn("repeat", F.row_number().over(window)).filter(
        F.col("repeat") == 1
    )
    return deduped.join(leader_keys, "key", "semi").select("row.*")


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, find_links: _LinkFinder
) -> DataFrame:
    """Return each row's `key`, `size`, `n_links` and `leader` (its component's minimum key)."""
    texts = docs.select(document_key().alias("key"), "text")

    def build_clusters() -> DataFrame:
        summaries = materialize(_summarize_shingle_sets(texts, config), "summaries")
        sets = materialize(_deduplicate_sets(summaries), "sets")
        candidates = materialize(
            _filter_candidate_sets(sets, summaries, config), "linkable"
        )
        shingled = materialize(_with_shingles(candidates, texts, config), "shingles")
        prefixes = materialize(
            _build_rarest_first_prefixes(shingled, config), "prefixes"
        )
        groups = materialize(_group_by_prefix(prefixes, config), "twins")
        links = find_links(groups, shingled, config)
        clusters = materialize(
            _build_cluster_lookup(sets, _find_set_components(prefixes, groups, links)),
            "classes",
        )
        return skew_aware_join(summaries, clusters, ["digest"], "left").select(
            "key",
            "size",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader", "key").alias("leader"),
        )

    return materialize_steps(docs.sparkSession, build_clusters, "similarity")


def _prefix_length(config: SimilarityConfig) -> Column:
    return F.floor(F.col("size") * (100 - config.min_percent) / 100) + 1


def _summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's unique `number` and its set's `digest`, `size` and `probes`.

    The probes are the shingle hashes that fall in the lowest part of the hash range.
    """
    probe_fraction = 1 - config.min_percent / 100 + _PROBE_MARGIN
    max_probe = min(int(probe_fraction * 2**64) - 2**63, 2**63 - 1)

    def summarize_batch(batch: list[str]) -> list[tuple]:
        sets = (build_shingle_set(text, config.shingle_words) for text in batch)
        return [(xxh3_128_digest(s), len(s), s[s <= max_probe]) for s in sets]

    schema = "digest binary, size bigint, probes array<bigint>"
    summaries = texts.withColumn(
        "set", map_texts(F.col("text"), lambda: summarize_batch, schema)
    )
    return summaries.select(
        "key", "set.*", F.monotonically_increasing_id().alias("number")
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    grouped = summaries.filter(F.col("size") > 0).groupBy("digest", "size")
    return grouped.agg(
        F.min("number").alias("set_id"),
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
    )


def _filter_candidate_sets(
    sets: DataFrame, summaries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter out sets that have too many unique shingles to match any other set.

    All documents probe the same hash range, so a probe that occurs once is in no other set.
    This prunes most documents without shuffling most of their shingles.
    """
    unique_counts = (
        summaries.select("number", F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("number").alias("set_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    sets_with_counts = sets.join(unique_counts, "set_id", "left")
    return sets_with_counts.filter(
        F.coalesce("unshared", F.lit(0)) < _prefix_length(config)
    )


def _with_shingles(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: list[str]) -> list[np.ndarray]:
        return [build_shingle_set(text, config.shingle_words) for text in batch]

    shingles = map_texts(F.col("text"), lambda: shingle_batch, "array<bigint>")
    # The sets grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the texts.
    set_texts = texts.join(sets.hint("shuffle_hash"), "key").dropDuplicates(["set_id"])
    return set_texts.select("set_id", "copies", "size", shingles.alias("shingles"))


def _build_rarest_first_prefixes(
    shingled: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the digest, count and `prefix` of the shingles each set shares with other sets."""
    postings = shingled.select("set_id", F.explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    shared_shingles = (
        skew_aware_join(postings, shared_counts, ["shingle"], "left")
        .filter(F.col("count").isNotNull())
        # A set's shingles are spread across all partitions, so map-side aggregation would not help.
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    shared_prefix_length = _prefix_length(config) - F.col("size") + F.size("shared")
    return (
        shared_shingles.join(shingled.drop("shingles"), "set_id")
        .filter(shared_prefix_length > 0)
        .select(
            "set_id",
            "size",
            "copies",
            F.xxhash64("shared").alias("shared_digest"),
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, shared_prefix_length.cast("int")).alias("prefix"),
        )
    )


def _group_by_prefix(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a representative `set_id`, total `copies` and `are_linked` for each prefix group.

    `are_linked` is true if the group's sets meet the similarity threshold with each other.
    """
    union_size = 2 * F.col("size") - F.col("n_shared")
    return (
        prefixes.groupBy(*_PREFIX_GROUP_KEY)
        .agg(F.min("set_id").alias("set_id"), F.sum("copies").alias("copies"))
        .withColumn(
            "are_linked",
            F.col("n_shared").cast("long") * 100 >= config.min_percent * union_size,
        )
    )


def _find_set_components(
    prefixes: DataFrame, groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each linked set's `component` and `to_others`, the row count of its linked sets."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    group_stats = (
        groups.join(degrees, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            *_PREFIX_GROUP_KEY,
            F.coalesce("component", "set_id").alias("component"),
            F.zeroifnull("n_links").alias("beyond_twins"),
            F.when(F.col("are_linked"), F.col("copies")).alias("among_twins"),
        )
    )
    degree = F.col("beyond_twins") + F.zeroifnull(
        F.col("among_twins") - F.col("copies")
    )
    linked = skew_aware_join(prefixes, group_stats, _PREFIX_GROUP_KEY, "left").filter(
        degree > 0
    )
    return linked.select("set_id", "component", degree.alias("to_others"))


def _build_cluster_lookup(sets: DataFrame, set_components: DataFrame) -> DataFrame:
    """Return `leader` and `n_links` for each `digest` with an exact or near duplicate."""
    members = sets.join(set_components, "set_id", "left").select(
        "digest",
        "key",
        F.coalesce("component", "set_id").alias("component"),
        (F.zeroifnull("to_others") + F.col("copies") - 1).alias("n_links"),
    )
    members = materialize(members.filter(F.col("n_links") > 0), "members")
    members_with_leader = with_key_aggregates(members, "component", leader=F.min("key"))
    return members_with_leader.select("digest", "leader", "n_links")

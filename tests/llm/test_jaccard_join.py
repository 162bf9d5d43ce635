"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ratebook.llm import jaccard_join, queries, tiles
from ratebook.llm.shingles import SimilarityConfig, candidates, build_shingle_set
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    replaced,
    generate_sentence,
    with_conflicting_columns,
)


def brute_force_clusters(rows, config):
    def build_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = config.shingle_words
        return {
            tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)) if words
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= config.min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    min_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return [
        (row[0], len(shingle_sets[i]), min_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_edge_case_corpus():
    """Build a corpus that stresses the similarity join.

    It includes a large near-duplicate cluster, a long chain of overlapping documents, shared
    boilerplate, texts with a tiny vocabulary and edge-case rows.
    """
    rng = random.Random(0)
    cluster_words = generate_words(1, 90)
    chain_words = generate_words(2, 200)
    boilerplate = generate_sentence(3, 60)
    texts = [
        replaced(cluster_words, rng.sample(range(90), n % 4), n) for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 3)]
    texts += [f"{boilerplate} {generate_sentence(100 + n, 1 + n)}" for n in range(20)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É x", "é x", *texts[:9]]
    texts += [generate_sentence(4, 20_000), generate_sentence(4, 19_000)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:5],
        (None, texts[7]),
        (None, "no id"),
        (None, None),
        (3, "other text"),
    ]


def spy_on_input_sizes(monkeypatch, func_name):
    """Patch a `tiles` function to record the distinct row count of its first argument.

    Return the list of counts, which gains one entry per call.
    """
    sizes = []
    original_func = getattr(tiles, func_name)

    def spy(df, *args):
        sizes.append(df.distinct().count())
        return original_func(df, *args)

    monkeypatch.setattr(tiles, func_name, spy)
    return sizes


@pytest.fixture
def tiny_cells(monkeypatch):
    monkeypatch.setattr(tiles, "CELL_SETS", 8)


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(3, 90), SimilarityConfig(2, 60, orders=5)]
)
def test_degrees_and_components_match_brute_force_across_tiles(spark, tiny_cells, rule):
    rows = make_edge_case_corpus()

    clusters_df = jaccard_join.cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), rule
    )

    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(rows, rule))


def test_variants_differing_only_in_unique_shingles_are_compared_once(
    spark, monkeypatch
):
    long_base = generate_words(1, 100)
    short_base = generate_words(2, 40)
    isolated_base = generate_words(3, 40)
    # With six unique words appended, long variants still match each other, but short variants
    # are connected only through their unmodified base text.
    texts = [
        " ".join(words + [f"own{n}-{i}" for i in range(6)])
        for n, words in enumerate([long_base, short_base, isolated_base] * 99)
    ]
    rows = list(enumerate([*texts, " ".join(short_base), texts[0], texts[-1]]))
    input_sizes = spy_on_input_sizes(monkeypatch, "all_links")

    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, rows))

    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(rows, SimilarityConfig())
    )
    assert input_sizes == [4]


def test_hot_keys_do_not_affect_results(spark, tiny_cells, as_if_huge):
    rows = [(n, replaced(generate_words(1, 60), [n % 20 * 3])) for n in range(50)]

    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, rows))

    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(rows, SimilarityConfig())
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = queries.read_table(spark, small_data, "documents")[
        "doc_id", "text"
    ].collect()

    clusters_df = queries.similar_documents(spark, small_data)

    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(rows, SimilarityConfig(3, 90))
    )


def test_deduplication_keeps_one_row_per_component(spark):
    words = generate_words(0, 14)
    other_words = generate_words(1, 104)
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(other_words[:83])
    expected_rows = [
        (1, at_threshold, None, None),
        (3, below_threshold),
        (4, " ".join(other_words)),
    ]
    expected_rows += [(5, None), (6, None), (7, ""), (None, "alone")]
    duplicate_rows = [
        (2, " ".join(words)),
        (None, below_threshold),
        (4, " ".join(other_words)),
        (5, None),
    ]

    deduped_df = jaccard_join.drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )

    assert to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def leaders(rows, config):
    return sorted(
        {component for _, _, component, _ in brute_force_clusters(rows, config)}
    )


def test_deduplication_finds_edges_outside_largest_cells(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CELL_SETS", 3)
    rng = random.Random(0)
    vocabulary = generate_words(9, 16)
    config = SimilarityConfig(1, 70)
    # Every word appears in many documents, but few of those documents are near-duplicates.
    sparse_texts = [" ".join(rng.sample(vocabulary, 6)) for _ in range(150)]
    rows = list(
        enumerate([*sparse_texts, *(text for _, text in make_edge_case_corpus())])
    )

    deduped_df = jaccard_join.drop_near_duplicates(documents(spark, rows), config)

    assert sorted(row.doc_id for row in deduped_df.collect()) == leaders(rows, config)


def test_deduplication_limits_tile_fanout_for_large_cluster(
    spark, tiny_cells, monkeypatch
):
    rng = random.Random(0)
    words = generate_words(1, 200)
    near_duplicates = [
        replaced(words, rng.sample(range(200), 2), n) for n in range(800)
    ]
    non_duplicates = [" ".join(words[:140]), " ".join(words[60:])]
    input_sizes = spy_on_input_sizes(monkeypatch, "_compare_in_tiles")

    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, near_duplicates + non_duplicates)
    )

    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 800, 801]
    # Counting every edge would replicate each document to about 100 tiles.
    assert sum(input_sizes) < 10 * len(near_duplicates)


def test_additional_orderings_prune_false_positive_candidates():
    common_prefix = " ".join(generate_words(0, 15))
    shingle_sets = [
        build_shingle_set(f"{common_prefix} {generate_sentence(seed, 35)}", 3)
        for seed in range(1, 80)
    ]
    pairs = np.array(list(combinations(range(len(shingle_sets)), 2)))

    counts = [
        len(
            candidates(
                pairs, shingle_sets, shingle_sets, SimilarityConfig(3, 90, orders)
            )
        )
        for orders in (1, 4, 16)
    ]

    assert (
        len(pairs) == counts[0] >= counts[1] >= counts[2] and counts[2] < counts[0] / 10
    )

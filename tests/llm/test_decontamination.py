"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm import decontamination, queries
from ratebook.llm.cgk import CGKHasher
from ratebook.llm.edit_distance import find_closest_passage
from ratebook.llm.item_index import MatchTolerance, tokenize_words
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    documents,
    generate_words,
    replaced,
    generate_sentence,
    with_conflicting_columns,
)


def reference_edit_distance(item, words, anywhere=True):
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row) if anywhere else row[-1]


def benchmark(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "item_id bigint, text string").coalesce(1)
    )


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["extra", words[position]]]
        )
    return words


@settings(max_examples=500)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_closest_passage_matches_reference_edit_distance(item, words):
    distance, start, end = find_closest_passage(item, words)

    assert distance == reference_edit_distance(item, words)
    assert distance == reference_edit_distance(item, words[start:end], anywhere=False)


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    symbols = np.random.default_rng(0).integers(1, 1 << 32, 128, np.uint32)
    sequences = np.array([symbols[:64], np.delete(symbols, 3)[:64], symbols[64:]])

    original, shifted, unrelated = (
        CGKHasher(64, walks=200, seed=0).embed(sequences).swapaxes(0, 1)
    )

    assert np.median((original != shifted).mean(axis=0)) < 0.1
    assert (original != unrelated).mean() > 0.9


def test_meets_target_recall_at_max_allowed_edits(spark):
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [generate_words(size, size) for size in [*range(7, 70), 127, 300]]
    injected_items = [(n % len(items), items[n % len(items)]) for n in range(650)]
    texts = [
        generate_words(-1, n % 9)
        + apply_random_edits(item, tolerance.edits(len(item)), rng)
        + generate_words(-2, n % 4)
        for n, (_, item) in enumerate(injected_items)
    ]

    matches = decontamination.find_contamination(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
    ).collect()

    assert len(matches) >= tolerance.recall * len(injected_items)
    for row in matches:
        item_id, item = injected_items[row.doc_id]
        assert (row.item_id, row.item_words) == (item_id, len(item))
        assert row.edit_distance == reference_edit_distance(item, texts[row.doc_id])


def test_handles_edge_cases_with_multiple_blocks_and_hot_keys(spark, as_if_huge):
    words = generate_words(0, 20)
    short_item = "Why so?"
    item = " ".join(words)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, short_item),
        (3, None),
        (4, " ... "),
    ]
    uppercase_item = "!!\n".join(words).upper()
    rows = [
        (0, f"{generate_sentence(1, 50_000)} {uppercase_item}"),
        *[(None, "why, so")] * 5,
    ]
    rows += [
        (2, replaced(words, [9])),
        (3, replaced(words, [0, 1, 2, 3])),
        (4, None),
        (5, ""),
    ]
    rows += [(6, " ".join(words[:10])), (7, " ".join(words[10:]))]

    matches_df = decontamination.find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        block_chars=300,
    )

    doc_matches = [(0, 0, 50_000, 50_020, 20), (2, 1, 0, 20, 20)]
    expected = [
        (doc_id, item_id, *rest)
        for doc_id, *rest in doc_matches
        for item_id in (1, None)
    ]
    assert to_multiset(matches_df) == to_multiset([*expected, (None, 2, 0, 0, 2, 2)])


def test_query_finds_all_exact_matches_in_sample_corpus(spark, medium_data):
    def load_normalized_texts(table_name):
        rows = queries.read_table(spark, medium_data, table_name).collect()
        return {row[0]: f" {' '.join(tokenize_words(row.text))} " for row in rows}

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")

    matches_df = queries.benchmark_leaks(spark, medium_data).filter("edit_distance = 0")

    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    assert expected and to_multiset(
        matches_df.select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_drops_only_contaminated_rows(spark):
    item = generate_sentence(0, 20)
    clean_rows = [
        (1, "same id", None, None),
        (None, "no id"),
        (None, "no id"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, item), (None, f"see {item}")])
    )

    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, [(0, item)]))

    assert to_multiset(clean_df) == to_multiset(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, benchmark(spark, []))
    ) == to_multiset(docs_df)

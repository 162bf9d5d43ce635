"""Tests for data mixing.

Token budgets are checked against a recursive reference, and sampled prefixes against full epochs.
"""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.mixing import MixtureConfig, allocate_token_budgets, mix
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, generate_sentence, with_conflicting_columns


def budgets(spark, available_tokens, config):
    rows = [(list(leaf), n_tokens) for leaf, n_tokens in available_tokens.items()]
    leaves_df = make_df(spark, rows, "leaf array<string>, supply bigint")
    return {
        tuple(row.leaf): row.budget
        for row in allocate_token_budgets(leaves_df, config).collect()
    }


def reference_allocation(total_budget, capacities, weights, depth=0):
    """Allocate `total_budget` by weight, redistributing any excess over capacity to siblings."""
    if depth == 3:
        return dict.fromkeys(capacities, total_budget)
    children = defaultdict(dict)
    for leaf, capacity in capacities.items():
        children[leaf[depth]][leaf] = capacity
    allocated = Counter()
    while unsaturated := [
        name
        for name, subtree in children.items()
        if allocated[name] < sum(subtree.values())
    ]:
        if not (remaining := total_budget - allocated.total()):
            break
        for name in unsaturated:
            share = Fraction(
                remaining * weights[name],
                sum(weights[sibling] for sibling in unsaturated),
            )
            allocated[name] = min(sum(children[name].values()), allocated[name] + share)
    allocations = (
        reference_allocation(allocated[name], subtree, weights, depth + 1)
        for name, subtree in children.items()
    )
    return {
        leaf: budget
        for allocation in allocations
        for leaf, budget in allocation.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_parent(spark):
    available_tokens = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 1000,
        ("web", "de", "large"): 1000,
        ("books", "en", "scarce"): 30,
        ("books", None, None): 1000,
        ("books", "de", "banned"): 1000,
        ("code", "en", "tiny"): 20,
    }
    config = MixtureConfig(
        language_weights={"en": 3, ("web", "en"): 1},
        source_weights={"banned": 0},
        total_tokens=420,
        max_epochs=1,
    )

    assert budgets(spark, available_tokens, config) == dict(
        zip(available_tokens, [10, 90, 100, 30, 170, 0, 20])
    )


def test_budgets_match_reference_allocation(spark):
    rng = random.Random(0)
    available_tokens = {
        leaf: int(10 ** rng.uniform(0, 5)) for leaf in product("ABC", "klm", "wxyz")
    }
    weights = {name: rng.randint(1, 9) for name in "ABCklmwxyz"}
    total = sum(available_tokens.values())

    actual = budgets(
        spark,
        available_tokens,
        MixtureConfig({}, "", weights, weights, weights, max_epochs=2),
    )

    expected = reference_allocation(
        total,
        {leaf: 2 * n_tokens for leaf, n_tokens in available_tokens.items()},
        weights,
    )
    assert sum(actual.values()) == total
    assert all(abs(actual[leaf] - expected[leaf]) <= 3 for leaf in available_tokens)


def test_each_leaf_samples_a_prefix_of_its_epochs(spark, request):
    lang_source_pairs = [("en", "hot")] * 6 + [("en", "cold"), (None, None)]
    rows = [
        (n, generate_sentence(n, 1 + n % 13), *lang_source_pairs[n % 8])
        for n in range(400)
    ]
    config = MixtureConfig(total_tokens=2000, max_epochs=3, seed=7)
    full_epochs = mix(
        documents(spark, rows), replace(config, total_tokens=10**12)
    ).collect()
    request.getfixturevalue("as_if_huge")

    mixed_df = mix(with_conflicting_columns(documents(spark, reversed(rows))), config)

    assert Counter(row.doc_id for row in full_epochs) == dict.fromkeys(range(400), 3)
    remaining = {"hot": 500, "cold": 500, None: 1000}
    expected = []
    for row in sorted(full_epochs, key=lambda row: (row.epoch, row.draw)):
        if tokens_used := min(row.n_tokens, remaining[row.source]):
            remaining[row.source] -= tokens_used
            expected.append((row.doc_id, row.text, row.epoch, tokens_used, "extra"))
    assert to_multiset(
        mixed_df.select("doc_id", "text", "epoch", "tokens_used", "leaf")
    ) == to_multiset(expected)
    assert len({row.draw for row in full_epochs}) == len(full_epochs)


def test_duplicates_split_remaining_budget_and_empty_rows_are_dropped(spark):
    docs_df = documents(spark, [(None, "x" * 100_000)] * 4 + [(1, None), (2, "")])

    mixed_df = mix(
        docs_df, MixtureConfig(total_tokens=400_022), n_tokens=F.col("n_chars")
    )

    expected = [(None, 0, 100_000), (None, 1, 5)] * 4
    assert to_multiset(
        mixed_df.select("doc_id", "epoch", "tokens_used")
    ) == to_multiset(expected)


def test_sample_corpus_mix_matches_domain_weights(spark, medium_data):
    texts = queries.read_table(spark, medium_data, "documents").select("text").collect()
    total = sum(len(text.split()) for (text,) in texts)

    domain_tokens_df = (
        queries.source_mix(spark, medium_data).groupBy("domain").sum("tokens_used")
    )

    expected = {"web": 0.5 * total, "books": 0.3 * total, "forums": 0.2 * total}
    assert dict(domain_tokens_df.collect()) == pytest.approx(expected, abs=1)


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(source_weights={"site": -1})

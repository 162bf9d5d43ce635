"""Test peg grouping against a brute-force pairwise comparison of currencies."""

import random
from itertools import combinations, product

import pytest

from ratebook import schemas
from ratebook.plans.analytics import pegs
from ratebook.plans.analytics.pegs import group_by_peg
from tests.helpers import to_multiset, make_df, rate_rows


def brute_force_peg_groups(rows):
    quotes = {code: {row[1:3] for row in rows if row[0] == code} for code, *_ in rows}
    groups = {code: {code} for code in quotes}
    for left, right in combinations(quotes, 2):
        if len({rate for _, rate in quotes[left] & quotes[right]}) >= 5:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [(code, min(group), len(group)) for code, group in groups.items()]


def get_group_sizes(spark, rows, **options):
    groups = group_by_peg(make_df(spark, rows, schemas.RATES), **options).collect()
    assert to_multiset(groups) == to_multiset(brute_force_peg_groups(rows))
    return {row.group_code: row.group_size for row in groups}


def test_grouping_is_transitive_and_requires_five_distinct_shared_rates(spark):
    rows = (
        rate_rows("ONE", [1] * 30)
        + rate_rows("TWO", [1] * 30)
        + rate_rows("FEW", [2, 3, 4, 5])
    )
    for i, code in enumerate("MCXAQBZ"):
        rows += rate_rows(code, range(2 + 5 * i, 12 + 5 * i), start=5 * i)

    assert get_group_sizes(spark, rows) == {"A": 7, "ONE": 1, "TWO": 1, "FEW": 1}


def test_matches_pair_when_every_shared_quote_has_other_anchors(spark):
    rows = rate_rows("X", [1, 2, 3, 4, 5]) + rate_rows("Y", [1, 2, 3, 4, 5])
    for n, member in product(range(5), range(10)):
        group_rates = range(100 * (n + 1), 100 * (n + 1) + 9)
        rows += rate_rows(f"A{n}{member}", [n + 1], start=n)
        rows += rate_rows(f"A{n}{member}", group_rates, start=9)

    assert get_group_sizes(spark, rows)["X"] == 2


@pytest.mark.parametrize(("seed", "anchors"), [(0, 1), (1, 8)])
def test_matches_brute_force_with_frequent_random_collisions(spark, seed, anchors):
    choices = random.Random(seed).choices
    rows = [
        row
        for n in range(50)
        for row in rate_rows(f"C{n}", choices(range(1, 11), k=20))
    ]

    assert len(set(get_group_sizes(spark, rows, anchors=anchors).values())) > 1


def test_unrelated_currencies_sharing_quotes_produce_few_candidate_pairs(
    spark, monkeypatch
):
    # 31 currencies share each quote, but two lines modulo a prime intersect at most once.
    rates_by_code = {
        f"C{a}-{b}": [100 * n + (a * n + b) % 31 for n in range(1, 8)]
        for a, b in product(range(31), repeat=2)
    }
    rates_by_code["X"] = rates_by_code["Y"] = [100 * n + n**3 % 31 for n in range(1, 6)]
    rows = [
        row for code, rates in rates_by_code.items() for row in rate_rows(code, rates)
    ]
    candidates = []
    original_candidate_pairs = pegs._candidate_pairs

    def spy_candidate_pairs(*args):
        candidates.append(original_candidate_pairs(*args))
        return candidates[0]

    monkeypatch.setattr(pegs, "_candidate_pairs", spy_candidate_pairs)

    groups_df = group_by_peg(make_df(spark, rows, schemas.RATES))

    singletons = [(code, code, 1) for code in rates_by_code if code.startswith("C")]
    assert to_multiset(groups_df) == to_multiset(
        [*singletons, ("X", "X", 2), ("Y", "X", 2)]
    )
    assert candidates[0].count() < len(rates_by_code) / 10


def test_finds_group_when_no_member_is_an_anchor(spark):
    rows = [row for code in "WXYZ" for row in rate_rows(code, [1, 2, 3, 4, 5])]
    for n, member in product(range(5), range(2)):
        rows += rate_rows(f"A{n}{member}", [n + 1], start=n)
        rows += rate_rows(
            f"A{n}{member}", range(100 * (n + 1), 100 * (n + 1) + 9), start=9
        )

    assert get_group_sizes(spark, rows, anchors=1)["W"] == 4

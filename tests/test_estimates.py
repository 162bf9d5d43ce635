"""Test the approximate reports against exact reference results."""

import numpy as np
import pandas as pd
import pytest

from ratebook import Dataset, schemas
from ratebook.operators.neighbours import SearchConfig
from ratebook.plans.analytics.queries import move_quantiles, similar_currencies
from ratebook.plans.analytics.similarity import find_similar_currencies
from ratebook.plans.store.queries import index_cardinality
from tests.comparison import run_sql
from tests.helpers import make_df
from tests.markets import (
    simulate_floating_market,
    reference_log_returns,
    market_to_rows,
)


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT index_id, count(*) AS row_count,
               count(DISTINCT (index_id, granularity_item_id)) AS series,
               count(DISTINCT (index_id, granularity_item_id, data_timestamp)) AS observations
        FROM indx_index_data GROUP BY ROLLUP (index_id)
        """,
        data_dir,
    )
    expected = {row["index_id"]: row for row in exact_counts.to_pylist()}

    estimates = index_cardinality(spark, data_dir).collect()

    assert len(estimates) == len(expected)
    for index_id, row_count, series_count, observation_count in estimates:
        assert row_count == expected[index_id]["row_count"]
        assert series_count == pytest.approx(
            expected[index_id]["series"], rel=0.05, abs=2
        )
        assert observation_count == pytest.approx(
            expected[index_id]["observations"], rel=0.05, abs=2
        )


def test_move_quantiles_rank_error_is_within_tolerance(spark, data_dir):
    returns = reference_log_returns(Dataset(spark, data_dir).rates)
    returns_by_year = dict(list(returns.groupby(lambda key: key[1].year)))

    quantile_rows = move_quantiles(spark, data_dir).collect()

    assert sorted(row.rate_year for row in quantile_rows) == sorted(returns_by_year)
    for year, return_count, *quantiles in quantile_rows:
        year_returns = returns_by_year[year]
        assert return_count == len(year_returns)
        for probability, quantile in zip([0.01, 0.5, 0.99], quantiles, strict=True):
            assert (year_returns - quantile).abs().min() < 1e-12
            assert (year_returns < quantile - 1e-12).mean() <= probability + 0.001
            assert (year_returns <= quantile + 1e-12).mean() >= probability - 0.001


def measure_similarity_gap(neighbours, rates_df):
    """Validate `neighbours` and return its mean cosine similarity gap to the exact top-k result."""
    returns = reference_log_returns(rates_df).unstack(fill_value=0.0)
    vectors = returns[(returns != 0).sum(axis=1) >= 20]
    unit_vectors = vectors.to_numpy(float) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    similarity_matrix = pd.DataFrame(
        unit_vectors @ unit_vectors.T, vectors.index, vectors.index
    )
    neighbours, gaps = neighbours.toPandas(), []

    k = min(5, len(vectors) - 1)
    assert len(neighbours) == len(vectors) * k
    for code, rows in neighbours.sort_values("neighbour_rank").groupby("iso_currency"):
        exact_similarities = similarity_matrix[code].drop(code)
        assert list(rows.neighbour_rank) == list(range(1, k + 1))
        assert rows.neighbour.is_unique and rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.similarity, exact_similarities[rows.neighbour], atol=1e-12
        )
        gaps.append(exact_similarities.nlargest(k).mean() - rows.similarity.mean())
    return pd.Series(gaps or [0.0]).mean()


def test_neighbours_in_sample_tables_are_within_tolerance(spark, data_dir):
    neighbours_df = similar_currencies(spark, data_dir)
    assert measure_similarity_gap(neighbours_df, Dataset(spark, data_dir).rates) < 0.02


@pytest.mark.parametrize("currencies", [1, 3])
def test_neighbour_count_is_limited_by_available_currencies(spark, currencies):
    market = {**simulate_floating_market(currencies, 30), "PEG": np.ones(30)}
    rates_df = make_df(spark, market_to_rows(market), schemas.RATES)
    assert measure_similarity_gap(find_similar_currencies(rates_df), rates_df) < 1e-12


def test_neighbours_across_many_blocks_are_within_tolerance(spark):
    rates_df = make_df(
        spark, market_to_rows(simulate_floating_market(400, 40)), schemas.RATES
    )

    neighbours_df = find_similar_currencies(
        rates_df, SearchConfig(block_size=64, pivots=100)
    )

    assert 0 < measure_similarity_gap(neighbours_df, rates_df) < 0.02


def test_neighbour_search_raises_if_it_does_not_converge(spark):
    rates_df = make_df(
        spark, market_to_rows(simulate_floating_market(100, 40)), schemas.RATES
    )

    with pytest.raises(RuntimeError, match="not good enough"):
        find_similar_currencies(rates_df, SearchConfig(tolerance=1e-9, max_passes=1))

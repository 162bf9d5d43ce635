"""Test the models against baselines and against errors and breaks injected into simulated rates."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook import Dataset, schemas
from ratebook.plans.models import queries
from ratebook.plans.models.breaks import find_breaks
from ratebook.plans.models.forecast import forecast_next_rates
from ratebook.plans.models.quote_errors import score_rows
from ratebook.plans.models.regimes import FEATURES, cluster_regimes
from ratebook.plans.models.revision_risk import RevisionModel
from tests.helpers import FIRST_DAY, to_multiset, day, make_df, rate_rows, write_dataset
from tests.markets import (
    simulate_floating_market,
    reference_log_returns,
    market_to_rows,
)

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
CUTOFF = date(2020, 1, 1)


@pytest.mark.parametrize(
    "name", ["currency_regimes", "revision_risk", "bad_quote_scores", "regime_breaks"]
)
def test_empty_tables_return_no_rows(spark, empty_data, name):
    assert getattr(queries, name)(spark, empty_data).collect() == []


def test_forecast_extrapolates_pattern_and_nulls_implausible_rates(spark):
    rows = rate_rows("SAW", [1, 2] * 12) + rate_rows("WILD", [1, 1e9] * 12)
    rows += rate_rows("PEG", [3] * 24) + rate_rows("NEW", [1, 2] * 10)

    forecasts = forecast_next_rates(make_df(spark, rows, schemas.RATES)).collect()

    rates = {row.iso_currency: row.forecast_rate for row in forecasts}
    assert rates == {"SAW": pytest.approx(1), "WILD": None}


def standardize(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def test_regime_features_match_reference_and_clusters_converge(spark, medium_data):
    returns = reference_log_returns(Dataset(spark, medium_data).rates).groupby(
        "iso_currency"
    )
    histories = [history for _, history in returns if len(history) >= 20]
    expected = [(h.abs().mean(), (h == 0).mean(), (h < 0).mean()) for h in histories]

    regimes = (
        queries.currency_regimes(spark, medium_data)
        .toPandas()
        .sort_values("iso_currency")
    )

    np.testing.assert_allclose(regimes[list(FEATURES)], expected)
    points = standardize(np.array(expected))
    labels = regimes.regime.to_numpy()
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == regime].mean(axis=0) for regime in (1, 2, 3, 4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1 == labels
    ).all()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_regime_clustering_is_near_optimal(spark):
    features = np.random.default_rng(0).lognormal(size=(8, 3))

    regimes = cluster_regimes(
        make_df(spark, features.tolist(), FEATURES_SCHEMA)
    ).toPandas()

    points = standardize(regimes[list(FEATURES)].to_numpy())
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array((0, *rest)))
        for rest in product(range(4), repeat=7)
    )
    assert (
        within_cluster_sum_of_squares(points, regimes.regime.to_numpy())
        <= 1.5 * min_wcss
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_regime_count_is_limited_by_distinct_points(spark, distinct):
    rows = [(0.1, 0.1, 0.1)] * 50 + [(10.0**n, 0.1, 0.1) for n in range(distinct - 1)]

    regimes_df = cluster_regimes(make_df(spark, rows, FEATURES_SCHEMA))

    assert {row.regime for row in regimes_df.collect()} == set(range(1, distinct + 1))


@pytest.mark.parametrize("folder", ["small_data", "medium_data"])
def test_revision_risk_beats_per_index_baseline_on_held_out_dates(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    versions = (
        Dataset(spark, data_dir)
        .observations.toPandas()
        .groupby([*schemas.OBSERVATION_KEY])
    )
    examples = (
        (versions.data_value.nunique(dropna=False) > 1).rename("revised").reset_index()
    )
    training = examples[examples.data_timestamp < CUTOFF]

    scored = queries.revision_risk(spark, data_dir).toPandas()

    assert to_multiset(scored.drop(columns="risk").values) == to_multiset(
        examples.drop(training.index).values
    )
    assert scored.risk.between(0, 1).all()
    revision_rates = training.groupby("index_id").revised.mean()
    baseline = scored.index_id.map(revision_rates).fillna(training.revised.mean())
    assert ((scored.risk - scored.revised) ** 2).mean() < (
        (baseline - scored.revised) ** 2
    ).mean()


def test_later_versions_of_scored_observations_do_not_leak_into_risk(
    spark, awkward_data, tmp_path
):
    stored_rows = [
        tuple(row) for row in Dataset(spark, awkward_data).observations.collect()
    ]
    scored_keys = [row[:3] for row in stored_rows if row[2] and row[2] >= CUTOFF]
    revisions = [(*key, 77.0, datetime(2021, 1, 1)) for key in scored_keys]

    before_df = queries.revision_risk(spark, awkward_data)
    after_df = queries.revision_risk(
        spark, write_dataset(tmp_path, indx_index_data=stored_rows + revisions)
    )

    assert after_df.where(~F.col("revised")).isEmpty()
    assert to_multiset(after_df.drop("revised")) == to_multiset(
        before_df.drop("revised")
    )


def test_saved_model_scores_known_series_and_falls_back_for_unseen_series(
    spark, tmp_path
):
    schema = (
        "index_id long, granularity_item_id long, data_timestamp date, revised boolean"
    )
    rows = [(1, item, day(n), item == 0) for item in range(4) for n in range(70)]
    rows += [(2, item, day(n), False) for item in range(4) for n in range(70)]
    RevisionModel.train(make_df(spark, rows, schema), str(tmp_path))
    expected_risk = {(1, 0): 1.0, (1, 1): 0.0, (1, 9): 0.25, (2, 9): 0.0, (3, 0): 0.125}

    scored_df = RevisionModel(spark, str(tmp_path)).score(
        make_df(spark, [(*key, day(100), None) for key in expected_risk], schema)
    )

    assert {row[:2]: row.risk for row in scored_df.collect()} == pytest.approx(
        expected_risk, abs=0.02
    )


def test_flags_injected_errors_but_not_real_market_moves(spark):
    market = {**simulate_floating_market(40, 120), "PEG": np.full(120, 0.25)}
    market["C000"][60:] *= 0.6
    for code in list(market)[:-1]:
        market[code][90] *= 1.08
    rows_by_key = {row[:2]: row for row in market_to_rows(market)}
    corruptions = {
        ("C001", day(0)): lambda usd: (usd * 10, 0.1 / usd),
        ("C002", day(119)): lambda usd: (usd / 100, 100 / usd),
        ("C003", day(30)): lambda usd: (1 / usd, usd),
        ("C004", day(40)): lambda usd: (usd * 1.3, 1 / (usd * 1.3)),
        ("PEG", day(50)): lambda usd: (usd * 1.08, 1 / (usd * 1.08)),
        ("C005", day(60)): lambda usd: (usd, 1.002 / usd),
        ("C006", day(70)): lambda usd: (-usd, None),
    }
    for key, corrupt in corruptions.items():
        rows_by_key[key] = (*key, *corrupt(rows_by_key[key][2]))
    edge_cases = [
        (None, day(1), 1.0, 1.0),
        ("LONE", day(1), 2.0, 0.5),
        ("LONE", day(1), 2.0, 0.5),
    ]

    scored_df = score_rows(
        make_df(spark, [*rows_by_key.values(), *edge_cases], schemas.RATES)
    )

    reasons = ["off_trend"] * 5 + ["not_reciprocal", "no_rate", "no_key"]
    flagged = {
        row[:2]: row.reason for row in scored_df.where("error_score >= 0.5").collect()
    }
    assert flagged == dict(zip([*corruptions, (None, day(1))], reasons, strict=True))


def test_every_edge_case_row_is_scored_once(spark, awkward_data):
    scored_df = queries.bad_quote_scores(spark, awkward_data).where(
        "error_score BETWEEN 0 AND 1"
    )
    assert to_multiset(scored_df.select(*schemas.RATES.names)) == to_multiset(
        Dataset(spark, awkward_data).rates
    )


def test_detects_injected_breaks_without_false_positives(spark):
    market = simulate_floating_market(40, 240)
    noise = np.exp(np.cumsum(np.random.default_rng(1).normal(0, 0.0003, 240)))
    market["C010"][120:] *= 1000
    market["C011"][120:] *= 0.7
    market["C012"][:120] = market["C012"][119]
    market["C013"][120:] = market["C013"][119]
    market["C014"][120:] = market["C039"][120:]
    market["C015"][120:] = (
        market["C001"][120:] * market["C015"][119] / market["C001"][119]
    )
    market["C016"][:120] = (
        market["C002"][:120] * market["C016"][119] / market["C002"][119]
    )
    market["C017"][:120] = noise[:120] * market["C017"][119] / noise[119]
    market["C018"][120:] = noise[120:] * market["C018"][119] / noise[119]
    market["C019"][[50, 51, 200]] *= 100

    breaks = find_breaks(
        make_df(spark, market_to_rows(market), schemas.RATES)
    ).collect()

    assert to_multiset(
        (r.iso_currency, r.kind, r.anchor_before, r.anchor_after) for r in breaks
    ) == to_multiset(
        [
            ("C010", "redenomination", None, None),
            ("C011", "devaluation", None, None),
            ("C012", "peg_broken", None, None),
            ("C013", "peg_started", None, None),
            ("C014", "new_anchor", None, "C039"),
            ("C015", "new_anchor", None, "C001"),
            ("C016", "anchor_lost", "C002", None),
            ("C017", "more_volatile", None, None),
            ("C018", "less_volatile", None, None),
        ]
    )
    assert all(abs((row.break_date - FIRST_DAY).days - 120) <= 3 for row in breaks)


def test_anchor_switch_after_brief_float_is_not_reported_as_anchor_lost(spark):
    market = simulate_floating_market(8, 240)
    old_returns, own_returns, new_returns = (
        np.diff(np.log(market[code])) for code in ("C000", "C007", "C001")
    )
    market["C007"] = np.exp(
        np.cumsum([0, *old_returns[:120], *own_returns[120:130], *new_returns[130:]])
    )

    breaks_df = find_breaks(make_df(spark, market_to_rows(market), schemas.RATES))

    changes = to_multiset(
        breaks_df.where("iso_currency = 'C007'").select("kind", "anchor_after")
    )
    assert set(changes) == {("new_anchor", "C001")}


def test_breaks_in_edge_case_data_fall_on_quoted_dates(spark, awkward_data):
    breaks = to_multiset(
        queries.regime_breaks(spark, awkward_data).select("iso_currency", "break_date")
    )
    assert breaks <= to_multiset(
        reference_log_returns(Dataset(spark, awkward_data).rates).index
    )

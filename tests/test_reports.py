"""Test reports and analytics on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from ratebook import schemas
from ratebook.operators.quotes import get_daily_quotes, forward_fill_daily_rates
from ratebook.plans.analytics import risk
from ratebook.plans.analytics.cross_rates import compute_cross_rates
from ratebook.plans.quality import checks
from ratebook.plans.store import health, series
from tests.helpers import to_multiset, day, make_df, rate_rows

EARLY = datetime(2019, 3, 1, 6)
LATE = datetime(2019, 3, 1, 18)


@pytest.fixture
def rates(spark):
    return lambda rows: make_df(spark, rows, schemas.RATES)


@pytest.fixture
def stored(spark):
    """Return a factory building index 1, item 1 observations from (date, value, load time) rows."""
    return lambda *rows: make_df(
        spark, [(1, 1, *row) for row in rows], schemas.OBSERVATIONS
    )


@pytest.fixture
def definitions(spark):
    rows = [(1, "ONE", "USD", None), (2, "TWO", "COUNT", None)]
    return make_df(spark, rows, schemas.SCHEMAS_BY_TABLE["indx_index_definition"])


@pytest.fixture
def items(spark):
    rows = [(1, 58, "A"), (2, 59, "B"), (3, None, "C")]
    return make_df(spark, [(*row, None, None, None) for row in rows], schemas.ITEMS)


def test_orphaned_series_flag_missing_references(spark, definitions, items):
    keys = [(1, 1), (9, 1), (9, 1), (1, 2), (1, 3), (1, 9)]
    observations_df = make_df(
        spark, [(*key, None, None, EARLY) for key in keys], schemas.OBSERVATIONS
    )
    levels_df = make_df(spark, [(58,)], "id bigint")

    assert to_multiset(
        health.find_orphaned_series(observations_df, definitions, items, levels_df)
    ) == to_multiset(
        [
            (9, 1, True, False, False, 2),
            (1, 2, False, False, True, 1),
            (1, 3, False, False, True, 1),
            (1, 9, False, True, False, 1),
        ]
    )


def test_revisions_distinguish_reloads_from_changes_and_count_null_as_a_value(stored):
    reloaded = [(day(0), 5.0, EARLY), (day(0), 5.0, LATE)]
    revised_to_null = [(None, 2.0, EARLY), (None, 1.0, EARLY), (None, None, LATE)]

    report_df = health.revisions(
        stored(*reloaded, *revised_to_null, (day(1), 7.0, EARLY))
    )

    assert to_multiset(report_df) == to_multiset(
        [
            (1, 1, day(0), 2, 1, 5.0, 5.0, EARLY, LATE),
            (1, 1, None, 3, 3, 1.0, None, EARLY, LATE),
        ]
    )


def test_as_of_snapshot_is_inclusive_and_breaks_ties_by_value(stored):
    versions = [(day(0), value, EARLY) for value in (None, 2.0, 1.0)]
    versions += [(day(0), 9.0, LATE), (day(1), 9.0, LATE)]

    snapshot_df = series.get_observations_as_of(stored(*versions), EARLY)

    assert to_multiset(snapshot_df) == to_multiset([(1, 1, day(0), 2.0, EARLY)])


def test_latest_values_skip_observations_revised_to_null(stored, definitions, items):
    history = [
        (day(0), 1.0, EARLY),
        (day(3), 4.0, EARLY),
        (day(5), 8.0, EARLY),
        (None, 9.0, LATE),
    ]

    latest_df = series.latest_values(
        stored(*history, (day(5), None, LATE)), definitions, items
    )

    assert to_multiset(latest_df) == to_multiset(
        [(1, 1, "ONE", "A", day(3), 4.0, day(0), 1.0, 3.0)]
    )


def test_monthly_bars_use_latest_versions_and_respect_month_boundaries(stored):
    initial_rows = [
        (day(n), value, EARLY)
        for n, value in [(0, 99.0), (1, 2.0), (9, 50.0), (31, 7.0)]
    ]
    later_rows = [(day(0), None, LATE), (day(9), 5.0, LATE), (day(30), -1.0, LATE)]

    assert to_multiset(
        series.monthly_bars(stored(*initial_rows, *later_rows))
    ) == to_multiset(
        [
            (1, 1, day(0), 2.0, 5.0, -1.0, -1.0, 2.0, 3),
            (1, 1, day(31), 7.0, 7.0, 7.0, 7.0, 7.0, 1),
        ]
    )


def test_conversion_is_null_before_first_rate_and_forward_fills_last_rate(
    stored, definitions, rates
):
    observations_df = stored(*((day(n), 10.0, EARLY) for n in (0, 1, 3, 400)))
    quotes = (
        rate_rows("CAD", [0.5], 1)
        + rate_rows("CAD", [0.25], 4)
        + [("CAD", day(3), 1.0, 0.0)]
    )

    converted_df = series.convert_dollar_series(
        observations_df, definitions, rates(quotes), "CAD"
    )

    assert to_multiset(
        converted_df.select("data_timestamp", "rate_date", "converted_value")
    ) == to_multiset(
        [
            (day(0), None, None),
            (day(1), day(1), 20),
            (day(3), day(1), 20),
            (day(400), day(4), 40),
        ]
    )


def test_load_delay_percentiles_use_nearest_rank(stored):
    rows = [(day(59 - n), 1.0, LATE) for n in range(-1, 9)]

    assert to_multiset(
        health.compute_load_delay_percentiles(stored(*rows, (None, 1.0, LATE)))
    ) == to_multiset([(1, 10, 3, 7, 8)])


def test_gap_detection_ignores_weekends(stored):
    friday, monday, wednesday, sunday = (date(2019, 1, n) for n in (4, 7, 9, 20))
    dates = [friday, monday, monday, wednesday, sunday, None]

    gaps_df = health.find_weekday_gaps(
        stored(*((obs_date, None, EARLY) for obs_date in dates))
    )

    assert to_multiset(gaps_df) == to_multiset(
        [(1, 1, monday, wednesday, 1), (1, 1, wednesday, sunday, 7)]
    )


def test_inconsistent_rates_report_first_failed_check(rates):
    problems = {
        (None, -1.0): "missing",
        (-2.0, -0.5): "not_positive",
        (0.0, 1.0): "not_positive",
    }
    problems |= {(1.0, 1.0011): "not_reciprocal", (1.0, 0.9989): "not_reciprocal"}
    rows = [(None, None, *pair) for pair in [*problems, (1.0, 1.0009), (2.0, 0.5)]]

    inconsistent_df = checks.find_inconsistent_rates(rates(rows)).drop(
        "iso_currency", "rate_date"
    )

    assert to_multiset(inconsistent_df) == to_multiset(
        (*pair, problem) for pair, problem in problems.items()
    )


def test_stale_run_requires_five_quotes_and_spans_date_gaps(rates):
    rows = rate_rows("A", [1, 1, 1, 1, 2, 1, 1, 1]) + rate_rows("A", [1, 1], start=50)

    runs_df = checks.find_unchanged_runs(rates(rows * 2 + [("A", day(20), 0.0, None)]))

    assert to_multiset(runs_df) == to_multiset([("A", day(5), day(51), 5, 1.0)])


def test_spike_detection_uses_interpolated_median_and_exclusive_threshold(rates):
    rows = rate_rows("A", [1, 2, 4, 6.5]) + rate_rows("B", [1.5, 2, 4, 6])

    assert to_multiset(checks.find_spikes(rates(rows))) == to_multiset(
        [("A", day(0), 1, 3), ("A", day(3), 6.5, 3)]
    )


def test_cross_rates_require_both_quotes_and_deduplicate_by_max_rate(rates):
    rows = rate_rows("CAD", [0.5, 0.25], start=1)
    rows += rate_rows("EUR", [2, 2]) + rate_rows("EUR", [1, 1])

    assert to_multiset(compute_cross_rates(rates(rows), "CAD")) == to_multiset(
        [("EUR", day(1), 4.0, 0.25)]
    )


def test_forward_fill_spans_first_to_last_valid_quote(rates):
    rows = [
        ("A", day(n), rate, None)
        for n, rate in [(0, None), (1, 2.0), (2, -1.0), (4, 3.0)]
    ]

    filled_df = forward_fill_daily_rates(get_daily_quotes(rates(rows)))

    expected_fill = [("A", day(n), day(1), 2.0) for n in (1, 2, 3)]
    assert to_multiset(filled_df) == to_multiset(
        [*expected_fill, ("A", day(4), day(4), 3.0)]
    )


def test_rolling_volatility_requires_twenty_returns_and_is_exactly_zero_when_flat(
    rates,
):
    rows = sorted(
        risk.rolling_volatility(rates(rate_rows("A", [1] + [2] * 21))).collect()
    )

    assert [row.log_return for row in rows] == [
        None,
        pytest.approx(math.log(2)),
        *[0.0] * 20,
    ]
    single_jump_volatility = pytest.approx(math.log(2) / math.sqrt(20))
    assert [row.volatility for row in rows] == [
        *[None] * 20,
        single_jump_volatility,
        0.0,
    ]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(rates):
    rows = rate_rows("A", [1, 4, 4, 2, 2, 8, 4]) + rate_rows("UP", [1, 2])

    drawdowns_df = risk.compute_max_drawdowns(rates(rows))

    assert to_multiset(drawdowns_df) == to_multiset(
        [("A", 0.5, day(1), day(3)), ("UP", 0.0, day(0), day(0))]
    )

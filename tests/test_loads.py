"""Test backfill, audit and catch-up loads on the worked example and on generated data."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratebook import Table, schemas
from ratebook.plans.loads import audit, gaps
from ratebook.plans.loads.catch_up import run_catch_up
from ratebook.sources import scratch
from ratebook.sources.store import create_store
from tests.helpers import to_multiset, day, make_df
from tests.worked_example import DAILY_LOAD, NEW, OBSERVATIONS, OLDEST, STORED, TICKERS

LOAD_TIME = datetime(2020, 1, 4, 5, 6, 7, 8)
LOADED_STORE = OBSERVATIONS + [(*row, LOAD_TIME) for row in DAILY_LOAD]
STORED_EUR = [(4884, 1, STORED, 1.25), (4884, 2, STORED, 0.8)]
LATE_CAD = [(4884, 3, STORED, 0.75), (4884, 4, STORED, 1.33)]
OLDEST_GBP = [(4884, 5, OLDEST, 2.8), (4884, 6, OLDEST, 0.36)]

codes = st.sampled_from(["EUR", "CAD", "GBX", "GBX ", "DEM", None])
dates = st.sampled_from([OLDEST, day(0), day(1), day(2), STORED, NEW, None])
values = st.sampled_from([1.5, -1.0, None])


def appended(store):
    return to_multiset(store.latest().written_since(store).drop("createdate"))


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (gaps.load_missing_keys, DAILY_LOAD + LATE_CAD + OLDEST_GBP),
        (gaps.load_missing_dates, DAILY_LOAD + OLDEST_GBP),
        (gaps.load_earlier_history, LATE_CAD),
    ],
)
def test_backfill_appends_expected_rows_and_is_idempotent(
    example, store, load, expected
):
    for _ in range(2):
        load(example.rates, example.items, store.latest())
        assert appended(store) == to_multiset(expected)


def test_pre_load_audit_reports_late_rows_and_canary(example):
    canary = (4884, 12345, NEW, 1e-6)

    missing_df = audit.find_missing_after_load(
        example.rates, example.items, example.observations, canary=canary
    )

    assert to_multiset(missing_df) == to_multiset(
        [(*row, False) for row in LATE_CAD] + [(*canary, True)]
    )


def simulate_daily_loads(messages):
    watermark, run_log, loaded_rows = OLDEST, [], []
    for run_date in sorted({message[1].date() for message in messages}):
        candidate_rows = [
            (4884, TICKERS.index(ticker) + 1, rate_date, value)
            for _, sent_at, _, code, rate_date, to_usd, per_usd in messages
            if sent_at.date() == run_date and rate_date and code not in (None, "GBX")
            for ticker, value in [(code + "USD", to_usd), ("USD" + code, per_usd)]
            if ticker in TICKERS
        ]
        new_rows = [row for row in candidate_rows if row[2] > watermark]
        previous_watermark, watermark = watermark, max(
            [watermark, *(row[2] for row in new_rows)]
        )
        run_log.append(
            (
                run_date,
                previous_watermark,
                watermark,
                len(new_rows),
                len(candidate_rows) - len(new_rows),
            )
        )
        loaded_rows += new_rows
    return run_log, loaded_rows


@given(
    st.lists(st.tuples(st.integers(0, 240), codes, dates, values, values), min_size=25)
)
def test_catch_up_matches_sequential_daily_loads(spark, example, deliveries):
    messages = [
        (message_id, datetime(2019, 1, 1) + timedelta(hours=hours), "src", *rate_fields)
        for message_id, (hours, *rate_fields) in enumerate(deliveries)
    ]
    store = create_store(spark, scratch.create_scratch_folder(spark, "store"))

    result = run_catch_up(
        make_df(spark, messages * 2, schemas.FEED), example.items, store
    )

    expected_log, expected_rows = simulate_daily_loads(messages)
    assert to_multiset(result.log) == to_multiset(expected_log)
    assert appended(store) == to_multiset(expected_rows)

"""Test worksheet queries on rows with an excluded code, an inactive currency and a null date."""

from datetime import date
from pathlib import Path

import pytest

from ratebook.plans.listing import discover_queries
from ratebook.plans.worksheet import progress, staging
from ratebook.sources.working_table import WorkingTable
from tests.helpers import to_multiset, write_dataset
from tests.worked_example import MORNING, NEW, STORED

QUERIES = discover_queries()

EURO = ("EUR", STORED, 2.0, 0.5)
UNDATED = ("EUR", None, 1.0, None)
PENCE = ("GBX", NEW, 4.0, 0.25)
MARK = ("DEM", NEW, 0.5, 2.0)
NAMELESS = (None, NEW, 8.0, 0.125)
CURRENCY_MASTER = [
    ("EUR", "Euro", 1),
    ("DEM", "Mark", 0),
    ("GBX", "Pence", 1),
    ("XXX", "N/A", None),
]
ITEMS = [
    (1, 58, "EURUSD", "EURO "),
    (2, 58, "GBXUSD", "pence"),
    (3, 58, "USDDEM", "Mark"),
]
ITEMS += [(4, 7, "USDEUR", "Euro"), (5, 58, "eurusd", " Euro")]
FEED = [(1, MORNING, "Src", *EURO), (2, MORNING, "SRC", *UNDATED)]
FEED += [(3, MORNING, None, "DEM", NEW, 0.5, 3.0)]

EXPECTED = {
    "resolved_quotes": [(4884, 1, STORED, 2.0)] * 2
    + [(4884, 1, None, 1.0), (4884, 2, NEW, 4.0), (4884, 3, NEW, 2.0)],
    "uncatalogued_tickers": [
        ("EUR", "per_usd", "USDEUR"),
        ("GBX", "per_usd", "USDGBX"),
        ("DEM", "to_usd", "DEMUSD"),
    ],
    "name_matches": [("EUR", 1), ("GBX", 2), ("DEM", 3)],
    "name_matched_coverage": [(1, 3, STORED, STORED)],
    "rates_on_absent_dates": [UNDATED, PENCE, MARK, NAMELESS],
    "pending_rates": [PENCE, MARK, NAMELESS],
    "unstored_feed_observations": [(4884, 1, None, 1.0), (4884, 3, NEW, 3.0)],
    "currencies_in_use": [CURRENCY_MASTER[0], CURRENCY_MASTER[2]],
    "named_currencies": CURRENCY_MASTER[:3],
    "excluded_rates": [PENCE],
    "publishable_rates": [EURO, EURO, UNDATED, MARK],
    "rates_above_par": [EURO, EURO, PENCE, NAMELESS],
    "strong_rates_since": [EURO, EURO],
    "strong_pairs": [("to_usd", "EURUSD", STORED, 2.0)]
    + [("per_usd", "USDEUR", STORED, 0.5)] * 2,
    "quoted_codes": [("EUR",), ("GBX",), ("DEM",), (None,)],
    "earliest_dates": [("rates", STORED), ("index", STORED)],
    "next_load_marks": [(4884, STORED), (5, date(1960, 1, 1))],
    "origin_spellings": [("src", 2), (None, 1)],
    "combined_history": [EURO, UNDATED, PENCE, MARK, NAMELESS, ("DEM", NEW, 0.5, 3.0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worksheet"),
        fx_rates_usd=[EURO, EURO, UNDATED, PENCE, MARK, NAMELESS],
        fx_rate_feed=FEED,
        iso_currency_map=CURRENCY_MASTER,
        indx_granularity_item=[(*item[:3], None, item[3], None) for item in ITEMS],
        indx_index_data=[(4884, 1, STORED, 2.0, MORNING), (5, 1, None, 1.0, MORNING)],
        indx_index_definition=[(4884, None, None, None), (5, None, None, None)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert to_multiset(QUERIES[f"worksheet.{name}"](spark, folder)) == to_multiset(
        EXPECTED[name]
    )


def test_rates_on_absent_dates_uses_null_safe_date_match(spark, tmp_path):
    stored_rows = [(4884, 1, None, 1.0, MORNING)]
    data_dir = write_dataset(
        tmp_path, fx_rates_usd=[EURO, UNDATED], indx_index_data=stored_rows
    )

    assert to_multiset(progress.rates_on_absent_dates(spark, data_dir)) == to_multiset(
        [EURO]
    )


def test_rebuilding_suspect_messages_removes_previous_rows_and_files(spark, folder):
    previous_files = (
        WorkingTable.snapshot("suspect_messages", spark.range(3)).read().inputFiles()
    )

    staging.suspect_messages_table(spark, folder)

    assert to_multiset(spark.table("suspect_messages")) == to_multiset(
        [(*FEED[2], "not_reciprocal")]
    )
    assert previous_files and not any(
        Path(file.removeprefix("file://")).exists() for file in previous_files
    )

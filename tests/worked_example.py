"""A small sample dataset whose expected results can be verified by hand."""

from datetime import date, datetime
from pathlib import Path

from tests.helpers import write_dataset

OLDEST = date(1960, 1, 1)
STORED = date(2020, 1, 2)
NEW = date(2020, 1, 3)
MORNING = datetime(2020, 1, 2, 6)
EVENING = datetime(2020, 1, 2, 18)

RATES = [
    ("EUR", STORED, 1.25, 0.8),
    ("EUR", NEW, 1.28, 0.78),
    (
        "CAD",
        STORED,
        0.75,
        1.33,
    ),  # Late-arriving record for a date that is already loaded.
    ("CAD", NEW, 0.8, None),
    ("GBP", OLDEST, 2.8, 0.36),
    ("GBX", NEW, 0.013, 76.9),  # Excluded currency code.
    (
        "GBX ",
        NEW,
        0.014,
        71.4,
    ),  # Not excluded: code matching is exact, including whitespace.
    ("DEM", NEW, 0.5, 2.0),  # No matching ticker in the catalog.
    (None, NEW, 1.0, 1.0),
    ("EUR", None, 1.1, 0.9),
]
TICKERS = [
    "EURUSD",
    "USDEUR",
    "CADUSD",
    "USDCAD",
    "GBPUSD",
    "USDGBP",
    "GBXUSD",
    "USDGBX ",
]
ITEMS = [
    (item_id, 58, ticker, None, None, None)
    for item_id, ticker in enumerate(TICKERS, start=1)
]
ITEMS += [(30, 7, "EURUSD", None, "The same ticker on another level", None)]
OBSERVATIONS = [
    (4884, 1, STORED, 1.2, MORNING),
    (4884, 1, STORED, 1.25, EVENING),
    (4884, 2, STORED, 0.8, MORNING),
    (4789, 30, date(2020, 1, 9), 1.1, MORNING),
    (4789, 30, date(2020, 1, 9), 1.15, EVENING),
    (99, 7, STORED, 0.013, MORNING),
]

# Expected rows appended by a single daily run.
DAILY_LOAD = [
    (4884, 1, NEW, 1.28),
    (4884, 2, NEW, 0.78),
    (4884, 3, NEW, 0.8),
    (4884, 4, NEW, None),
    (4884, 8, NEW, 71.4),
]


def write_example(data_dir: Path) -> str:
    """Write the sample dataset to the given directory."""
    return write_dataset(
        data_dir,
        fx_rates_usd=RATES,
        iso_currency_map=[
            ("EUR", "Euro", 1),
            ("DEM", "Mark", 1),
            ("USD", None, 1),
            ("ZWL", "", 1),
        ],
        indx_granularity_item=ITEMS,
        indx_index_data=OBSERVATIONS,
        index_id_list=[(4884,), (None,)],
    )

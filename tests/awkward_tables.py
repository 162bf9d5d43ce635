"""Small edge-case tables full of nulls, ties, duplicates, boundary values and malformed strings.

All data here, including the corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

CODES = [
    "CAD",
    "EUR",
    "GBP",
    "USD",
    "ZWL",
    "GBX",
    "999",
    "cad",
    "BOV ",
    "",
    "É€",
    "𝔸",
    "ｚ",
]
NAMES = [
    "Euro",
    "EURO  ",
    " Euro",
    "Éuro",
    "éURO",
    "N/A",
    "n/a ",
    "",
    "  ",
    'Pa\'anga, "new"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash\t",
    "null",
    None,
]
BOUNDARY_DATES = [
    date(1959, 12, 31),
    date(1960, 1, 1),
    date(1960, 1, 2),
    date(2019, 1, 1),
    None,
]
RECENT_DATES = [date(2019, 12, 20) + timedelta(days=n) for n in range(60)]
RATES = [0.5, 0.75, 1.0, 1.25, 2.0, 3.5, 40.0, 1e-7, 0.1 + 0.2, 0.0, -1.0, None]
VALUES = [1.5, -1.5, 0.0, 0.1, 0.2, -0.3, 1e300, 5e-324, None]
LOAD_TIMES = [
    datetime(2019, 3, 10, 2, 30),
    datetime(2020, 1, 2),
    datetime(2020, 1, 2, 0, 0, 0, 1),
    datetime(2020, 3, 1),
    datetime(2020, 3, 2, 23, 59),
]
NUMBER_TEXTS = [
    "1.5",
    " +2 ",
    ".5",
    "5.",
    "-2E-3",
    "1e-999",
    "",
    " ",
    "1e999",
    "NaN",
    "Infinity",
]
NUMBER_TEXTS += ["3f", "1.5d", "0x1p3", "1_0", ".", "e5", "1e", "1\t", "١", "N/A"]
DATE_TEXTS = [
    "2019-03-07",
    "2019-3-7",
    " 2019/03/7 ",
    "20190307",
    "2020-02-29",
    "1582-10-10",
]
DATE_TEXTS += [
    "2019-02-29",
    "20191301",
    "2019-03/07",
    "2019",
    "07/03/2019",
    "2019-03-07 10:00",
    "",
]
INDEX_IDS = [4884, 4884, 4884, 4789, 4787, 7, -3, 2**40]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    choice = random.Random(seed).choice
    items = _generate_items(choice)
    item_ids = [item[0] for item in items[:12]] + [404]
    dates = BOUNDARY_DATES + RECENT_DATES[:50:4]
    observations = [
        (
            choice(INDEX_IDS),
            choice(item_ids),
            choice(dates),
            choice(VALUES),
            choice(LOAD_TIMES),
        )
        for _ in range(900)
    ]
    rates = [_rate(choice, BOUNDARY_DATES + RECENT_DATES) for _ in range(700)]
    rates += [
        ("EUR", rate_date, 50.0 + n // 6, 0.02)
        for n, rate_date in enumerate(RECENT_DATES[:20])
    ]
    return {
        "fx_rates_usd": rates + rates[:40],
        "iso_currency_map": [
            (c, choice(NAMES), choice([1, 1, 1, 1, 0, 2, None])) for c in CODES[:-1]
        ],
        "fx_rate_feed": _generate_feed(choice),
        "fx_rate_lines": _generate_lines(choice),
        "indx_index_data": observations + observations[:40],
        "indx_granularity_item": items,
        "staged_index_data": _generate_staged(choice, item_ids, dates),
        "indx_index_definition": [
            (4884, "FX", "RATIO", "Rates"),
            (4789, "fx  ", "USD", None),
            (7, " FX", "USD", ""),
            (-3, None, "usd", "Lower case"),
            (8, "IDLE", None, "No observations"),
        ],
        "indx_granularity_levels": [
            (58, "Currency", None, "CURRENCY"),
            (1, None, "Other", None),
        ],
        "index_id_list": [(4884,), (4884,), (None,), (-3,), (2**40,), (99,)],
    }


def _rate(choice, dates):
    return choice([*CODES, None]), choice(dates), choice(RATES), choice(RATES)


def _generate_items(choice):
    pairs = [
        "CADUSD",
        "USDCAD",
        "CADUSD",
        "EURUSD",
        "USDGBX",
        "ZWL",
        "USDUSD",
        "USDZWLUSD",
    ]
    entries = [(58, ticker, choice(NAMES)) for ticker in pairs]
    for _ in range(45):
        code, name = choice(CODES), choice(NAMES)
        ticker = choice([code + "USD", "USD" + code, code, None])
        description = choice([name, f"{name or ''} to USD", f"USD to {name or ''}"])
        entries.append((choice([58, 58, 58, 1, 2, None]), ticker, description))
    return [
        (319971 + n * 2**31, level, ticker, None, description, None)
        for n, (level, ticker, description) in enumerate(entries)
    ]


def _generate_feed(choice):
    origins = ["source", "SRC", "s", " wh", "Ware", "Tgt", "", None]
    dates = [
        date(1960, 1, 1),
        date(2019, 3, 10),
        date(2019, 3, 30),
        RECENT_DATES[0],
        None,
    ]
    start_times = [
        datetime(2019, 3, 10),
        datetime(2019, 3, 31, 22),
        datetime(2019, 12, 31, 22),
    ]
    messages = []
    for message_id in range(400):
        offset = timedelta(
            choice([0, 0, 7]), choice(range(8)) * 1800, choice([0, 0, 1])
        )
        messages.append(
            (
                message_id,
                choice(start_times) + offset,
                choice(origins),
                *_rate(choice, dates),
            )
        )
    return messages + messages[:50]


def _generate_lines(choice):
    lines = [
        "iso_currency,date,exch_rate_usd,exch_rate_per_usd",
        "",
        "   ",
        "\t",
        "# a,b,c,d,e,f",
    ]
    lines += [
        " " + lines[0],
        "CAD;2019-03-07;1;1",
        ",,,",
        '"C,D",20190307,1',
        "CAD,20190307,1,1,",
    ]
    for _ in range(250):
        fields = [
            choice(CODES),
            choice(DATE_TEXTS),
            choice(NUMBER_TEXTS),
            choice(NUMBER_TEXTS[:9]),
        ]
        lines.append(",".join(fields))
    file_names = [
        "rates.csv",
        "with space+plus%20.csv",
        "taux été.txt",
        "_10:30 [1].gz",
    ]
    return [
        (line_id, choice(file_names), line)
        for line_id, line in enumerate(lines + lines[:20])
    ]


def _generate_staged(choice, item_ids, dates):
    raw_index_ids = [
        "4884",
        "004884",
        " 4789 ",
        "7",
        "8",
        "9",
        "-3",
        "4884.0",
        "4884\n",
        "",
        None,
    ]
    raw_item_ids = [*map(str, item_ids), "9" * 18, "9" * 19, "+1", "#1", None]
    raw_values = [*NUMBER_TEXTS, *NUMBER_TEXTS[:8], "1,204.5", "2\n", None]
    return [
        (choice(dates), choice(raw_values), choice(raw_item_ids), choice(raw_index_ids))
        for _ in range(600)
    ]

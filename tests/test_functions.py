"""Test the column expressions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from ratebook.functions import dates, numeric, parsing, text, tickers
from ratebook.functions.predicates import is_active, is_publishable
from tests.helpers import to_multiset, make_df


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_converts(spark, function, valid_cases, invalid_inputs):
    actual = dict(
        zip(
            [*valid_cases, *invalid_inputs],
            apply_column_function(spark, function, [*valid_cases, *invalid_inputs]),
        )
    )
    assert actual == {**valid_cases, **dict.fromkeys(invalid_inputs)}


def test_parse_id(spark):
    valid_cases = {"7": 7, " 004884 ": 4884, "9" * 18: 10**18 - 1}
    invalid_inputs = ["9" * 19, "-1", "+1", "1.0", "#1", "1\n", "\t1", "١", "", None]
    assert_converts(spark, parsing.parse_id, valid_cases, invalid_inputs)


def test_parse_number(spark):
    valid_cases = {
        "-1.5": -1.5,
        " +2 ": 2.0,
        ".5": 0.5,
        "5.": 5.0,
        "2E-3": 0.002,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "3f",
        "1.5d",
        "1,204.5",
        "0x1p3",
        ".",
        "1e",
        "1\n",
        "",
        None,
    ]
    assert_converts(
        spark, parsing.parse_number, valid_cases, [*invalid_inputs, "1" * 100_000 + "x"]
    )


def test_parse_date(spark):
    valid_cases = dict.fromkeys(
        ["2019-03-07", "2019-3-7", " 2019/03/7", "20190307"], date(2019, 3, 7)
    )
    invalid_inputs = [
        "2019-02-29",
        "2019-03/07",
        "2019-03",
        "2019",
        "7/3/2019",
        "2019-03-07 10:00",
    ]
    assert_converts(
        spark,
        parsing.parse_date,
        valid_cases,
        [*invalid_inputs, "00000101", "2019037", "", None],
    )


def test_leading_code(spark):
    valid_cases = {"CADUSD": "CAD", "USDCAD": "USD", "CAD": "CAD"}
    assert_converts(
        spark,
        tickers.leading_code,
        valid_cases,
        ["CA", " CAD", "cAD", "CÁD", "\nCAD", None],
    )


def test_canonical_label_ignores_case_but_not_spaces(spark):
    valid_cases = {"SRC": "source", "t": "target", "Ware": "warehouse"}
    assert_converts(
        spark, text.canonical_label, valid_cases, [" s", "sources", "", None]
    )


@pytest.mark.parametrize(
    ("one", "other", "match"),
    [
        ("Euro", "EURO  ", True),
        ("Éuro", "éURO", True),
        ("ΟΒΟΛΟΣ", "οβολοσ", True),
        ("Euro", "Éuro", False),
        ("Euro", " Euro", False),
        ("Euro", "Euro\t", False),
    ],
)
def test_match_key_ignores_only_case_and_trailing_spaces(spark, one, other, match):
    assert (
        len(set(apply_column_function(spark, text.match_key, [one, other]))) == 1
    ) == match


@pytest.mark.parametrize(
    ("data_type", "flags"),
    [("int", [1, 0, 2]), ("string", ["1", "yes"]), ("boolean", [True, False])],
)
def test_is_active_supports_int_string_and_boolean_flags(spark, data_type, flags):
    df = make_df(spark, [(flag,) for flag in [*flags, None]], f"active {data_type}")
    assert to_multiset(df.filter(is_active())) == to_multiset([(flags[0],)])


def test_is_publishable_rejects_null_codes_with_empty_exclusion_list(spark):
    df = make_df(spark, [("",), (None,)], "iso_currency string")
    assert to_multiset(df.filter(is_publishable([]))) == to_multiset([("",)])


def test_count_weekdays_between_matches_brute_force(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    pairs_df = make_df(spark, combinations(days, 2), "before date, after date")

    counts_df = pairs_df.withColumn(
        "n", dates.count_weekdays_between(F.col("before"), F.col("after"))
    )

    for start, end, weekday_count in counts_df.collect():
        assert weekday_count == sum(
            start < day < end and day.weekday() < 5 for day in days
        )


def test_hour_start_and_time_slot_ignore_daylight_saving(spark, far_from_utc):
    timestamps = [datetime(2019, 3, 10, 1, 59, 59, 999999), datetime(2019, 3, 10, 2)]
    timestamps += [datetime(2019, 3, 10, 2, 30), datetime(2019, 3, 10, 3)]

    hours = apply_column_function(spark, dates.hour_start, timestamps, "timestamp_ntz")
    half_hour_slot = partial(dates.time_slot, length=timedelta(minutes=30))
    slots = apply_column_function(spark, half_hour_slot, timestamps, "timestamp_ntz")

    assert hours == [datetime(2019, 3, 10, hour) for hour in (1, 2, 2, 3)]
    assert [slot - slots[0] for slot in slots] == [0, 1, 2, 3]


def test_array_median(spark):
    arrays = [[3.0, 1.0, 2.0], [4.0, 1.0], [1e308, 1.5e308], []]
    assert apply_column_function(
        spark, numeric.array_median, arrays, "array<double>"
    ) == [2, 2.5, 1.25e308, None]


def test_log_ratio_is_finite_for_extreme_values(spark):
    pairs = [[2.0, 1.0], [1e300, 1e-300], [1e-300, 1e300]]
    ratios = apply_column_function(
        spark, lambda pair: numeric.log_ratio(pair[0], pair[1]), pairs, "array<double>"
    )
    assert ratios == pytest.approx([log(2), 600 * log(10), -600 * log(10)])

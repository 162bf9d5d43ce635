"""Strict string parsers. Each trims surrounding spaces and returns null for invalid input.

Spark's casts are too permissive for ingestion: they accept `1.5d`, `NaN`, `+7` as an id, or a
bare year as a date. Values are therefore validated against a regex before casting.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = r"[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_COMPACT_DATE_PATTERN = _YEAR_PATTERN + r"[0-9]{4}"
_SEPARATED_DATE_PATTERN = _YEAR_PATTERN + r"([-/])[0-9]{1,2}\1[0-9]{1,2}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or all spaces, which the inputs use for missing values."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def parse_id(text: Column | str) -> Column:
    """Parse 1 to 18 digits as a bigint. Allows leading zeros, but not a sign or decimal point."""
    trimmed = F.trim(text)
    return F.when(_is_full_match(trimmed, _ID_PATTERN), trimmed.try_cast("bigint"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number, such as `-1.5`, `+2`, `.5` or `2E-3`, as a double."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(
        _is_full_match(trimmed, _DECIMAL_PATTERN)
        & (F.abs(number) <= sys.float_info.max),
        number,
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid date like `20190307`, `2019-03-07`, `2019-3-7`, `2019/03/07` or `2019/3/7`."""
    trimmed = F.trim(text)
    year_month_day = trimmed.substr(1, 4), trimmed.substr(5, 2), trimmed.substr(7, 2)
    return (
        F.when(
            _is_full_match(trimmed, _SEPARATED_DATE_PATTERN),
            F.translate(trimmed, "/", "-"),
        )
        .when(
            _is_full_match(trimmed, _COMPACT_DATE_PATTERN),
            F.concat_ws("-", *year_month_day),
        )
        .try_cast("date")
    )

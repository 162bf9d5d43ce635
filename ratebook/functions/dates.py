"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.literals import typed_literal


def timestamp_literal(moment: datetime) -> Column:
    """Return a wall-clock time as a TIMESTAMP_NTZ literal."""
    return typed_literal(moment, schemas.TIMESTAMP)


def utc_now() -> Column:
    """Return the current query's start time in UTC as a TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def hour_start(moment: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    parts = F.year(moment), F.month(moment), F.day(moment), F.hour(moment)
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def time_slot(moment: Column, length: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of size `length` containing `moment`."""
    epoch_seconds = (moment - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(20, 6)"
    )
    return F.floor(epoch_seconds / int(length.total_seconds())).cast("bigint")


def count_weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two distinct dates."""
    return (
        _count_weekdays_before(end_date)
        - _count_weekdays_before(F.date_add(start_date, 1))
    ).cast("int")


def _count_weekdays_before(day: Column) -> Column:
    """Count the weekdays from Monday 1969-12-29 up to, but not including, `day`."""
    full_weeks = F.floor((F.unix_date(day) + 3) / 7)
    return full_weeks * 5 + F.least(F.weekday(day), F.lit(5))

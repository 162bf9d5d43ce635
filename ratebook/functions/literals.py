"""Explicitly typed literals."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_literal(value: object, data_type: DataType) -> Column:
    """Return `value` as a literal cast to `data_type`.

    Datetimes are passed as strings so neither the Python nor the session time zone can shift them.
    """
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(data_type)

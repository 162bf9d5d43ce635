"""Explicit schemas for all tables. The library never relies on schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Vendor tables. exch_rate_usd is USD per currency unit and exch_rate_per_usd is units per USD.
RATES = columns(
    iso_currency=STRING, rate_date=DATE, exch_rate_usd=DOUBLE, exch_rate_per_usd=DOUBLE
)
CURRENCIES = columns(iso_currency=STRING, currency_desc=STRING, active=INT)
FEED = StructType([*columns(message_id=LONG, sent_at=TIMESTAMP, origin=STRING), *RATES])
RATE_LINES = columns(line_id=LONG, file_name=STRING, line_text=STRING)

# Store tables. An index is a published dataset, an item is one of its time series, and a level is
# an item type. data_timestamp is the observation date and createdate is the load timestamp.
OBSERVATIONS = columns(
    index_id=LONG,
    granularity_item_id=LONG,
    data_timestamp=DATE,
    data_value=DOUBLE,
    createdate=TIMESTAMP,
)
ITEMS = columns(
    id=LONG,
    granularity_level_id=LONG,
    granularity1=STRING,
    granularity2=STRING,
    description=STRING,
    shapefile=STRING,
)
DEFINITIONS = columns(id=LONG, ticker=STRING, unit_type=STRING, description=STRING)
LEVELS = columns(id=LONG, granularity_name=STRING, description=STRING, code=STRING)
STAGED = columns(
    data_timestamp=DATE, data_value=STRING, granularity_item_id=STRING, index_id=STRING
)
INDEX_LIST = columns(index_id=LONG)

RATE_KEY = ("iso_currency", "rate_date")
SERIES_KEY = ("index_id", "granularity_item_id")

# Logical primary key. The store does not enforce uniqueness: reloads and revisions add versions.
OBSERVATION_KEY = (*SERIES_KEY, "data_timestamp")

SCHEMAS_BY_TABLE = {
    "fx_rates_usd": RATES,
    "iso_currency_map": CURRENCIES,
    "fx_rate_feed": FEED,
    "fx_rate_lines": RATE_LINES,
    "indx_index_data": OBSERVATIONS,
    "indx_granularity_item": ITEMS,
    "indx_index_definition": DEFINITIONS,
    "indx_granularity_levels": LEVELS,
    "staged_index_data": STAGED,
    "index_id_list": INDEX_LIST,
}

"""Filter predicates that select the currencies to publish."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the currency master uses for unknown names.
PLACEHOLDER_NAME = "N/A"


def is_publishable(excluded_codes: Iterable[str]) -> Column:
    """Check that the currency code is non-null and not in `excluded_codes` (exact match)."""
    code = F.col("iso_currency")
    return code.isNotNull() & ~code.isin(list(excluded_codes))


def is_active() -> Column:
    """Check that the `active` flag is 1, whether stored as a number, string or boolean."""
    return F.col("active").try_cast("int") == 1


def has_valid_name() -> Column:
    """Check that the currency name is neither null nor the placeholder."""
    return F.col("currency_desc") != PLACEHOLDER_NAME

"""Numeric column expressions for rate calculations."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ln(numerator / denominator) for positive inputs, safe from overflow and underflow.

    Uses the quotient when it is representable, so that equal ratios give exactly equal results.
    """
    ratio = numerator / denominator
    is_representable = ratio.between(sys.float_info.min, sys.float_info.max)
    return F.when(is_representable, F.ln(ratio)).otherwise(
        F.ln(numerator) - F.ln(denominator)
    )


def array_median(values: Column | str) -> Column:
    """Return the exact median of an array, or null if it is empty.

    For an even number of elements, this is the mean of the two middle values.
    """
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)

"""Exponential smoothing over the full, untruncated history using window functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cap weights within a block at this power of ten, well below the overflow limit for doubles.
_MAX_WEIGHT_DIGITS = 100


def with_exponential_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add the exponential moving average of `value` per key as `output_col`.

    The average starts at the first `value`, then follows `decay * previous + (1 - decay) * value`.
    In closed form, step n is `decay**n` times the running sum of `term / decay**step`. These
    weights would overflow in a long series, so they are reset for each block of steps and the
    contribution of earlier blocks is carried forward. All windows share one partitioning by `keys`.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = max(1, int(_MAX_WEIGHT_DIGITS / -math.log10(decay)))
    running_window = Window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_window = running_window.partitionBy(*keys)
    block_window = running_window.partitionBy(*keys, "_block")

    step = F.col("_step")
    offset = step % block_size
    decay_factor = F.pow(F.lit(decay), offset)
    term = value * F.when(step == 0, 1.0).otherwise(1 - decay)
    block_end_value = F.when(offset == block_size - 1, F.col("_from_block"))
    carryover = F.aggregate(
        "_block_ends", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_step", F.row_number().over(series_window) - 1)
        .withColumn("_block", F.floor(step / block_size))
        .withColumn(
            "_from_block", decay_factor * F.sum(term / decay_factor).over(block_window)
        )
        .withColumn(
            "_block_ends", F.collect_list(block_end_value).over(preceding_window)
        )
        .withColumn(output_col, F.col("_from_block") + carryover * decay * decay_factor)
        .drop("_step", "_block", "_from_block", "_block_ends")
    )

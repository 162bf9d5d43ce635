"""Sorting and row numbering that never send an entire table or hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import skew_aware_join
from ratebook.operators.skew import hot_key_condition
from ratebook.sources import scratch

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df`, breaking ties by input partition so that equal keys can spread across tasks."""
    with_partition_id = df.withColumn("_input_partition", F.spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_input_partition").drop(
        "_input_partition"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort `df` and add a 1-based global row number as the bigint column `output_col`.

    The sort is the only shuffle of the rows. Its result is checkpointed because recomputing it
    could sample different range boundaries. A row's number is then its index within its partition
    plus an offset from the sizes of the preceding partitions.
    """
    sorted_df = scratch.checkpoint_partitions(sort_rows(df, order_by))
    partition_ids = sorted_df.select(F.spark_partition_id().alias("partition"))
    partition_sizes = dict(partition_ids.groupBy("partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets_array = F.expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    return sorted_df.withColumn(
        output_col, offsets_array[F.spark_partition_id()] + row_in_partition
    )


def with_row_number_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key as the bigint column `output_col`.

    Non-skewed keys use a window function. Hot keys are sorted across all tasks instead, and each
    key's row numbers are then shifted to start at 1.
    """
    window_row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, window_row_number)

    hot_df = with_global_row_number(df.filter(is_hot), [*keys, *order_by], output_col)
    key_offsets = scratch.materialize(
        hot_df.groupBy(*keys).agg(F.min(output_col).alias("_first")), "hot-keys"
    )
    renumbered_df = skew_aware_join(
        hot_df, key_offsets, keys, nulls_match=True
    ).withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
    return (
        df.filter(~is_hot)
        .withColumn(output_col, window_row_number)
        .unionByName(renumbered_df.drop("_first"))
    )

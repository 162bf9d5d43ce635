"""Helpers for unioning DataFrames by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.sources.literals import create_literal_df


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_source_tag(*frames: DataFrame, tag: str = "source") -> DataFrame:
    """Union like `stack`, prepending a `tag` column with each input's position ("1", "2", ...)."""
    tagged_dfs = (
        df.select(F.lit(str(position)).alias(tag), "*")
        for position, df in enumerate(frames, start=1)
    )
    return stack(*tagged_dfs)


def append_row(df: DataFrame, values: Sequence) -> DataFrame:
    """Append one row to `df`, casting `values` to its schema."""
    return df.unionByName(create_literal_df(df.sparkSession, [values], df.schema))

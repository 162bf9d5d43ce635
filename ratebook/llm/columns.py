"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CUMSUM_BLOCK_SIZE = 256


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once per row.

    Spark inlines an expression into every filter and lambda that references it, even if it was
    aliased in an earlier `select`. Inside a lambda, it is then re-evaluated for each array element.
    """
    return F.transform(F.array(value), lambda x: fn(x))[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a compact, non-null key from `doc_id` and a text hash. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def compute_prefix_sums(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.size(values) + 1, F.lit(_CUMSUM_BLOCK_SIZE)
        )
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _CUMSUM_BLOCK_SIZE)
        )

    def cumsum_blocks(blocks: Column) -> Column:
        block_offsets = compute_prefix_sums(
            F.transform(blocks, lambda block: array_sum(block)), F.lit(0).cast("long")
        )
        return F.zip_with(
            blocks,
            F.slice(block_offsets, 1, F.size(blocks)),
            lambda block, offset: F.slice(
                compute_prefix_sums(block, offset), 2, _CUMSUM_BLOCK_SIZE
            ),
        )

    return F.flatten(bind_once(bind_once(numbers, split_into_blocks), cumsum_blocks))

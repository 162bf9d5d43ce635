"""Detect exact and approximate matches of benchmark items in documents.

Item-sized windows of each document are embedded and hashed as described in `cgk`, then looked up in
an index of the items. Candidate passages around hash collisions are joined with their items and
verified by exact edit distance, so there are no false positives. Matching ignores case, whitespace
and punctuation.

The search never shuffles the corpus. The index is sent to every task, so its size is bounded:
a benchmark larger than `block_chars` characters is searched one block at a time.

Documents and items with null text or no words never match. Rows with the same id and text are
treated as a single document or item; null ids are preserved in the output.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import map_texts
from ratebook.llm.columns import document_key
from ratebook.llm.edit_distance import find_closest_passage
from ratebook.llm.item_index import ItemIndex, MatchTolerance, tokenize_words
from ratebook.operators.joins import skew_aware_join
from ratebook.sources.scratch import materialize, materialize_steps

BLOCK_CHARS = 4_000_000

_MATCH_FIELDS = ("edit_distance", "start_word", "end_word", "item_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, `item_id` and the best match for each matching document-item pair.

    The match spans word offsets `start_word` to `end_word` in the document and is `edit_distance`
    edits from the item, which has `item_words` words. Ties resolve to the earliest match.
    """
    matches = _find_benchmark_matches(docs, benchmark, tolerance, block_chars)
    return matches.select("key.doc_id", "item_id", *_MATCH_FIELDS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows of `docs` that match no item in `benchmark`, unchanged."""
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    matches = _find_benchmark_matches(docs, benchmark, tolerance, block_chars)
    return skew_aware_join(keyed_docs, matches, ["key"], "anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("item_key"), F.col("text").alias("item"), "item_id"
    )

    def build_matches() -> DataFrame:
        block_dfs = [
            materialize(
                _find_candidate_passages(docs, ItemIndex(block, tolerance)), "passages"
            )
            for block in _iter_item_blocks(items, block_chars)
        ]
        candidates = skew_aware_join(
            reduce(DataFrame.union, block_dfs), items, ["item_key"]
        )
        best_matches = (
            candidates.withColumn("copy", _compute_best_match())
            .groupBy("key", "item_id", "item_key")
            .agg(F.min("copy").alias("copy"))
            .select("key", "item_id", "copy.*")
        )
        scaled_max_edits = tolerance.edit_percent * F.col("item_words")
        return best_matches.filter(100 * F.col("edit_distance") <= scaled_max_edits)

    return materialize_steps(docs.sparkSession, build_matches, "contamination")


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[dict[int, str]]:
    """Yield at least one key-to-text block. Only single-item blocks may exceed `block_chars`."""
    block, n_chars = {}, 0
    for key, text in items.select("item_key", "item").toLocalIterator():
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = {}, 0
        block[key] = text
        n_chars += len(text)
    yield block


def _find_candidate_passages(docs: DataFrame, index: ItemIndex) -> DataFrame:
    return_type = "array<struct<item_key: bigint, offset: bigint, passage: string>>"
    passages = map_texts(F.col("text"), lambda: index.passages, return_type)
    return docs.select(document_key().alias("key"), F.inline(passages))


def _compute_best_match() -> Column:
    arrow_type = pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])

    def match_row(
        item: pa.Scalar, passage: pa.Scalar, offset: pa.Scalar
    ) -> tuple[int, ...]:
        item_words = tokenize_words(item.as_py())
        distance, start, end = find_closest_passage(item_words, passage.as_py().split())
        return distance, offset.as_py() + start, offset.as_py() + end, len(item_words)

    def match_batch(items: pa.Array, passages: pa.Array, offsets: pa.Array) -> pa.Array:
        return pa.array(list(map(match_row, items, passages, offsets)), arrow_type)

    return_type = ", ".join(f"{name} bigint" for name in _MATCH_FIELDS)
    return F.arrow_udf(match_batch, return_type)("item", "passage", "offset")

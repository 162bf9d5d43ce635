"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

Each pass samples a few vectors as pivots and sorts all vectors by their nearest pivots, which
places similar vectors together (Esuli, "Use of permutation prefixes for efficient and scalable
approximate similarity search", 2012). The sorted vectors are split into equal-sized blocks
regardless of skew, and each task keeps the top-k neighbours within its block. A pass is therefore
linear in the number of vectors.

Every vector is compared with the pivots anyway, so the pivots' exact neighbours are known. They
serve as a fresh random sample for estimating the current error, and the search stops once that is
within tolerance. The same algorithm is used for any input size.
"""

import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.ordering import with_global_row_number
from ratebook.sources import scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_logger = logging.getLogger(__name__)

_Vectors = pa.Table | pa.RecordBatch

_PAIR_SCHEMA = "id string, neighbour string, similarity double"
_PREFIX_LENGTH = 4
_DIMENSIONS_PER_CHUNK = 256

# Block size is this factor times sqrt(vector count), capped at `SearchConfig.block_size`.
_BLOCK_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the approximate nearest neighbour search.

    Attributes:
        neighbours: Number of neighbours to find per vector.
        tolerance: Maximum gap in mean similarity between the exact and approximate neighbours.
        block_size: Maximum vectors compared in one task, which needs `16 * block_size**2` bytes.
        pivots: Number of vectors sampled and broadcast in each pass.
        max_passes: Maximum passes to get within the tolerance before the search fails.
    """

    neighbours: int = 5
    tolerance: float = 0.015
    block_size: int = 2048
    pivots: int = 256
    max_passes: int = 200

    def __post_init__(self) -> None:
        if self.tolerance <= 0 or self.block_size < 2 * (self.neighbours + 1):
            raise ValueError(
                "tolerance must be positive, and half a block exceed the neighbours"
            )


def find_nearest_neighbours(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `id`, `neighbour_rank`, `neighbour` and `similarity` for each vector's neighbours.

    `vectors` has a unique string `id`, and the `positions` and `values` of its non-zero entries.
    """
    vectors = scratch.materialize(vectors, "vectors")
    num_vectors = max(1, vectors.count())
    target_block_size = max(
        _BLOCK_GROWTH_FACTOR * math.sqrt(num_vectors), 2 * (config.neighbours + 1)
    )
    num_blocks = math.ceil(num_vectors / min(target_block_size, config.block_size))
    neighbours = None
    for seed in range(config.max_passes + 1):
        sampled = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(config.pivots)
        pivots = vectors.sparkSession.sparkContext.broadcast(sampled.toArrow())
        if neighbours is not None:
            similarity_gap = _estimate_similarity_gap(
                neighbours, vectors, pivots, config
            )
            _logger.info(
                "after %d passes, similarities fall short by %.4f", seed, similarity_gap
            )
            if similarity_gap <= config.tolerance:
                return neighbours
        prefixed = scratch.materialize(
            _with_pivot_prefix(vectors, pivots, 2 * num_blocks), "prefixes"
        )
        numbered = with_global_row_number(
            prefixed, ["prefix", F.xxhash64("id", F.lit(seed))], "place"
        )
        block_id = F.floor((F.col("place") - 1) * (num_blocks / num_vectors))
        pairs = _search_blocks(numbered.withColumn("block", block_id), config)
        if neighbours is not None:
            pairs = pairs.unionByName(neighbours.drop("neighbour_rank"))
        neighbours = scratch.materialize(
            _rank_top_neighbours(pairs, config), "neighbours"
        )
    raise RuntimeError(
        f"the neighbours are not good enough after {config.max_passes} passes"
    )


def _search_blocks(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    k = config.neighbours

    def search_block(block: pa.Table) -> pa.Table:
        return _find_top_k(block, block, k)

    blocks = vectors.select("block", "id", "positions", "values").groupBy("block")
    return blocks.applyInArrow(search_block, _PAIR_SCHEMA)


def _with_pivot_prefix(
    vectors: DataFrame, pivots: Broadcast, num_pivots: int
) -> DataFrame:
    """Add `prefix`: each vector's nearest pivots among the first `num_pivots`, nearest first.

    With many more pivots than blocks, each block would be a mix of unrelated neighbourhoods.
    """

    def add_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argsort(
                -_compute_cosine_similarities(batch, pivots.value[:num_pivots]), axis=1
            )[:, :_PREFIX_LENGTH]
            yield batch.append_column(
                "prefix", pa.array(nearest.tolist(), pa.list_(pa.int32()))
            )

    return vectors.mapInArrow(
        add_prefix, f"{vectors.schema.toDDL()}, prefix array<int>"
    )


def _rank_top_neighbours(pairs: DataFrame, config: SearchConfig) -> DataFrame:
    """Deduplicate `pairs` and keep the top-k neighbours of each id, ranked by similarity."""
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return (
        pairs.groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("neighbour_rank", F.row_number().over(rank_window))
        .filter(F.col("neighbour_rank") <= config.neighbours)
        .select("id", "neighbour_rank", "neighbour", "similarity")
    )


def _estimate_similarity_gap(
    neighbours: DataFrame, vectors: DataFrame, pivots: Broadcast, config: SearchConfig
) -> float:
    """Return the pivots' mean similarity gap to their exact neighbours plus two standard errors."""
    k = config.neighbours

    def find_pivot_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(pivots.value, batch, k).to_batches()

    ground_truth = _rank_top_neighbours(
        vectors.mapInArrow(find_pivot_neighbours, _PAIR_SCHEMA), config
    ).select("id", "neighbour_rank", F.col("similarity").alias("possible"))
    gaps = (
        neighbours.join(F.broadcast(ground_truth), ["id", "neighbour_rank"])
        .groupBy("id")
        .agg(F.avg(F.col("possible") - F.col("similarity")).alias("gap"))
    )
    upper_bound = F.avg("gap") + 2 * F.try_divide(
        F.stddev_pop("gap"), F.sqrt(F.count("*"))
    )
    return gaps.agg(upper_bound).first()[0] or 0.0


def _find_top_k(queries: _Vectors, candidates: _Vectors, k: int) -> pa.Table:
    """Return the `k` most similar candidates for each query, excluding self-matches."""
    similarities = _compute_cosine_similarities(queries, candidates)
    self_indices = np.asarray(
        pc.index_in(queries["id"], candidates["id"]).fill_null(-1)
    )
    similarities[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
        -np.inf
    )
    k = min(k, candidates.num_rows)
    candidate_indices = np.argpartition(similarities, -k, axis=1)[:, -k:].ravel()
    query_indices = np.repeat(np.arange(queries.num_rows), k)
    pairs = {
        "id": queries["id"].take(query_indices),
        "neighbour": candidates["id"].take(candidate_indices),
        "similarity": similarities[query_indices, candidate_indices],
    }
    return pa.table(pairs).filter(candidate_indices != self_indices[query_indices])


def _compute_cosine_similarities(left: _Vectors, right: _Vectors) -> np.ndarray:
    """Return the pairwise cosine similarity matrix of `left` and `right`."""
    similarities = np.zeros((left.num_rows, right.num_rows))
    left_unit = _UnitVectors(left)
    right_unit = _UnitVectors(right)
    for chunk_id in np.intersect1d(left_unit.slabs, right_unit.slabs):
        (left_rows, left_dense), (right_rows, right_dense) = left_unit.slab(
            chunk_id
        ), right_unit.slab(chunk_id)
        similarities[np.ix_(left_rows, right_rows)] += left_dense @ right_dense.T
    return similarities.clip(-1, 1, out=similarities)


class _UnitVectors:
    """L2-normalized sparse vectors, densified one chunk of dimensions (slab) at a time."""

    def __init__(self, vectors: _Vectors) -> None:
        self.rows = np.repeat(
            np.arange(vectors.num_rows), pc.list_value_length(vectors["values"])
        )
        values = np.asarray(pc.list_flatten(vectors["values"]))
        self.values = values / np.sqrt(np.bincount(self.rows, values**2))[self.rows]
        positions = pc.list_flatten(vectors["positions"])
        self.slabs, self.offsets = np.divmod(positions, _DIMENSIONS_PER_CHUNK)

    def slab(self, chunk_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and dense values of the vectors with entries in a chunk."""
        in_chunk = self.slabs == chunk_id
        row_indices, local_rows = np.unique(self.rows[in_chunk], return_inverse=True)
        dense = np.zeros((len(row_indices), _DIMENSIONS_PER_CHUNK))
        dense[local_rows, self.offsets[in_chunk]] = self.values[in_chunk]
        return row_indices, dense

"""Word shingle sets as sorted 64-bit hashes, and Jaccard comparison within a bounded block of sets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Limits the size of the temporary arrays used to intersect pairs of bitsets.
_BITSET_WORDS_PER_BATCH = 1 << 19

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and prefix filtering.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        min_percent: Minimum Jaccard similarity for two shingle sets to match, in percent.
        orders: Number of token orderings used for prefix filtering: rarest first, plus
            `orders - 1` random ones. This never changes the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"{self} needs positive values and at most 100 percent")

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: one more than the number of shingles a matching set may lack."""
        return size * (100 - self.min_percent) // 100 + 1


def build_shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes, lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = _mix_hash(shingles) + word_hashes[offset : offset + n_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])]


def random_prefix(shingles: np.ndarray, seed: int, length: int) -> np.ndarray:
    """Return the first `length` shingles under the global random ordering given by `seed`."""
    ranks = _mix_hash(_mix_hash(shingles.view(np.uint64) + np.uint64(seed)))
    return shingles[np.argpartition(ranks, length - 1)[:length]]


def candidates(
    pairs: np.ndarray,
    sets: Sequence[np.ndarray],
    rarest_prefixes: Sequence[np.ndarray],
    config: SimilarityConfig,
) -> np.ndarray:
    """Filter `pairs` of indices into `sets` by size ratio and by prefix overlap in every ordering."""
    sizes = np.array([len(shingles) for shingles in sets])[pairs]
    pairs = pairs[100 * sizes.min(axis=1) >= config.min_percent * sizes.max(axis=1)]
    pairs = pairs[_compute_intersection_sizes(pairs, rarest_prefixes) > 0]
    for seed in range(1, config.orders):
        if not len(pairs):
            break
        prefixes = [
            random_prefix(shingles, seed, config.prefix_length(len(shingles)))
            for shingles in sets
        ]
        pairs = pairs[_compute_intersection_sizes(pairs, prefixes) > 0]
    return pairs


def verify_pairs(
    pairs: np.ndarray, sets: Sequence[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return the `pairs` whose full shingle sets meet the Jaccard similarity threshold."""
    intersection_sizes = _compute_intersection_sizes(pairs, sets)
    union_sizes = (
        np.array([len(shingles) for shingles in sets])[pairs].sum(axis=1)
        - intersection_sizes
    )
    return pairs[100 * intersection_sizes >= config.min_percent * union_sizes]


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return, for each node, the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def _compute_intersection_sizes(
    pairs: np.ndarray, sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each pair's intersection size using bitsets over the tokens that occur more than once."""
    if not len(pairs):
        return np.empty(0, np.int64)
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[token_ids]
    bit_positions = np.cumsum(counts > 1, dtype=np.uint64)
    word_index, bit_offset = np.divmod(
        bit_positions[token_ids[is_shared]], np.uint64(64)
    )
    bitsets = np.zeros((len(sets), int(bit_positions[-1]) // 64 + 1), np.uint64)
    np.add.at(bitsets, (set_ids[is_shared], word_index), np.uint64(1) << bit_offset)
    batches = np.array_split(
        pairs, len(pairs) * bitsets.shape[1] // _BITSET_WORDS_PER_BATCH + 1
    )
    batch_popcounts = (
        np.bitwise_count(bitsets[batch[:, 0]] & bitsets[batch[:, 1]])
        for batch in batches
    )
    return np.concatenate(
        [popcounts.sum(axis=1, dtype=np.int64) for popcounts in batch_popcounts]
    )

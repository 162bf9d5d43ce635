"""Locality-sensitive hashing (LSH) for word-level edit distance.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding
and Computing Edit Distance in the Low Distance Regime" (2016). At each step, a random walk emits
the current word, and a hash bit of the step and word decides whether it advances. Walks over
similar sequences resynchronize after an edit, so their embeddings have a small Hamming distance.
Each LSH key samples a few embedding positions, and the process is repeated over many walks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Symbol that a walk reads past the end of its sequence. Never assigned to a word.
PADDING = 0

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 4
_SYMBOLS_PER_BATCH = 1 << 21
_CALIBRATION_TRIALS = 1000
_MAX_WALKS = 1024


@dataclass(frozen=True)
class CGKHasher:
    """Computes LSH keys for sequences of `length` 32-bit symbols.

    Increasing `walks` adds keys without changing the existing ones.
    """

    length: int
    walks: int
    seed: int

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return CGK embeddings with shape (steps, sequences, walks).

        A walk advances every other step on average.
        """
        num_steps = 2 * self.length
        multipliers = (
            self._random(0).integers(
                1 << 32, size=(self.walks, num_steps), dtype=np.uint32
            )
            | 1
        )
        flat_symbols = np.pad(
            sequences, ((0, 0), (0, 1)), constant_values=PADDING
        ).ravel()
        positions = np.arange(0, len(flat_symbols), self.length + 1)[:, None].repeat(
            self.walks, axis=1
        )
        embeddings = np.empty((num_steps, *positions.shape), np.uint32)
        for step_symbols, multiplier in zip(embeddings, multipliers.T, strict=True):
            step_symbols[:] = flat_symbols[positions]
            positions += (step_symbols * multiplier) >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return 64-bit LSH keys with shape (sequences, walks, keys per walk)."""
        empty = np.empty((0, self.walks, _KEYS_PER_WALK), np.uint64)
        return np.concatenate([empty, *map(self._keys, self.portions(sequences))])

    def portions(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split `rows` (one per sequence) into batches that can be embedded in bounded memory."""
        batch_size = max(
            1,
            _SYMBOLS_PER_BATCH
            // (max(2 * self.length, 2 * _KEYS_PER_WALK) * self.walks),
        )
        return (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )

    def _keys(self, sequences: np.ndarray) -> np.ndarray:
        """Hash one batch, using stratified sampling as adjacent steps often read the same word."""
        embeddings = self.embed(sequences)
        shape = (_SAMPLES_PER_KEY, _KEYS_PER_WALK)
        stratified_offsets = np.arange(_SAMPLES_PER_KEY)[:, None] + self._random(
            1
        ).random(shape)
        sampled_steps = (
            stratified_offsets * len(embeddings) / _SAMPLES_PER_KEY
        ).astype(int)
        weights = self._random(2).integers(
            1 << 64, size=(self.walks, *shape), dtype=np.uint64
        )
        terms = (
            embeddings[steps] * weight[:, None]
            for steps, weight in zip(
                sampled_steps, weights.transpose(1, 2, 0), strict=True
            )
        )
        return sum(terms).transpose(1, 2, 0)

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.length, stream_id])


def calibrate_hasher(
    length: int, num_edits: int, recall: float, seed: int
) -> CGKHasher:
    """Return the hasher with the fewest walks that reaches `recall` after `num_edits` edits.

    Recall is the fraction of sequences that share a key with their edited copy. The embedding's
    theoretical bound is too loose for tuning, so recall is estimated by simulating random
    insertions, deletions and substitutions, with a margin of two standard errors.
    """
    rng = np.random.default_rng([seed, length, num_edits, _CALIBRATION_TRIALS])
    originals = rng.integers(
        1, 1 << 32, (_CALIBRATION_TRIALS, length + num_edits), np.uint32
    )
    edited = np.array(
        [
            _apply_random_edits(row.tolist(), length, num_edits, rng)
            for row in originals
        ],
        np.uint32,
    )
    required_hits = min(
        _CALIBRATION_TRIALS,
        _CALIBRATION_TRIALS * recall
        + 2 * (_CALIBRATION_TRIALS * recall * (1 - recall)) ** 0.5,
    )
    missed_trials = np.arange(_CALIBRATION_TRIALS)
    num_walks = 1
    while num_walks <= _MAX_WALKS:
        hasher = CGKHasher(length, num_walks, seed)
        key_matches = hasher.keys(originals[missed_trials, :length]) == hasher.keys(
            edited[missed_trials]
        )
        cumulative_hits = np.logical_or.accumulate(key_matches.any(axis=2), axis=1)
        meets_recall = (
            _CALIBRATION_TRIALS - len(missed_trials) + cumulative_hits.sum(axis=0)
            >= required_hits
        )
        if meets_recall.any():
            return CGKHasher(length, int(meets_recall.argmax()) + 1, seed)
        missed_trials = missed_trials[~cumulative_hits[:, -1]]
        num_walks = 4 * num_walks
    raise ValueError(
        f"a recall of {recall} is out of reach for {num_edits} edits in {length} words"
    )


def _apply_random_edits(
    symbols: list[int], length: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    positions = sorted(rng.permutation(length)[:num_edits].tolist(), reverse=True)
    for position, new_symbol in zip(
        positions, rng.integers(1, 1 << 32, num_edits).tolist(), strict=True
    ):
        deletion = []
        substitution = [new_symbol]
        insertion = [new_symbol, symbols[position]]
        symbols[position : position + 1] = (deletion, substitution, insertion)[
            new_symbol % 3
        ]
    return symbols[:length]

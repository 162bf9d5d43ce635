"""Index a block of benchmark items to find candidate passages for approximate matching."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

from ratebook.llm.cgk import PADDING, calibrate_hasher

# Item lengths are rounded down to one of these values for hashing, so a few window sizes cover
# all items. The last value is only an exclusive upper bound for the previous bucket.
_WINDOW_LENGTHS = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    12,
    14,
    16,
    20,
    24,
    28,
    32,
    40,
    48,
    56,
    64,
    65,
)

_WORD_RE = re.compile(r"\w+")


@dataclass(frozen=True)
class MatchTolerance:
    """Edit distance threshold and target recall for approximate matching.

    Attributes:
        edit_percent: Maximum word insertions, deletions and substitutions, as a percentage of the
            item's word count.
        recall: Probability of finding a match at that threshold. Exact matches are always found.
        seed: Seed for the random walks and sampling.
    """

    edit_percent: int = 15
    recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError(
                f"{self} needs under 50 percent and a recall between 0 and 1"
            )

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `n_words` words."""
        return n_words * self.edit_percent // 100


def tokenize_words(text: str) -> list[str]:
    """Split `text` into lowercase tokens of letters, digits and underscores."""
    return _WORD_RE.findall(text.lower())


class _MatchExtent(NamedTuple):
    """How many words an item match can extend before and after the start of a segment's window."""

    item_key: int
    before: int
    after: int


class ItemIndex:
    """Index of the texts in `items`, with one hash table per window length.

    Items with no words are skipped. Items longer than 64 words are split into equal segments. By
    the pigeonhole principle, at least one segment has no more than its share of the item's edits.
    """

    def __init__(self, items: Mapping[int, str], tolerance: MatchTolerance) -> None:
        segments_by_length = defaultdict(list)
        for key, text in items.items():
            if n_words := len(word_hashes := _hash_words(text)):
                n_segments = math.ceil(n_words / _WINDOW_LENGTHS[-2])
                length = max(n for n in _WINDOW_LENGTHS if n <= n_words // n_segments)
                margin = tolerance.edits(n_words) + length
                for start in range(
                    0, n_words // n_segments * n_segments, n_words // n_segments
                ):
                    extent = _MatchExtent(key, start + margin, n_words - start + margin)
                    segments_by_length[length].append(
                        (word_hashes[start : start + length], extent)
                    )
        self._tables = [
            _HashTable(segments, tolerance) for segments in segments_by_length.values()
        ]

    def passages(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Return each text's candidate passages as `(item_key, word_offset, passage)` tuples."""
        hashed_texts = [_hash_words(text) for text in texts]
        offsets = np.cumsum([0, *map(len, hashed_texts)])
        hashes = np.concatenate(
            [*hashed_texts, np.full(_WINDOW_LENGTHS[-1], PADDING, np.uint32)]
        )
        bigrams = _hash_bigrams(hashes)
        ranges = defaultdict(list)
        for table in self._tables:
            for text_idx, start, (key, before, after) in table.collisions(
                hashes, bigrams, offsets
            ):
                ranges[text_idx].append((key, max(0, start - before), start + after))
        return [
            _extract_passages(text, ranges[text_idx])
            for text_idx, text in enumerate(texts)
        ]


class _HashTable:
    """Lookup table of hash keys for all item segments of the same length."""

    def __init__(
        self, segments: list[tuple[np.ndarray, _MatchExtent]], tolerance: MatchTolerance
    ) -> None:
        sequences = np.array([word_hashes for word_hashes, _ in segments])
        length = sequences.shape[1]
        next_length = _WINDOW_LENGTHS[_WINDOW_LENGTHS.index(length) + 1]
        self._edits = max(0, math.ceil(next_length * tolerance.edit_percent / 100) - 1)
        self._hasher = calibrate_hasher(
            length, self._edits, tolerance.recall, tolerance.seed
        )
        self._reaches = [extent for _, extent in segments]

        keys = self._hasher.keys(sequences).reshape(len(segments), -1)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._pieces = (order // keys.shape[1]).astype(np.int32)
        self._pair_shift = 32 - min(24, sequences.size.bit_length() + 5)
        self._has_pair = np.zeros(1 << (32 - self._pair_shift), bool)
        self._has_pair[_hash_bigrams(sequences) >> self._pair_shift] = True

    def collisions(
        self, hashes: np.ndarray, bigrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator:
        """Yield `(text_idx, start, extent)` for each window and segment that share a hash key."""
        for starts in self._hasher.portions(
            self._possible_starts(bigrams, offsets[-1])
        ):
            text_idxs = np.searchsorted(offsets, starts, "right") - 1
            indices = starts[:, None] + np.arange(self._hasher.length)
            windows = np.where(
                indices < offsets[text_idxs + 1, None], hashes[indices], PADDING
            )
            keys = self._hasher.keys(windows).reshape(len(starts), -1)
            low = np.searchsorted(self._keys, keys)
            hits = self._keys.take(low, mode="clip") == keys
            for window in np.flatnonzero(hits.any(axis=1)):
                high = np.searchsorted(self._keys, keys[window, hits[window]], "right")
                text_idx = int(text_idxs[window])
                for segment in np.unique(
                    self._pieces[_expand_ranges(low[window, hits[window]], high)]
                ):
                    yield text_idx, int(
                        starts[window] - offsets[text_idx]
                    ), self._reaches[segment]

    def _possible_starts(self, bigrams: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start positions of windows that pass the bigram count filter.

        An edit changes at most two bigrams, so windows with too few indexed bigrams cannot match
        and do not need to be hashed.
        """
        n_bigrams = self._hasher.length - 1
        cum_hits = np.zeros(len(bigrams) + 1, np.int32)
        np.cumsum(
            self._has_pair.take(bigrams >> self._pair_shift),
            out=cum_hits[1:],
            dtype=np.int32,
        )
        window_hits = cum_hits[n_bigrams : n_bigrams + n_words] - cum_hits[:n_words]
        return np.flatnonzero(window_hits >= n_bigrams - 2 * self._edits)


def _hash_words(text: str) -> np.ndarray:
    words = " ".join(tokenize_words(text)).encode().split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words)) | 1


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return 31 * word_hashes[..., :-1] + word_hashes[..., 1:]


def _expand_ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[low[i], high[i])` into one array."""
    sizes = high - low
    return np.repeat(high - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def _extract_passages(
    text: str, ranges: list[tuple[int, int, int]]
) -> list[tuple[int, int, str]]:
    """Merge overlapping word ranges per item and return the corresponding passages."""
    merged: list[list[int]] = []
    for key, start, end in sorted(ranges):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([key, start, end])
    words = tokenize_words(text) if merged else []
    return [(key, start, " ".join(words[start:end])) for key, start, end in merged]

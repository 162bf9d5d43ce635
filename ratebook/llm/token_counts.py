"""Count the tokens of a unigram tokenizer without materializing them.

Aho-Corasick finds every vocabulary piece in a text. The Viterbi recursion then tracks only the
best score and its token count at each position, so no lattice or backtracking is needed.

The rules match the unigram model in the `tokenizers` library. Ties between paths to a position
go to the path with the longest last piece. A character that is not itself a piece may be treated
as unknown, scoring ten below the minimum score. With byte fallback it counts as one token per
UTF-8 byte; otherwise a run of unknown characters is one token. SentencePiece follows the same
rules but sums scores in single precision, so rounding can make its results differ.

Null text has zero tokens. Rows are counted without a shuffle; duplicate rows and ids are kept.
"""

import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ratebook.llm.batches import TextBatchFn, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# Cap the vocabulary size because it is shipped to every task.
MAX_PIECES = 1_000_000

_UNKNOWN_PENALTY = 10.0
_SPACE = "▁"
_WORD_RE = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A unigram tokenizer's non-special piece `scores`, byte fallback flag and text normalizer."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str

    def __post_init__(self) -> None:
        if not 0 < len(self.scores) <= MAX_PIECES:
            raise ValueError(f"a vocabulary needs 1 to {MAX_PIECES} pieces")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model's pieces, scores and normalizer, by default from TOKENIZER_DIR.

    The scores are interpreted as unigram scores regardless of how the model was trained.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = SentencePieceProcessor(model_proto=model_path.read_bytes())
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = (
        i for i in piece_ids if not any(is_special(i) for is_special in special_checks)
    )
    return Vocabulary(
        scores={model.id_to_piece(i): model.get_score(i) for i in regular_ids},
        byte_fallback=any(map(model.is_byte, piece_ids)),
        normalize=lambda text: model.normalize(text),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row, excluding BOS and EOS tokens."""
    return docs.select(
        "doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens")
    )


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a column with the number of tokens in `text`."""
    return map_texts(text, lambda: _make_token_counter(vocabulary), "bigint")


def _make_token_counter(vocabulary: Vocabulary) -> TextBatchFn:
    """Build a batch token counter.

    If no piece spans two words, each word's best path is independent, so counts are cached by word.
    """
    count = _make_viterbi_counter(vocabulary)
    cached_count = lru_cache(_WORD_CACHE_SIZE)(count)
    can_split_words = all(map(_WORD_RE.fullmatch, vocabulary.scores)) and (
        vocabulary.byte_fallback or _SPACE in vocabulary.scores
    )

    def count_text(text: str) -> int:
        normalized = vocabulary.normalize(text)
        words = _WORD_RE.findall(normalized) if can_split_words else [normalized]
        if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
            return sum(map(cached_count, words))
        return sum(
            cached_count(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else count(word)
            for word in words
        )

    return lambda texts: list(map(count_text, texts))


def _make_viterbi_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    piece_scores = vocabulary.scores
    byte_fallback = vocabulary.byte_fallback
    automaton = ahocorasick.Automaton()
    for piece, score in piece_scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown_score = min(piece_scores.values()) - _UNKNOWN_PENALTY
    buffer_size = max(map(len, piece_scores)) + 1
    no_path = (float("-inf"), 0, 0, False)
    no_match = (-1, None)

    def count(text: str) -> int:
        # A path is (score, last piece length, token count, ends with unknown), so tuple comparison
        # implements the tie-break. `paths` is a ring buffer of the last `buffer_size` positions.
        best = (0.0, 0, 0, False)
        paths = [best] * buffer_size
        matches = automaton.iter(text)
        match_end, piece = next(matches, no_match)
        for end, character in enumerate(text):
            if character in piece_scores:
                best = no_path
            else:
                added_tokens = len(character.encode()) if byte_fallback else not best[3]
                best = (best[0] + unknown_score, 1, best[2] + added_tokens, True)
            while match_end == end:
                length, score = piece
                previous = paths[(end - length) % buffer_size]
                if (
                    path := (previous[0] + score, length, previous[2] + 1, False)
                ) > best:
                    best = path
                match_end, piece = next(matches, no_match)
            paths[end % buffer_size] = best
        return best[2]

    return count

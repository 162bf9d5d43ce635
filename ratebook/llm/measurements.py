"""Document-level text metrics, computed per row in the JVM without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.llm.columns import WORD_PATTERN, array_sum, bind_once, split_words

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_INVALID_CHAR_PATTERN = r"[\x00-\x08\x0E-\x1F\x{FFFD}]"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦]\s"
_ELLIPSES = ("...", "…")
_SENTENCE_TERMINATORS = (".", "!", "?", '"', "”", "。")


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of bigint counts for non-null `text`. All counts are 0 for an empty string.

    Words are split on ASCII whitespace. Lines are split on line feeds and are counted only if they
    contain a word.

    - `n_words`, `n_distinct_words`, `word_chars`: word counts and total code points in words
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence
    - `n_symbols`, `n_capitals`, `n_digits`, `n_broken_chars`: character counts by class
    - `n_lines`, `n_bullet_lines`, `n_ellipsis_lines`: total, bulleted and ellipsis-terminated lines
    - `n_sentence_lines`: lines that end with a sentence terminator
    - `n_dup_lines`, `dup_line_chars`: duplicates of an earlier line, and their total code points
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        distinct_lines = F.array_distinct(lines)
        metrics = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": _total_length(words),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_symbols": count_matches(_SYMBOL_PATTERN),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_broken_chars": count_matches(_INVALID_CHAR_PATTERN),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": _count_lines_ending_with(lines, _ELLIPSES),
            "n_sentence_lines": _count_lines_ending_with(lines, _SENTENCE_TERMINATORS),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            lines, lambda bound_lines: build_metrics(words, bound_lines)
        ),
    )


def _total_length(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _count_lines_ending_with(lines: Column, suffixes: tuple[str, ...]) -> Column:
    def has_suffix(line: Column) -> Column:
        return F.greatest(*(line.endswith(suffix) for suffix in suffixes))

    return F.size(
        F.filter(
            F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\r"))), has_suffix
        )
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are compared by 64-bit hash and are sorted only if the text contains a duplicate.
    """
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_ngrams)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram.hash == prev_ngram.hash) | (ngram.hash == next_ngram.hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(duplicate_starts, non_overlapping_length))

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(F.size(F.array_distinct(hashes)) < n_ngrams, n_covered).otherwise(
            0
        )

    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(n_ngrams > 1, bind_once(hashes, count_repeated_words)).otherwise(0)

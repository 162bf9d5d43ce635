"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally and that input columns could collide with.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "row",
        "size",
        "digest",
        "number",
        "leader",
        "repeat",
        "set",
        "spans",
        "cleaned",
    ),
    *(
        "measured",
        "failure_bits",
        "kept",
        "features",
        "score",
        "leaf",
        "tokens",
        "identity",
    ),
    *(
        "epoch",
        "domain",
        "n_tokens",
        "item_key",
        "offset",
        "passage",
        "place",
        "part",
        "turns",
    ),
    *("perspective", "payload", "original", "refers_to", "count", "dotted.name"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "é\xa0😀\u2028İ",
    "\ufeffmark",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words from consonant-vowel syllables. Duplicates are rare."""
    choice = random.Random(seed).choice
    return [
        "".join(choice("klmnprst") + choice("aeiou") for _ in range(3))
        for _ in range(n_words)
    ]


def generate_sentence(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words)) + "."


def replaced(words: list[str], positions: Iterable[int], tag: object = "") -> str:
    """Join `words` into a text, substituting a new word at each of `positions`."""
    position_set = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in position_set else word for i, word in enumerate(words)
    )


def generate_fuzz_texts(
    fragments: list[str], count: int, max_fragments: int = 14
) -> list[str]:
    """Generate random concatenations of `fragments` to exercise the boundaries between them."""
    rng = random.Random(0)
    sizes = (rng.randint(1, max_fragments) for _ in range(count))
    return ["".join(rng.choices(fragments, k=size)) for size in sizes]


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a documents DataFrame.

    Each row is either a bare text, whose index becomes its `doc_id`, or a
    `(doc_id, text[, lang, source])` tuple.
    """
    records = []
    for index, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (index, row)
        n_chars = None if text is None else len(text)
        records.append((doc_id, text, *(metadata or ("en", "site")), n_chars))
    return make_df(spark, records, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))

"""Test token counts against the `tokenizers` and `sentencepiece` libraries."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from ratebook.llm import queries
from ratebook.llm.token_counts import (
    DEFAULT_MODEL,
    Vocabulary,
    count_tokens,
    load_vocabulary,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_sentence,
    with_conflicting_columns,
)

# Appending these bytes to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def reference_token_counts(vocabulary, texts):
    fallback_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    model = Unigram(
        [("<unk>", 0.0), *fallback_pieces, *vocabulary.scores.items()],
        0,
        bool(fallback_pieces),
    )
    return [len(model.tokenize(vocabulary.normalize(text or ""))) for text in texts]


def count(spark, vocabulary, texts):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), vocabulary
    )
    return [n_tokens for _, n_tokens in sorted(counts_df.collect())]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}

    assert count(spark, Vocabulary(scores), ["abcd"]) == [3]


@pytest.mark.parametrize(
    ("byte_fallback", "spans_words"), [(False, False), (False, True), (True, False)]
)
def test_counts_match_reference_with_tied_scores_and_missing_pieces(
    spark, byte_fallback, spans_words
):
    rng = random.Random(0)
    pieces = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product("▁abé", repeat=size)
    ]
    eligible_pieces = [
        piece for piece in pieces if spans_words or "▁" not in piece.lstrip("▁")
    ]
    sampled_pieces = ["▁", *rng.sample(eligible_pieces, len(eligible_pieces) // 2)]
    scores = {piece: -rng.randint(1, 3) / 2 for piece in sampled_pieces}
    vocabulary = Vocabulary(scores, byte_fallback)
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(["▁", "a", "a", "b", "é", "😀"], 3000, 40)
        + ["abé" * 50_000]
    )

    assert count(spark, vocabulary, texts) == reference_token_counts(vocabulary, texts)


def test_document_tokens_query_matches_tokenizers_library(spark, small_data):
    rows = sorted(queries.read_table(spark, small_data, "documents").collect())

    counts = sorted(queries.document_tokens(spark, small_data).collect())

    expected = reference_token_counts(load_vocabulary(), [row.text for row in rows])
    assert counts == [
        (row.doc_id, n_tokens) for row, n_tokens in zip(rows, expected, strict=True)
    ]


def test_counts_match_sentencepiece_for_unigram_model_file(spark, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = (
        [generate_sentence(seed, seed) for seed in range(1, 60)]
        + EDGE_CASE_TEXTS[1:]
        + ["<s>", "<0x0A>"]
    )

    counts = count(spark, load_vocabulary(str(model_path)), texts)

    assert counts == list(
        map(len, SentencePieceProcessor(model_file=str(model_path)).encode(texts))
    )


def test_duplicate_rows_and_null_ids_are_counted_separately(spark):
    docs_df = documents(spark, [(None, "aa"), (1, "a"), (1, "a")])

    assert to_multiset(count_tokens(docs_df, Vocabulary({"a": -1.0}))) == to_multiset(
        [(None, 2), (1, 1), (1, 1)]
    )

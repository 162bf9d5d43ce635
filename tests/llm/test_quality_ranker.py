"""Tests for the Bradley-Terry quality model on simulated preferences and held-out labels."""

import zlib
from statistics import mean

import numpy as np

from ratebook.llm import queries
from ratebook.llm.quality_ranker import TrainingConfig, fit_weights, score_quality
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentence,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -0.01, 0.0])
    feature_diffs = rng.normal(size=(50_000, 3)) * [1, 100, 0]
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))

    weights = fit_weights(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), ridge=1e-6
    )

    np.testing.assert_allclose(weights, true_weights, rtol=0.05)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = dict(
        queries.read_table(spark, medium_data, "labels")["doc_id", "quality"].collect()
    )
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    make_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    scores = sorted(queries.quality_scores(spark, medium_data).collect())

    assert scores == sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in held_out_rows
                if labels[row.doc_id] == label
            )
            > 0.9
        )


def test_ranks_by_explicit_preferences_with_quantile_threshold(spark):
    # The low-quality texts are synthetic.
    docs_df = documents(
        spark, ["#" * (3 * n) + generate_sentence(0, 50) for n in range(20)]
    )
    pairs = [(n, n + 2) for n in range(18)] + [(None, 1), (3, 99)]
    preferences_df = make_df(spark, pairs, "winner bigint, loser bigint")

    scores = sorted(
        score_quality(
            docs_df, None, preferences_df, TrainingConfig(drop_share=0.25)
        ).collect()
    )

    assert [row.score for row in scores] == sorted(
        {row.score for row in scores}, reverse=True
    )
    assert [row.predicted for row in scores] == [1] * 15 + [0] * 5


def test_edge_case_scores_depend_only_on_text(spark):
    # The low-quality text is synthetic.
    good_text = generate_sentence(0, 50)
    bad_text = generate_sentence(1, 50).replace(" ", "$$$ ")
    rows = [
        *EDGE_CASE_TEXTS,
        (20, good_text),
        (20, good_text),
        (21, bad_text),
        (None, good_text, None, None),
        (22, bad_text),
    ]
    rows += [(23, generate_sentence(2, 30_000))]
    labels = [(20, 1), (20, 1), (21, 0), (22, None), (None, 0), (99, 1)]

    scores = score_quality(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
    ).collect()

    score_by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert (
        score_by_id[0] == score_by_id[1]
        and score_by_id[None]
        == score_by_id[20]
        >= 0.7
        > score_by_id[21]
        == score_by_id[22]
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    scores_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, [], LABELS_SCHEMA)
    )

    assert [row.predicted for row in scores_df.collect()] == [1] * len(EDGE_CASE_TEXTS)

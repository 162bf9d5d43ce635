"""Document quality scoring with a Bradley-Terry model.

The probability that one document is preferred to another is the logistic function of the difference
of their strengths, and strength is linear in the text features. The weights are therefore fitted
with a logistic loss on the feature differences of preference pairs. Strengths only rank documents;
the keep/drop threshold is a quantile of the strengths of the whole corpus.

Null text is scored as an empty string. Every row is scored, including duplicate rows and ids; a
null id has no label. Null labels, and labels or preferences with no matching document, are ignored.
Preferences are deduplicated. Without training data, all documents tie and all are kept.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.columns import array_sum, bind_once, text_or_empty
from ratebook.llm.measurements import compute_text_metrics
from ratebook.operators.joins import skew_aware_join
from ratebook.sources.scratch import materialize

# Smoothing terms added to the denominators, so very short texts do not produce extreme ratios.
_PRIOR_WORDS = 10
_PRIOR_CHARS = 50
_PRIOR_LINES = 2

FEATURES = {
    "length": lambda m: F.log1p(m.n_words),
    "word_length": lambda m: F.log(
        (m.word_chars + _PRIOR_CHARS) / (m.n_words + _PRIOR_WORDS)
    ),
    "vocabulary": lambda m: F.log(m.n_distinct_words + 2) / F.log(m.n_words + 2),
    "repeated_passages": lambda m: m.n_repeat_words / (m.n_words + _PRIOR_WORDS),
    "symbols": lambda m: F.sqrt(m.n_symbols / (m.word_chars + _PRIOR_CHARS)),
    "capitals": lambda m: m.n_capitals / (m.word_chars + _PRIOR_CHARS),
    "digits": lambda m: m.n_digits / (m.word_chars + _PRIOR_CHARS),
    "broken_characters": lambda m: F.sqrt(
        m.n_broken_chars / (m.word_chars + _PRIOR_CHARS)
    ),
    "repeated_lines": lambda m: m.n_dup_lines / (m.n_lines + _PRIOR_LINES),
    "bullet_lines": lambda m: m.n_bullet_lines / (m.n_lines + _PRIOR_LINES),
    "ellipsis_lines": lambda m: m.n_ellipsis_lines / (m.n_lines + _PRIOR_LINES),
    "open_lines": lambda m: (m.n_lines - m.n_sentence_lines)
    / (m.n_lines + _PRIOR_LINES),
}

# Histogram bins between the minimum and maximum strength. Quantiles are exact at this resolution.
_SCORE_BINS = 10_000
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the model and choosing its threshold.

    Attributes:
        max_pairs: Maximum size of the seeded sample of preference pairs used to fit the weights.
        ridge: L2 penalty on the weights of the standardized features.
        drop_share: Quantile below which documents are dropped; ties at the threshold are kept.
            If None, use the quantile that best matches the labels.
        keep_score: Score assigned to documents at that quantile.
    """

    max_pairs: int = 100_000
    ridge: float = 1e-4
    drop_share: float | None = None
    keep_score: float = 0.7
    seed: int = 0


def score_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 to keep) and `strength` for each row.

    Args:
        labels: `doc_id` and `quality` (1 or 0). Pass training labels only, not held-out ones.
        preferences: `winner` and `loser` document ids. Sampled from the labels by default.
    """
    if labels is None and (preferences is None or config.drop_share is None):
        raise ValueError("without labels, give both preferences and a drop_share")
    features = materialize(extract_features(docs), "features")
    if preferences is None:
        preferences = build_preference_pairs(labels, seed=config.seed)
    weights = fit_weights(
        _compute_feature_differences(features, _sample_pairs(preferences, config)),
        config.ridge,
    )
    terms = F.zip_with(
        "features", F.lit(weights.tolist()), lambda value, weight: value * weight
    )
    strengths = features.select("doc_id", array_sum(terms, "double").alias("strength"))

    margin = F.col("strength") - _compute_threshold(
        strengths, labels, config.drop_share
    )
    # Compress large margins; otherwise their scores would all round to 1 and lose their ranking.
    log_odds = F.asinh(margin) + math.log(config.keep_score / (1 - config.keep_score))
    score = 1 / (1 + F.exp(-log_odds))
    predicted = (score >= config.keep_score).cast("int").alias("predicted")
    return strengths.select("doc_id", score.alias("score"), predicted, "strength")


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a `features` array computed solely from the document's full text."""

    def build_feature_vector(metrics: Column) -> Column:
        return F.array(*(feature(metrics) for feature in FEATURES.values()))

    return docs.select(
        "doc_id",
        bind_once(compute_text_metrics(text_or_empty()), build_feature_vector).alias(
            "features"
        ),
    )


def build_preference_pairs(
    labels: DataFrame, n_rounds: int = 16, seed: int = 0
) -> DataFrame:
    """Sample random pairs of a positive `winner` and a negative `loser`.

    Each round hashes the labeled documents into as many buckets as the minority class has documents,
    and each bucket yields at most one pair. The output size is linear in the number of labels.
    """
    is_positive = F.col("quality") == 1
    is_negative = F.col("quality") == 0
    n_buckets = max(
        1, min(labels.agg(F.count_if(is_positive), F.count_if(is_negative)).first())
    )
    round_id = F.explode(F.sequence(F.lit(1), F.lit(n_rounds))).alias("deal")
    row_hash = F.xxhash64(F.lit(seed), "deal", "doc_id")
    return (
        labels.select("doc_id", "quality", round_id)
        .groupBy("deal", F.pmod(row_hash, F.lit(n_buckets)))
        .agg(
            F.min_by("doc_id", F.when(is_positive, row_hash)).alias("winner"),
            F.min_by("doc_id", F.when(is_negative, row_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_weights(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the mean logistic loss on winner-minus-loser feature rows using Newton's method."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scale = np.sqrt((differences**2).mean(axis=0))
    scale[scale == 0] = 1
    standardized = differences / scale
    for _ in range(_NEWTON_STEPS):
        p_misranked = np.exp(-np.logaddexp(0, standardized @ weights))
        gradient = ridge * weights - standardized.T @ p_misranked / len(standardized)
        hessian = (
            (standardized.T * (p_misranked * (1 - p_misranked)))
            @ standardized
            / len(standardized)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def _sample_pairs(preferences: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample up to `max_pairs` distinct pairs, prefiltering by hash so the limit collects few rows."""
    pairs = materialize(preferences.select("winner", "loser").distinct(), "preferences")
    sample_key = F.pmod(
        F.xxhash64(F.lit(config.seed), *pairs.columns), F.lit(max(1, pairs.count()))
    )
    prefiltered = pairs.filter(sample_key < config.max_pairs).orderBy(
        sample_key, *pairs.columns
    )
    return materialize(prefiltered.limit(config.max_pairs), "sample")


def _compute_feature_differences(features: DataFrame, sample: DataFrame) -> np.ndarray:
    """Return winner-minus-loser features per pair. Duplicate ids use their minimum feature vector."""
    ids = F.broadcast(
        sample.select(F.explode(F.array(*sample.columns)).alias("doc_id"))
    )
    deduped_features = (
        features.join(ids, "doc_id", "semi").groupBy("doc_id").agg(F.min("features"))
    )
    pairs = sample
    for side in sample.columns:
        pairs = pairs.join(deduped_features.toDF(side, f"{side}_features"), side)
    difference = F.zip_with(
        "winner_features", "loser_features", lambda winner, loser: winner - loser
    )
    arrow_table = pairs.select(
        *sample.columns, difference.alias("difference")
    ).toArrow()
    sorted_differences = arrow_table.sort_by(
        [(side, "ascending") for side in sample.columns]
    )["difference"]
    return (
        sorted_differences.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )


def _compute_threshold(
    strengths: DataFrame, labels: DataFrame | None, drop_share: float | None
) -> float:
    """Compute the strength at the `drop_share` quantile from a histogram of all documents."""
    min_strength, max_strength = strengths.agg(
        F.min("strength"), F.max("strength")
    ).first()
    if min_strength is None:
        return 0.0
    bin_width = (max_strength - min_strength) / _SCORE_BINS or 1.0
    bin_index = F.round((F.col("strength") - min_strength) / bin_width).cast("int")
    binned = strengths.select(F.col("doc_id").cast("long"), bin_index.alias("grade"))
    counts = _aggregate_by_bin(binned, F.count("*"))
    shares_below = (counts.cumsum() - counts) / counts.sum()
    if drop_share is None:
        drop_share = shares_below[_find_best_threshold_bin(binned, labels)]
    actual_drop_share = shares_below[shares_below <= drop_share].max()
    return min_strength + bin_width * (
        float(np.flatnonzero(shares_below == actual_drop_share).mean()) - 0.5
    )


def _find_best_threshold_bin(binned: DataFrame, labels: DataFrame) -> int:
    """Find the bin below which negative labels most outnumber positives; on a tie, the middle one."""
    net_negatives = F.count_if(F.col("quality") == 0) - F.count_if(
        F.col("quality") == 1
    )
    votes = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        net_negatives.alias("votes")
    )
    votes_per_bin = _aggregate_by_bin(
        skew_aware_join(binned, votes, ["doc_id"]), F.sum("votes")
    )
    gains = votes_per_bin.cumsum() - votes_per_bin
    best_bins = np.flatnonzero(gains == gains.max())
    return int(best_bins[len(best_bins) // 2]) if gains.max() > 0 else 0


def _aggregate_by_bin(binned: DataFrame, agg_expr: Column) -> np.ndarray:
    totals = np.zeros(_SCORE_BINS + 1, np.int64)
    for bin_index, value in binned.groupBy("grade").agg(agg_expr).collect():
        totals[bin_index] = value
    return totals

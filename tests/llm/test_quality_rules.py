"""Tests for quality metrics against a pure-Python reference, and for policies and ablations."""

import re
from collections import Counter

import pytest

from ratebook.llm import queries
from ratebook.llm import quality_rules as rules
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(
        ["a ", "a ", "a\n", "b ", "#|", "\r\n", " \n", "😀\t"], 200, 60
    )
    texts += [
        "x " * 8,
        "x " * 9,
        generate_sentence(0, 30_000) + " " + generate_sentence(0, 500),
    ]

    metrics_df = rules.build_quality_metrics(
        with_conflicting_columns(documents(spark, texts))
    )

    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert to_multiset(metrics_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        expected
    )


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    texts = dict(
        queries.read_table(spark, small_data, "documents")["doc_id", "text"].collect()
    )

    results = queries.rule_verdicts(spark, small_data).collect()

    assert len(results) == len(texts)
    for row in results:
        assert tuple(row[1:6]) == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert 0.7 < sum(row.kept for row in results) / len(results) < 0.95


def test_each_rule_flags_violating_text(spark):
    # The low-quality texts are synthetic.
    words = generate_words(1, 60)
    passage = " ".join(generate_words(2, 15))
    lines = [generate_sentence(seed, 6) for seed in range(10, 20)]
    expected_failures = {
        generate_sentence(0, 20): "",
        generate_sentence(0, 19): "too_short",
        f"{passage} {generate_sentence(3, 69)} {passage} end.": "",
        f"{passage} {generate_sentence(3, 68)} {passage} end.": "repeated_passages",
        "## ".join(words) + ".": "symbols",
        generate_sentence(0, 30).upper(): "shouting",
        generate_sentence(0, 30).replace("a", "\ufffd"): "broken_characters",
        " ".join(word[:2] for word in words) + ".": "short_words",
        " ".join(word * 2 for word in words) + ".": "long_words",
        " ".join(map(str, range(1000, 1030))) + ".": "mostly_digits",
        "\nOk.\n".join(lines): "repeated_lines",
        "\n".join(f" - {line}" for line in lines): "bullet_lines",
        ".. \r\n".join(lines): "ellipsis_lines",
        " ".join(words): "few_sentences",
        "again. " * 30: "repeated_passages,small_vocabulary",
    }

    result_df = rules.apply_policy(
        rules.build_quality_metrics(documents(spark, expected_failures))
    ).orderBy("doc_id")

    assert [row.failed_rules for row in result_df.collect()] == list(
        expected_failures.values()
    )


def test_policies_and_ablations_run_from_stored_bitmask(spark):
    failures = [[], ["symbols"], ["symbols"], ["symbols", "too_short"], ["long_words"]]
    failures += [["long_words", "bullet_lines"]]
    rows = [(rules.build_rule_mask(rule_names), 10) for rule_names in failures]
    metrics_df = make_df(spark, rows, "failure_bits bigint, n_words bigint")

    def collect_kept_flags(policy):
        return [
            int(row.kept) for row in rules.apply_policy(metrics_df, policy).collect()
        ]

    assert collect_kept_flags(rules.BASE_POLICY) == [1, 1, 1, 0, 1, 1]
    assert collect_kept_flags(rules.CURRENT_POLICY) == [1, 0, 0, 0, 1, 0]
    ablation = {
        row.rule: tuple(row[1:])
        for row in rules.compute_rule_ablation(metrics_df).collect()
    }
    assert ablation.keys() == rules.RULES.keys()
    assert ablation["symbols"] == (3, 2, 20, "", "too_short")
    assert ablation["too_short"] == (1, 0, 0, "symbols", "symbols")
    assert ablation["long_words"] == (2, 1, 10, "", "bullet_lines")
    assert ablation["shouting"] == (0, 0, 0, "", "")


def test_drop_rejected_preserves_columns_and_duplicates(spark):
    valid_rows = [
        (None, generate_sentence(0, 30), None, None),
        (1, generate_sentence(1, 30)),
        (1, generate_sentence(1, 30)),
    ]

    filtered_df = rules.drop_rejected(
        with_conflicting_columns(documents(spark, valid_rows + EDGE_CASE_TEXTS))
    )

    assert to_multiset(filtered_df) == to_multiset(
        with_conflicting_columns(documents(spark, valid_rows))
    )


def test_ablation_is_empty_for_empty_corpus(spark):
    assert rules.compute_rule_ablation(
        rules.build_quality_metrics(documents(spark, []))
    ).isEmpty()


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_dull"):
        rules.QualityPolicy(3, fatal=("too_dull",))

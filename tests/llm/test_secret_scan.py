"""Test the secret scanner against a regex reference and check its randomness tests' error rates.

All credentials in this module are fake.
"""

import hashlib
import random
import re
from statistics import mean, pstdev

from pyspark.sql import functions as F

from ratebook.llm import queries, secret_scan
from ratebook.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    select_benjamini_hochberg,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    with_conflicting_columns,
)

KINDS = ["assign", "access", "hex"]
WORDS = "get set user account manager factory index buffer request handler config value".split()


def match_patterns(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assign_pattern}", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (KINDS[rule_index], start, end) for start, rule_index, end in sorted(matches)
    ]


def generate_random_tokens(encoding, length, count):
    choices = random.Random(length).choices
    return [
        "".join(choices("".join(ENCODINGS[encoding]), k=length)) for _ in range(count)
    ]


def scan_secrets(spark, texts):
    spans_df = secret_scan.scan_for_secrets(
        with_conflicting_columns(documents(spark, texts))
    )
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def detection_rate(spark, texts):
    return mean(
        any(kind not in KINDS for kind, *_ in spans)
        for spans in scan_secrets(spark, texts)
    )


def test_pattern_spans_match_regex_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["token=", "0123abcd", "0123abcd", "ABCDEFG", "x.y/", "9"]
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(fragments, 1000)
        + ["token=secret: abcdefghijklmnop"]
    )
    texts += ["é0123456789abcdef" * 20_000]

    pattern_spans = [
        [span for span in spans if span[0] in KINDS]
        for spans in scan_secrets(spark, texts)
    ]

    assert pattern_spans == list(map(match_patterns, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(KINDS)


def test_secrets_query_reports_pattern_spans_and_ignores_plain_words(
    spark, medium_data
):
    texts = dict(
        queries.read_table(spark, medium_data, "documents")["doc_id", "text"].collect()
    )

    report = queries.secrets(spark, medium_data).collect()

    assert len(report) == len(texts)
    for doc_id, *counts, digest, all_spans in report:
        expected = match_patterns(texts[doc_id])
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [sum(span[0] == kind for span in expected) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(all_spans.split(",")) and bool(
            all_spans
        ) == bool(expected)


def test_z_scores_of_random_strings_are_standard_normal(spark):
    rows = [
        (encoding, token)
        for encoding in ENCODINGS
        for token in generate_random_tokens(encoding, 300, 150)
    ]
    tokens_df = make_df(spark, rows, "name string, token string")

    results = tokens_df.select(
        "name", run_randomness_tests(F.col("token")).alias("tests")
    ).collect()

    assert all(encoding == stats.encoding for encoding, stats in results)
    for statistic in ("uniformity", "runs", "serial"):
        z_scores = [stats[statistic] for _, stats in results]
        assert abs(mean(z_scores)) < 0.15 and 0.85 < pstdev(z_scores) < 1.15


def test_each_randomness_test_detects_its_target_pattern(spark):
    cases = [
        "a1" * 16,
        "7302958146" * 2 + "ebfdac" * 2,
        "0123456789abcdef" * 2,
        "a+b_",
        "",
        None,
    ]
    tokens_df = make_df(spark, [(token,) for token in cases], "token string")

    results = [
        row[0]
        for row in tokens_df.select(run_randomness_tests(F.col("token"))).collect()
    ]
    few_symbols, two_runs, sequential, *untestable = results

    assert few_symbols.uniformity > 3 and two_runs.runs > 3 and sequential.serial > 3
    assert max(few_symbols.p_random, two_runs.p_random, sequential.p_random) < 0.002
    assert untestable == [None] * 3


def test_detection_rate_increases_with_key_length(spark):
    def make_texts(length):
        return [
            f"key {token}."
            for encoding in ENCODINGS
            for token in generate_random_tokens(encoding, length, 60)
        ]

    assert (
        0.7
        < detection_rate(spark, make_texts(20))
        < detection_rate(spark, make_texts(40))
        > 0.97
    )


def test_false_positive_rate_is_low_for_identifiers_and_paths(spark):
    sample = random.Random(0).sample
    word_lists = [sample(WORDS, 4) for _ in range(200)]
    texts = ["".join(map(str.title, words)) for words in word_lists]
    texts += [
        separator.join(words) + "2"
        for words in word_lists
        for separator in ("", "/", "_", "-")
    ]

    assert detection_rate(spark, texts) < 0.02


def test_benjamini_hochberg_applies_weighted_step_up_procedure(spark):
    expected_by_family = {
        ((0.04, 1),): [0.04],
        ((0.04, 1), (0.9, 1)): [],
        ((0.04, 9), (0.9, 1)): [0.04],
        ((0.045, 1), (0.04, 1)): [0.045, 0.04],
        (): [],
    }
    df = make_df(
        spark,
        [(list(family),) for family in expected_by_family],
        "own array<struct<p: double, w: int>>",
    )

    selected = select_benjamini_hochberg(
        F.col("own"), lambda x: x.p, lambda x: x.w, rate=0.05
    )["p"]

    assert [row[0] for row in df.select(selected).collect()] == list(
        expected_by_family.values()
    )


def test_redaction_changes_only_texts_with_secrets(spark):
    (key,) = generate_random_tokens("base64", 44, 1)
    input_rows = [(None, f"é {key} and passwd=0123456789abcdef0 too", None, None)] * 2
    expected_rows = [(None, "é [REDACTED] and [REDACTED] too", None, None)] * 2

    redacted_df = secret_scan.redact_secrets(
        with_conflicting_columns(documents(spark, input_rows + EDGE_CASE_TEXTS))
    )

    assert to_multiset(redacted_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows + EDGE_CASE_TEXTS))
    )

"""Tests for the anchor-based PII parsers against reference regexes. All PII here is synthetic."""

import hashlib
import re

from ratebook.llm import pii, queries
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    with_conflicting_columns,
)


def is_card(match):
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    checksum = sum(
        luhn_doubled[digit] if position % 2 else digit
        for position, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def match_patterns(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan_pii(spark, texts):
    spans_df = pii.scan_for_pii(with_conflicting_columns(documents(spark, texts)))
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_core_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "Z_",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "(",
        ")",
        "+",
        "+4",
        "😀",
        "٣",
        "\n",
    ]
    fragments += [
        "1",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "4111",
        "1111 ",
        "4111111111111111",
    ]
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(fragments, 20_000)

    core_spans = [
        [span for span in spans if span[0] in PATTERNS]
        for spans in scan_pii(spark, texts)
    ]

    assert core_spans == list(map(match_patterns, texts))
    assert {span[0] for spans in core_spans for span in spans} == set(PATTERNS)


def test_query_reports_core_spans_in_sample_corpus(spark, medium_data):
    texts = dict(
        queries.read_table(spark, medium_data, "documents")["doc_id", "text"].collect()
    )

    report = queries.personal_data(spark, medium_data).collect()

    assert len(report) == len(texts)
    for doc_id, *counts, digest, serialized_spans in report:
        expected = match_patterns(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert serialized_spans == ",".join(
            ":".join(map(str, span)) for span in expected
        )
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_detects_and_validates_pii_from_schemes_and_context_keywords(spark):
    cases = {
        "é jo [at] example [dot] org.": [
            ("disguised_email", "jo [at] example [dot] org")
        ],
        "meet (at) noon": [],
        "from 2001:db8::8a2e:7334, then": [("ipv6", "2001:db8::8a2e:7334")],
        "at 12:30:45 sharp": [],
        "<a href=tel:555-0100>": [("local_phone", "555-0100")],
        "Phone no. (020) 7946 0000.": [("local_phone", "(020) 7946 0000")],
        "hotel 5550100": [],
        "ftp://jo:pw@localhost/x": [("url_login", "jo:pw")],
        "https://example.org/a": [],
        "IBAN: GB82 WEST 1234 5698 7654 32 and": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "my SSN is 123-45-6789": [("social_security", "123-45-6789")],
        "SSN 666-45-6789": [],
        "Account number: 0012-345678.": [("account", "0012-345678")],
        "account 42": [],
        "at 12b Old Sample Street, left": [("street", "12b Old Sample Street")],
        "3 men crossed the street": [],
    }

    for (text, expected), spans in zip(
        cases.items(), scan_pii(spark, cases), strict=True
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected, text


def test_scans_long_texts_with_many_anchors_in_linear_time(spark):
    fragments = ["9", "a", "a@", "+1", "1:", "(at)", "://", "iban ", "tel ", " street"]
    texts = [fragment * 100_000 + " jo@example.org" for fragment in fragments] + [
        "9" * 9000 + ".1.1.1 a@b.c"
    ]

    assert [[span[0] for span in spans] for spans in scan_pii(spark, texts)] == [
        ["email"]
    ] * len(texts)


def test_redaction_changes_only_texts_with_pii(spark):
    input_rows = [(None, "😀 jo@example.org, +1 202 555 0100", None, None)] * 2
    expected_rows = [(None, "😀 [REDACTED], [REDACTED]", None, None)] * 2

    redacted_df = pii.redact_pii(
        with_conflicting_columns(documents(spark, input_rows + EDGE_CASE_TEXTS))
    )

    assert to_multiset(redacted_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows + EDGE_CASE_TEXTS))
    )

"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. The
parsers in `pii_parsers` run only at those anchors, so ordinary prose costs one automaton step per
character. Scanning does not require a shuffle.

Matches of the same kind are leftmost and non-overlapping, but different kinds may overlap. A match
that fails validation is discarded and its span is not rescanned. Null text has no matches. Each row
is scanned independently, including duplicate rows and rows with duplicate ids.
"""

from collections import defaultdict
from string import digits

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm import pii_parsers as parsers
from ratebook.llm import spans
from ratebook.llm.batches import TextBatchFn, map_texts

# Maps each PII kind to its parser and lowercase anchors. Spans are reported in this order.
PII_DETECTORS: dict[str, tuple[parsers.Parser, list[str]]] = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, [f"{digit}." for digit in digits]),
    "card": (parsers.card, list(digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in digits]),
    "disguised_email": (parsers.disguised_email, ["[at]", "(at)"]),
    "ipv6": (parsers.ipv6, [f"{digit}:" for digit in digits]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax"],
    ),
    "url_login": (parsers.url_login, ["://"]),
    "iban": (parsers.iban, ["iban"]),
    "social_security": (parsers.social_security, ["ssn", "social security"]),
    "account": (parsers.account, ["account", "acct", "routing", "passport"]),
    "street": (
        parsers.street,
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
    ),
}
CORE_PII_KINDS = ("email", "ip", "card", "phone")


def scan_for_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` for each row, with spans ordered by kind, then start offset."""
    return docs.select("doc_id", find_pii_spans(F.col("text")).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Return all rows of `docs` with PII replaced by placeholders. Null text stays null."""
    return spans.redact(docs, find_pii_spans(F.col("text")))


def find_pii_spans(text: Column) -> Column:
    """Return an array column of the PII spans found in `text`."""
    return map_texts(text, _make_scanner, spans.SPANS_SCHEMA)


def _make_scanner() -> TextBatchFn:
    detectors_by_anchor = defaultdict(list)
    for kind, (parse, anchors) in PII_DETECTORS.items():
        for anchor in anchors:
            detectors_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, detectors in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detectors))
    automaton.make_automaton()
    return lambda texts: [_scan_text(automaton, text) for text in texts]


def _scan_text(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    # Replace each non-ASCII code point with "?" to preserve offsets and exclude non-ASCII digits.
    ascii_text = text.encode("ascii", "replace").decode()
    cursors = dict.fromkeys(PII_DETECTORS, 0)
    spans_by_kind = defaultdict(list)
    for last_idx, (anchor_length, detectors) in automaton.iter(ascii_text.lower()):
        anchor_start = last_idx + 1 - anchor_length
        for kind, parse in detectors:
            if anchor_start >= cursors[kind] and (
                match := parse(ascii_text, anchor_start, last_idx + 1, cursors[kind])
            ):
                start, cursors[kind], is_valid = match
                if is_valid:
                    spans_by_kind[kind].append((kind, start, cursors[kind]))
    return [
        span
        for kind in PII_DETECTORS
        if kind in spans_by_kind
        for span in spans_by_kind[kind]
    ]

"""Secret detection using regexes and randomness tests, running in the JVM with no shuffle.

Regexes detect three kinds: `assign`, a value of twelve or more characters assigned to a name such
as "password"; `access`, a cloud access key id; and `hex`, a long run of hexadecimal digits. In
addition, every long run of encoding characters is a candidate token for the tests in `randomness`.
It becomes a `random_<encoding>` span if the tests do not reject it and it passes false discovery
rate control among the tokens of its document. Each document is its own family of hypotheses, so its
result does not depend on the rest of the corpus.

Null text has no secrets. Each row is scanned independently, including duplicate rows and ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm import spans
from ratebook.llm.columns import bind_once, array_cumsum, text_or_empty
from ratebook.llm.randomness import run_randomness_tests, select_benjamini_hochberg

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_ENCODING_CHAR_PATTERN = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class SecretScanConfig:
    """Thresholds for randomness-based secret detection.

    Attributes:
        min_length: Minimum token length; shorter tokens are not tested.
        miss_rate: Fraction of truly random strings that the tests may reject.
        false_discovery_rate: Expected fraction of false positives among a document's findings.
    """

    min_length: int = 20
    miss_rate: float = 0.002
    false_discovery_rate: float = 0.02


def scan_for_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return `doc_id` and `spans` per row. Spans are ordered by start, then kind; kinds may overlap."""
    secret_spans = F.explode(F.array(find_secret_spans(text_or_empty(), config)))
    return docs.select("doc_id", secret_spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Replace each secret in `docs` with a placeholder, keeping all rows. Null text stays null."""
    return spans.redact(docs, find_secret_spans(text_or_empty(), config))


def find_secret_spans(
    text: Column, config: SecretScanConfig = SecretScanConfig()
) -> Column:
    """Return the spans of the secrets in `text`, which must not be null."""

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    # Prefiltering on "=" or ":" is much cheaper than trying five keywords at every position.
    assignment_text = F.when(text.contains("=") | text.contains(":"), text).otherwise(
        ""
    )
    tokens = _find_regex_spans(
        text, f"{_ENCODING_CHAR_PATTERN}{{{config.min_length},}}", "random"
    )
    matches = F.concat(
        F.filter(
            _find_regex_spans(assignment_text, _ASSIGNMENT_PATTERN, "assign"),
            has_long_value,
        ),
        _find_regex_spans(text, _ACCESS_KEY_PATTERN, "access"),
        _find_regex_spans(text, _HEX_PATTERN, "hex"),
        _find_random_token_spans(tokens, config),
    )

    def with_sort_key(match: Column, index: Column) -> Column:
        span = match.dropFields("value")
        return F.struct(
            match.start.alias("start"), index.alias("place"), span.alias("span")
        )

    return F.sort_array(F.transform(matches, with_sort_key))["span"]


def _find_regex_spans(text: Column, pattern: str, kind: str) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from the gaps between them."""

    def build_span(value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            F.lit(kind).alias("kind"), start, end.alias("end"), value.alias("value")
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = F.when(
            F.size(values) > 0, array_cumsum(segment_lengths)
        ).otherwise(F.array())
        return F.zip_with(values, end_offsets, build_span)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_random_token_spans(tokens: Column, config: SecretScanConfig) -> Column:
    tested_tokens = F.transform(
        tokens,
        lambda token: token.withField("tests", run_randomness_tests(token.value)),
    )
    discoveries = select_benjamini_hochberg(
        F.filter(tested_tokens, lambda token: token.tests.isNotNull()),
        p_value=lambda token: token.tests.p_ordinary,
        weight=lambda token: token.end - token.start,
        rate=config.false_discovery_rate,
    )

    def label_with_encoding(token: Column) -> Column:
        kind = F.concat_ws("_", token.kind, token.tests.encoding)
        return token.withField("kind", kind).dropFields("tests")

    random_tokens = F.filter(
        discoveries, lambda token: token.tests.p_random >= config.miss_rate
    )
    return F.transform(random_tokens, label_with_encoding)

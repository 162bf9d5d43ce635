"""Rule-based quality filtering, with failures recorded as a bitmask per document.

Scanning the text is the expensive step, so it happens once: `build_quality_metrics` evaluates every
rule and stores one bit per failure alongside the text metrics. Policies and ablations then work on
the stored results. Several thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.

Null text is treated as empty: all its metrics are 0 and it fails only `too_short`. Every input row
produces one metrics row, even if its id is null or duplicated.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.columns import bind_once, text_or_empty
from ratebook.llm.measurements import compute_text_metrics

# Failure condition of each rule, given the text metrics. A rule's position determines its bit in
# stored bitmasks, so append new rules and changed thresholds at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 40 * m.word_chars,
    "broken_characters": lambda m: 100 * m.n_broken_chars > m.word_chars,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 10 * m.n_words,
    "mostly_digits": lambda m: 100 * m.n_digits > 50 * m.word_chars,
    "small_vocabulary": lambda m: m.n_distinct_words * m.n_distinct_words < m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "repeated_line_text": lambda m: 100 * m.dup_line_chars > 20 * m.word_chars,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "ellipsis_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "few_sentences": lambda m: 100 * m.n_sentence_lines < 12 * m.n_lines,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def build_rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask of the named rules."""
    return sum(RULE_BITS[name] for name in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := sorted({*self.fatal, *self.minor} - set(RULES)):
            raise ValueError(f"there are no rules called {unknown}")

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        fatal_bits = failure_bits.bitwiseAND(build_rule_mask(self.fatal))
        minor_bits = failure_bits.bitwiseAND(build_rule_mask(self.minor))
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbols",
        "shouting",
        "broken_characters",
        "small_vocabulary",
    ),
    minor=(
        "short_words",
        "long_words",
        "mostly_digits",
        "repeated_lines",
        "repeated_line_text",
        "bullet_lines",
        "ellipsis_lines",
        "few_sentences",
    ),
    tolerated=1,
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `failure_bits` and text metrics per document. Persist the result for reuse."""
    metrics_df = docs.select(
        "doc_id",
        F.explode(F.array(compute_text_metrics(text_or_empty()))).alias("measured"),
    )
    bits = _failure_bits(F.col("measured"))
    return metrics_df.select("doc_id", bits.alias("failure_bits"), "measured.*")


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag, `policy_version` and `failed_rules` to the quality metrics."""
    bits = F.col("failure_bits")
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": _failed_rule_names(bits),
        }
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Filter `docs` to the rows that pass `policy`, in a single pass without storing metrics."""
    return docs.filter(
        bind_once(
            bind_once(compute_text_metrics(text_or_empty()), _failure_bits),
            policy.keeps,
        )
    )


def compute_rule_ablation(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report the effect of removing each rule from `policy`. Empty input yields no rows.

    `n_failing` counts the documents that fail the rule. Removing it would keep `n_regained` more
    documents, containing `words_regained` words. `always_with` lists the other rules failed by every
    document that fails this one, and `ever_with` those failed by at least one such document.
    """
    counts_by_mask = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_bit_map = F.create_map(
        *(F.lit(part) for entry in RULE_BITS.items() for part in entry)
    )
    bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    other_bits = bits.bitwiseAND(F.bitwise_not(rule_bit))
    fails_rule = bits.bitwiseAND(rule_bit) != 0
    is_regained = policy.keeps(other_bits) & ~policy.keeps(bits)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts_by_mask.select("*", F.explode(rule_bit_map).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("n_failing"),
            sum_if("documents", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
            _failed_rule_names(F.bit_and(F.when(fails_rule, other_bits))).alias(
                "always_with"
            ),
            _failed_rule_names(F.bit_or(F.when(fails_rule, other_bits))).alias(
                "ever_with"
            ),
        )
    )


def _failure_bits(measured: Column) -> Column:
    bits = (
        F.when(predicate(measured), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    return reduce(Column.bitwiseOR, bits).cast("long")


def _failed_rule_names(bits: Column) -> Column:
    names = (F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items())
    return F.concat_ws(",", *names)

"""Queries that run each corpus operator with its production parameters on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import (
    chat_format,
    decontamination,
    jaccard_join,
    mixing,
    pii,
    quality_ranker,
    quality_rules,
    secret_scan,
    spans,
    token_counts,
    warc,
)
from ratebook.llm.shingles import SimilarityConfig
from ratebook.sources import scratch

# The corpus has no domain labels, so this config assigns them. Unlisted sources default to web.
MIXTURE_CONFIG = mixing.MixtureConfig(
    source_domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4", "src5", "src6"), "books"),
        **dict.fromkeys(("src7", "src8", "src9", "src10", "src11", "src12"), "forums"),
    },
    default_domain="web",
    domain_weights={"web": 50, "books": 30, "forums": 20},
    language_weights={"en": 4, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 6},
    max_epochs=2,
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized training mixture, with one row per document and epoch that uses it."""
    return mixing.mix(read_table(spark, sf_dir, "documents"), MIXTURE_CONFIG)


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the regex-detected ones."""
    findings = secret_scan.scan_for_secrets(read_table(spark, sf_dir, "documents"))
    return _build_span_report(findings, secret_scan.PATTERN_KINDS)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and links at 90% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_join.cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, min_percent=90)
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the four core kinds."""
    findings = pii.scan_for_pii(read_table(spark, sf_dir, "documents"))
    return _build_span_report(findings, pii.CORE_PII_KINDS)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contaminated documents, with one row per document and benchmark item it contains."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a quarter of the ids from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    scores = quality_ranker.score_quality(docs, labels.filter(~is_held_out))
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return chat_format.render_per_participant(
        read_table(spark, sf_dir, "conversations")
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's unigram tokens using the default vocabulary."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.load_vocabulary())


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space, then read them back as a page index."""
    archive_dir = scratch.create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.build_page_index(
        warc.read_archives(spark, archive_dir, keep_payloads=False)
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and results under the base and current policies."""
    results = quality_rules.apply_policy(
        _materialize_quality_metrics(spark, sf_dir)
    ).withColumn("base_failed", ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits")))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those regained by removing it."""
    return quality_rules.compute_rule_ablation(
        _materialize_quality_metrics(spark, sf_dir)
    )


def _materialize_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    return scratch.materialize(quality_rules.build_quality_metrics(docs), "ledger")


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    all_spans = F.col("spans")
    counts = {
        kind: F.size(spans.filter_by_kind(all_spans, kind)) for kind in base_kinds
    }
    return findings.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )

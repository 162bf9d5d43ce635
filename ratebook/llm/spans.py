"""Helpers for formatting, filtering and redacting arrays of text spans (`kind`, `start`, `end`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.columns import bind_once

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
PLACEHOLDER = "[REDACTED]"

# The decoder strips a leading byte-order mark, so prepend one to each segment to preserve its own.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of `kind:start:end`."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def redact(docs: DataFrame, spans: Column, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each span of `text` with `placeholder`, and update `n_chars` if present.

    Adjacent or overlapping spans are merged into one placeholder. Rows without spans are unchanged.
    """
    text = F.col("text")
    redacted_text = bind_once(
        spans,
        lambda doc_spans: F.when(
            F.size(doc_spans) > 0, _replace_spans(text, doc_spans, placeholder)
        ),
    )
    redacted_df = docs.select(
        F.struct("*").alias("row"), F.explode(F.array(redacted_text)).alias("cleaned")
    )
    updates = {"text": F.col("cleaned"), "n_chars": F.length("cleaned")}

    def update_column(name: str, dtype: str) -> Column:
        original = F.col("row")[name]
        return (
            F.coalesce(updates[name].cast(dtype), original)
            if name in updates
            else original
        )

    return redacted_df.select(
        *(update_column(name, dtype).alias(name) for name, dtype in docs.dtypes)
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between spans with `placeholder`.

    Starts and ends are sorted independently; a gap occurs wherever the next start is past an end.
    """
    last_gap_index = F.size(spans)
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")),
        F.array_append(F.sort_array(spans["start"]), F.length(text).cast("long")),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == last_gap_index)
    )

    def extract_segments(utf32_bytes: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment_bytes = utf32_bytes.substr(
                (4 * gap.start + 1).cast("int"), (4 * gap.length).cast("int")
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment_bytes), "UTF-32")

        return F.transform(retained_gaps, decode_segment)

    # Slice fixed-width UTF-32; in UTF-8, each substring would rescan from the start of the text.
    return F.array_join(
        bind_once(F.encode(text, "UTF-32"), extract_segments), placeholder
    )

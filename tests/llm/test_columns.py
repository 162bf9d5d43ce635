"""Tests for array cumulative sums and span redaction."""

from itertools import accumulate

from pyspark.sql import functions as F

from ratebook.llm import spans
from ratebook.llm.columns import array_cumsum
from tests.helpers import make_df


def test_array_cumsum_carries_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = make_df(spark, [(values,) for values in arrays], "values array<int>")

    cumsums = [row[0] for row in df.select(array_cumsum(F.col("values"))).collect()]

    assert cumsums == [list(accumulate(values)) for values in arrays]


def test_redaction_merges_spans_and_counts_code_points(spark):
    cases = {
        ("😀bcdefgh", ((1, 5), (2, 3), (5, 6))): "😀#gh",
        ("ab\ufeffde", ((4, 5), (0, 2))): "#\ufeffd#",
        ("whole", ((0, 5),)): "#",
    }
    rows = [
        (text, 99, [("kind", *span) for span in offsets]) for text, offsets in cases
    ]
    schema = f"text string, n_chars int, found {spans.SPANS_SCHEMA}"
    docs_df = make_df(spark, [*rows, ("clean", 99, []), (None, None, [])], schema)

    redacted_df = spans.redact(docs_df, F.col("found"), "#")

    assert redacted_df.dtypes == docs_df.dtypes
    assert [tuple(row[:2]) for row in redacted_df.collect()] == [
        *((text, len(text)) for text in cases.values()),
        ("clean", 99),
        (None, None),
    ]

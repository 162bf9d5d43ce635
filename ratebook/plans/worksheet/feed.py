"""Exploratory queries on the message feed, including joins and unions with the rate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.text import canonical_label
from ratebook.operators.joins import join_with_suffixes
from ratebook.operators.unions import stack, union_with_source_tag
from ratebook.schemas import RATES, RATE_KEY
from ratebook.sources.dataset import Dataset


def origin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's free-text origin and its canonical source system label, if any."""
    label = canonical_label("origin").alias("origin_label")
    return Dataset(spark, data_dir).feed.select("message_id", "origin", label)


def origin_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per lowercased origin, to help identify missing aliases."""
    by_spelling = Dataset(spark, data_dir).feed.groupBy(
        F.lower("origin").alias("spelling")
    )
    return by_spelling.agg(F.count("*").alias("deliveries"))


def rates_beside_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rates (`_x`) to feed messages (`_y`) on currency and date, using null-safe equality."""
    dataset = Dataset(spark, data_dir)
    return join_with_suffixes(
        dataset.rates, dataset.feed.select("message_id", *RATES.names), RATE_KEY
    )


def all_received_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rates from the rate table and the feed, keeping duplicates."""
    dataset = Dataset(spark, data_dir)
    return stack(dataset.rates, dataset.feed).select(*RATES.names)


def combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rates from the rate table and the feed, dropping duplicate rows."""
    return all_received_rates(spark, data_dir).distinct()


def rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rate table (`source` "1") and the feed (`source` "2"), keeping all columns."""
    dataset = Dataset(spark, data_dir)
    return union_with_source_tag(dataset.rates, dataset.feed)

"""Queries that train and apply each model over its full source table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.plans.models.breaks import find_breaks
from ratebook.plans.models.forecast import forecast_next_rates
from ratebook.plans.models.quote_errors import score_rows
from ratebook.plans.models.regimes import cluster_regimes, movement_features
from ratebook.plans.models.revision_risk import RevisionModel, build_revision_examples
from ratebook.sources import scratch
from ratebook.sources.dataset import Dataset


def next_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next rate for each currency."""
    return forecast_next_rates(Dataset(spark, data_dir).rates)


def currency_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's return features and cluster the currencies into four regimes."""
    return cluster_regimes(movement_features(Dataset(spark, data_dir).rates))


def revision_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 1, 1)
) -> DataFrame:
    """Train the revision model on observations before `cutoff` and score the remaining ones."""
    examples = build_revision_examples(Dataset(spark, data_dir).observations)
    is_training = F.col("data_timestamp") < cutoff
    model = RevisionModel.train(
        examples.filter(is_training), scratch.create_scratch_folder(spark, "revisions")
    )
    return model.score(examples.filter(~is_training))


def bad_quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vendor row with the probability that it is an error."""
    return score_rows(Dataset(spark, data_dir).rates)


def regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural breaks per currency, such as a broken peg or a new anchor currency."""
    return find_breaks(Dataset(spark, data_dir).rates)

"""Estimate how likely an observation is to be revised, to choose between append and merge loads.

This is a hierarchical credibility model. A group's risk is its observed revision rate, shrunk
towards its parent group's risk. The shrinkage strength is estimated per level from the
between-group variance, so a level with no signal leaves the risk unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.joins import skew_aware_join
from ratebook.schemas import OBSERVATION_KEY
from ratebook.sources import scratch

# Grouping keys for each level below the whole store, coarsest first. They use only ids and dates.
LEVELS = {
    "index": ("index_id",),
    "day_type": ("index_id", "on_weekend"),
    "series": ("index_id", "on_weekend", "granularity_item_id"),
}


def build_revision_examples(observations: DataFrame) -> DataFrame:
    """Label each dated observation as `revised` if its versions differ in value, including null."""
    non_null_count = F.count("data_value")
    is_revised = (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min("data_value") < F.max("data_value"))
    )
    dated_observations = observations.filter(F.col("data_timestamp").isNotNull())
    return dated_observations.groupBy(*OBSERVATION_KEY).agg(is_revised.alias("revised"))


@dataclass(frozen=True)
class RevisionModel:
    """A revision risk model persisted in `folder` as one Parquet table per level."""

    spark: SparkSession
    folder: str

    @classmethod
    def train(cls, examples: DataFrame, folder: str) -> RevisionModel:
        """Fit on `build_revision_examples` output and save to a `folder` with no existing model."""
        grouped_by_series = _with_day_type(examples).groupBy(*LEVELS["series"])
        counts = scratch.materialize(
            grouped_by_series.agg(
                F.count("*").alias("examples"), F.count_if("revised").alias("revised")
            ),
            "revision-counts",
        )
        model = cls(examples.sparkSession, folder)
        revision_rate = F.coalesce(F.sum("revised") / F.sum("examples"), F.lit(0.0))
        counts.agg(revision_rate.alias("risk")).write.parquet(f"{folder}/store")
        for depth, (level, keys) in enumerate(LEVELS.items()):
            group_stats = counts.groupBy(*keys).agg(
                F.sum("examples").alias("examples"), revision_rate.alias("share")
            )
            with_parent_risk = model._with_risk(group_stats, list(LEVELS)[:depth])
            _apply_shrinkage(with_parent_risk).select(*keys, "risk").write.parquet(
                f"{folder}/{level}"
            )
        return model

    def score(self, observations: DataFrame) -> DataFrame:
        """Add `risk` to each observation from its most specific group seen in training."""
        return self._with_risk(_with_day_type(observations), list(LEVELS)).drop(
            "on_weekend"
        )

    def _with_risk(self, df: DataFrame, levels: list[str]) -> DataFrame:
        baseline = (
            self.spark.read.schema("risk double")
            .parquet(f"{self.folder}/store")
            .first()
        )
        df = df.withColumn("risk", F.lit(baseline.risk))
        for level in levels:
            keys = LEVELS[level]
            reader = self.spark.read.schema(df.select(*keys, "risk").schema)
            level_risks = reader.parquet(f"{self.folder}/{level}").withColumnRenamed(
                "risk", "finer_risk"
            )
            df = skew_aware_join(df, level_risks, keys, "left")
            df = df.withColumn("risk", F.coalesce("finer_risk", "risk")).drop(
                "finer_risk"
            )
        return df


def _with_day_type(df: DataFrame) -> DataFrame:
    return df.withColumn("on_weekend", F.weekday("data_timestamp") >= 5)


def _apply_shrinkage(group_stats: DataFrame) -> DataFrame:
    """Blend each group's parent `risk` with its observed `share`, weighted by credibility.

    Sampling noise alone makes observed shares vary around the parent risk. The excess variance
    estimates the intraclass correlation, from 0 (independent) to 1 (identical within a group).
    """
    example_count = F.col("examples")
    parent_risk = F.col("risk")
    deviation = F.col("share") - F.col("risk")
    bernoulli_variance = parent_risk * (1 - parent_risk)
    overdispersion = F.try_divide(
        F.sum(example_count * deviation**2 - bernoulli_variance),
        F.sum((example_count - 1) * bernoulli_variance),
    )
    # Round so that Spark's floating-point summation order cannot change the model.
    correlation = min(
        max(round(group_stats.agg(overdispersion).first()[0] or 0.0, 8), 0.0), 1.0
    )
    credibility = (
        example_count * correlation / (example_count * correlation + (1 - correlation))
    )
    return group_stats.withColumn("risk", parent_risk + credibility * deviation)

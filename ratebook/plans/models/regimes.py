"""Cluster currencies into exchange rate regimes: pegged, managed, floating or collapsing."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.quotes import compute_daily_returns
from ratebook.sources import scratch

FEATURES = ("mean_abs_return", "flat_share", "falling_share")


def movement_features(rates: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each currency's mean absolute return and its shares of zero and negative returns."""
    log_return = F.col("log_return")
    return (
        compute_daily_returns(rates)
        .groupBy("iso_currency")
        .agg(
            F.count("*").alias("returns"),
            F.avg(F.abs(log_return)).alias("mean_abs_return"),
            F.avg((log_return == 0).cast("int")).alias("flat_share"),
            F.avg((log_return < 0).cast("int")).alias("falling_share"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_regimes(
    features: DataFrame, num_regimes: int = 4, num_restarts: int = 6
) -> DataFrame:
    """Add `regime`, a k-means cluster of the standardized `FEATURES`; 1 is the least volatile.

    K-means is sensitive to outlier currencies, so the best of `num_restarts` fits is used.
    """
    features = scratch.materialize(features, "movement-features")
    if features.isEmpty():
        return features.withColumn("regime", F.lit(None).cast("int"))
    standardized = _with_standardized_features(features)
    model = _fit_best_kmeans(standardized.select("point"), num_regimes, num_restarts)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    regime_by_cluster = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    regime = regime_by_cluster[F.col("prediction")].alias("regime")
    return model.transform(standardized).select(*features.columns, regime)


def _with_standardized_features(features: DataFrame) -> DataFrame:
    """Add `point`, the feature vector scaled to mean 0 and variance 1; constant features are 0."""
    moments = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_columns = {
        f"scaled_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="point")
    return assembler.transform(features.withColumns(scaled_columns))


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            featuresCol="point",
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=100,
        )
        return kmeans.fit(points)

    with ThreadPoolExecutor(num_restarts) as pool:
        models = pool.map(
            inheritable_thread_target(points.sparkSession)(fit), range(num_restarts)
        )
        return min(models, key=lambda model: model.summary.trainingCost)

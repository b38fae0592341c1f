"""Customer segmentation with k-means, as an alternative to quartile-based scoring."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.operators.scoring import METRICS

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 50

# Step counts for k-means|| initialization, tried in order until no cluster is empty.
_SEEDING_PASSES = (2, 8, 32)


def cluster_customers(
    metrics: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` to customers with complete metrics, numbered from 1 by ascending spend.

    The metrics are heavy-tailed and on different scales, so they are log-transformed and
    standardized first. Fewer clusters are returned only if there are too few distinct customers.
    """
    features_df = _with_features(metrics.dropna(subset=["customer_id", *METRICS]))
    if num_clusters == 1 or features_df.isEmpty():
        return features_df.select(*metrics.columns, F.lit(1).alias("cluster_no"))

    predictions = _fit_kmeans(features_df, num_clusters, seed).transform(features_df)
    means = (
        predictions.groupBy("prediction")
        .agg(F.avg(_log_transform("total_price")))
        .collect()
    )
    clusters_by_spend = [
        cluster for cluster, _ in sorted(means, key=lambda row: row[::-1])
    ]
    cluster_no = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*metrics.columns, cluster_no.alias("cluster_no"))


def _log_transform(metric: str) -> Column:
    return F.log1p(F.greatest(F.col(metric), F.lit(0)))


def _with_features(metrics: DataFrame) -> DataFrame:
    log_cols = [_log_transform(metric) for metric in METRICS]
    stats = metrics.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    standardized_cols = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    )
    return metrics.withColumn("features", array_to_vector(F.array(*standardized_cols)))


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    for init_steps in _SEEDING_PASSES:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=init_steps,
            maxIter=_MAX_ITERATIONS,
            tol=0.01,
        )
        model = kmeans.fit(features_df)
        num_nonempty = sum(map(bool, model.summary.clusterSizes))
        if (
            num_nonempty == num_clusters
            or num_nonempty == features_df.select("features").distinct().count()
        ):
            break
    if model.summary.numIter == _MAX_ITERATIONS:
        logger.warning("k-means has not converged in %d iterations", _MAX_ITERATIONS)
    return model

"""K-means segmentation of billed customers by billing volume, failure rate and invoice value."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.sources.storage import pin

logger = logging.getLogger(__name__)

_MAX_FIT_ATTEMPTS = 8


def _build_features() -> list[Column]:
    invoices = F.col("invoices")
    paid = F.greatest("paid_amount", F.lit(0))
    return [
        F.log(invoices),
        F.col("failed_invoices") / invoices,
        F.log1p(paid / invoices),
    ]


def _standardise_features(payments: DataFrame) -> tuple[Column, float]:
    """Return the features scaled to zero mean and unit variance, and their total sum of squares."""
    features = _build_features()
    stat_exprs = [
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features
    ]
    row_count, *stats = payments.agg(F.count("*"), *stat_exprs).first()
    scaled = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return F.array(*scaled), row_count * sum(
        bool(has_variance) for _, _, has_variance in stats
    )


def _fit_kmeans(
    points: DataFrame, segments: int, total_sum_squares: float
) -> KMeansModel:
    """Return the first model that has no empty clusters and explains at least half the variance.

    If no seed meets both criteria, log a warning and return the best attempt.
    """
    k = min(segments, points.count())
    kmeans = KMeans(k=k, weightCol="count", initSteps=segments, maxIter=200, tol=1e-3)
    attempts = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        empty_clusters = kmeans.getK() - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        if not empty_clusters and model.summary.trainingCost <= total_sum_squares / 2:
            return model
        attempts.append((empty_clusters, model.summary.trainingCost, seed, model))
    empty_clusters, cost, _, model = min(attempts)
    message = "The best of %d segmentations leaves %.0f%% of the variance and %d segments unused"
    logger.warning(
        message, _MAX_FIT_ATTEMPTS, 100 * cost / total_sum_squares, empty_clusters
    )
    return model


def segment_customers(payments: DataFrame, segments: int = 5) -> DataFrame:
    """Add ``segment`` based on per-customer ``invoices``, ``failed_invoices`` and ``paid_amount``.

    Most customers pay list prices and so share feature vectors. K-means is trained on the distinct
    vectors, weighted by customer count. Segments are numbered by ascending billing volume.
    """
    payments = pin(payments)
    features, total_sum_squares = _standardise_features(payments)
    if not total_sum_squares:
        return payments.withColumn("segment", F.lit(0))
    point_counts = payments.groupBy(features.alias("point")).count()
    points = pin(point_counts).select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    model = _fit_kmeans(points, segments, total_sum_squares)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        payments.withColumn("features", array_to_vector(features))
    )
    return predictions.select(
        *payments.columns, segment_ids[F.col("prediction")].alias("segment")
    )

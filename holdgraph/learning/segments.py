"""Cluster holders by investment style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.functions.shares import MAJORITY
from holdgraph.learning.training import in_fixed_order
from holdgraph.ownership.stakes import outside_stakes
from holdgraph.plans.concurrency import run_concurrently
from holdgraph.plans.stages import JobFolder, materialize, stage

FEATURE_COLUMNS = ["n_companies", "mean_share", "max_share", "majority_rate"]

# A standard deviation this small is floating-point error, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_holder_features(holdings: DataFrame) -> DataFrame:
    """Compute each holder's stake count, mean and maximum share, and majority-stake rate."""
    return (
        outside_stakes(holdings)
        .groupBy(F.col("src").alias("holder"))
        .agg(
            F.count("*").alias("n_companies"),
            F.avg("share").alias("mean_share"),
            F.max("share").alias("max_share"),
            F.avg((F.col("share") > MAJORITY).cast("double")).alias("majority_rate"),
        )
    )


def _standardise_features(features: DataFrame) -> Column:
    """Return an array column of the features scaled to zero mean and unit variance."""
    values = [F.log1p(FEATURE_COLUMNS[0]), *map(F.col, FEATURE_COLUMNS[1:])]
    stats = features.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in values)
    ).first()
    return F.array(
        *(
            (
                F.round((value - mean) / stddev, 9)
                if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
                else F.lit(0.0)
            )
            for value, (mean, stddev) in zip(values, stats, strict=True)
        )
    )


def _cluster(features: DataFrame, n_segments: int, n_init: int) -> DataFrame:
    """Add ``segment`` using k-means on distinct feature vectors, weighted by holder count."""
    point = _standardise_features(features)
    points = stage(features.groupBy(point.alias("point")).count())
    k = min(n_segments, points.count)
    if k < 2:
        return features.withColumn("segment", F.lit(0))
    train_df = (
        in_fixed_order(points).withColumn("features", array_to_vector("point")).cache()
    )
    k_means = KMeans(k=k, weightCol="count", predictionCol="segment", tol=0.01)
    fit_tasks = (
        partial(k_means.fit, train_df, {k_means.seed: seed}) for seed in range(n_init)
    )
    models = run_concurrently(features.sparkSession, *fit_tasks)
    train_df.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    vectorized = features.withColumn("features", array_to_vector(point))
    return best_model.transform(vectorized).drop("features")


def segment_investors(
    holdings: DataFrame, out_dir: str, n_segments: int = 6, n_init: int = 3
) -> DataFrame:
    """Return holder features with the ``segment`` from the lowest-cost of ``n_init`` k-means runs.

    Writes the result to ``segments`` and the per-segment feature means to ``centres``.
    """
    job = JobFolder(holdings.sparkSession, out_dir, holdings, n_segments, n_init)
    segmented = job.result(
        "segments",
        lambda: _cluster(
            materialize(build_holder_features(holdings)), n_segments, n_init
        ),
    )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("n_holders"),
        F.avg(F.log1p("n_companies")).alias("log_companies"),
        *(F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
    )
    job.table("centres", centroids)
    return segmented

"""Identify fresh, weak and fatigued ads using k-means on click-through rate and frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from spendmill.operators.ads import filter_measured_ads, weighted_mean
from spendmill.session import materialize
from spendmill.tables import AD

_FEATURES = {"mean_ctr": "ctr_all", "mean_frequency": "frequency"}
# A standard deviation this small relative to the mean is rounding error from the weighted means.
_ROUNDING_TOLERANCE = 1e-12
# K-means always converges, so use the highest iteration limit that Spark accepts.
_MAX_ITERATIONS = 2**31 - 1


def segment_ads(ads: DataFrame, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Cluster the ads of all shops into segments, numbered by ascending click-through rate.

    Both features are standardised first so that neither dominates. Training stops when no centroid
    moves by more than 0.001 standard deviations.
    """
    means = (weighted_mean(rate).alias(name) for name, rate in _FEATURES.items())
    ad_metrics = materialize(filter_measured_ads(ads).groupBy(*AD).agg(*means))
    moments = ad_metrics.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev and stddev > abs(mean) * _ROUNDING_TOLERANCE
    ]
    if not standardised:
        return ad_metrics.withColumn("segment", lit(0))
    features = ad_metrics.withColumn("features", array_to_vector(array(*standardised)))
    # One init step per segment finds enough distinct centroids even when many ads are identical.
    k_means = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        seed=seed,
    )
    clustered = k_means.fit(features).transform(features)
    cluster_ctrs = clustered.groupBy("prediction").avg("mean_ctr").collect()
    cluster_order = [
        cluster for cluster, _ in sorted(cluster_ctrs, key=lambda row: row[1])
    ]
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return clustered.select(*ad_metrics.columns, segment.alias("segment"))

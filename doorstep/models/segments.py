"""Market segments: k-means on the standardised logarithms of price and floor area."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.listing_fields import floor_area
from doorstep.functions.numbers import parse_price
from doorstep.operators.latest import get_latest_listings
from doorstep.session import get_shuffle_partitions, run_concurrently
from doorstep.settings import DEFAULTS
from doorstep.workspace import materialize

_FEATURE_COLUMNS = ("price", "floor_sq_ft")
_NUM_INITIALIZATIONS = 4


class Segments(NamedTuple):
    """Each listing's ``segment``, and the size and centroid of each segment."""

    rows: DataFrame
    centres: list[dict]


def segment_market(
    raw: DataFrame, min_price: int = DEFAULTS.min_price, num_segments: int = 6
) -> Segments:
    """Cluster listings into segments numbered from 1 by ascending price. Centroids are geometric means."""
    listings = materialize(
        get_latest_listings(raw, "price", floor_area().alias("floor_sq_ft"))
        .withColumn("price", parse_price("price"))
        .where(F.isnotnull("floor_sq_ft") & (F.col("price") >= max(min_price, 1)))
    )
    clustered = _assign_clusters(listings, num_segments)
    clusters = clustered.groupBy("prediction").agg(
        F.count("*").alias("listings"),
        *(F.exp(F.avg(F.log(col))).alias(col) for col in _FEATURE_COLUMNS)
    )
    sorted_clusters = sorted(
        clusters.collect(), key=lambda cluster: (cluster.price, cluster.floor_sq_ft)
    )
    cluster_ids = F.lit([cluster.prediction for cluster in sorted_clusters]).cast(
        "array<int>"
    )
    segment = (
        F.array_position(cluster_ids, F.col("prediction")).cast("int").alias("segment")
    )
    centroids = [
        {
            "segment": segment_id,
            **{name: cluster[name] for name in ("listings", *_FEATURE_COLUMNS)},
        }
        for segment_id, cluster in enumerate(sorted_clusters, start=1)
    ]
    return Segments(clustered.select(*listings.columns, segment), centroids)


def _assign_clusters(listings: DataFrame, k: int) -> DataFrame:
    """Add each listing's cluster id as ``prediction``. Use a single cluster if no feature varies."""
    feature_stats = listings.agg(
        *(
            F.struct(F.avg(F.log(col)), F.stddev_pop(F.log(col)))
            for col in _FEATURE_COLUMNS
        )
    ).first()
    scaled_features = {
        name: (F.log(col) - mean) / stddev
        for name, col, (mean, stddev) in zip("xy", _FEATURE_COLUMNS, feature_stats)
        if stddev and stddev > 1e-12
    }
    if not scaled_features:
        return listings.withColumn("prediction", F.lit(0))
    points = listings.withColumns({"x": F.lit(0.0), "y": F.lit(0.0)} | scaled_features)
    points = points.withColumn("features", array_to_vector(F.array("x", "y")))
    # Partition and sort by id alone so that the seeded initialisations are reproducible.
    repartitioned = points.repartition(get_shuffle_partitions(points), "property_id")
    points = materialize(repartitioned.sortWithinPartitions("property_id"))
    return _fit_best_kmeans(points, k).transform(points)


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    A single initialisation often wastes a cluster on a few mistyped prices.
    """
    estimators = [
        KMeans(k=k, maxIter=20, tol=0.02, seed=seed)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)

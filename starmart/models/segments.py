"""K-means segmentation of shops for peer group comparisons."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from starmart.functions.measures import (
    order_count,
    ratio,
    total_revenue,
    unshipped_count,
)
from starmart.operators.star import aggregate_by_member
from starmart.schema import LOCATION
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_MAX_ATTEMPTS = 10


def segment_shops(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Cluster the shops that have sales by volume, order value and unshipped share.

    The log order count and the other two features are standardised and clustered with k-means.
    Segments are numbered from 1 in ascending order of volume. If there are too few distinct
    feature vectors, each becomes its own segment.
    """
    count = col("order_count")
    shops = materialize(
        aggregate_by_member(
            tables, LOCATION.id, order_count(), total_revenue(), unshipped_count()
        ).select(
            LOCATION.id,
            count,
            ratio(col("total_revenue"), count).alias("avg_order_value"),
            ratio(col("unshipped"), count).alias("unshipped_share"),
        )
    )
    features = [log(count), col("avg_order_value"), col("unshipped_share")]
    scaled_df = shops.withColumn("point", _standardise_features(shops, features))
    centroids = sorted(_fit_centroids(scaled_df, num_segments))
    return scaled_df.select(
        *shops.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features as z-scores. Constant features become 0."""
    stats = df.agg(
        *(
            struct(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in features
        )
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        )
    )


def _fit_centroids(scaled_df: DataFrame, num_segments: int) -> list[list[float]]:
    points = scaled_df.groupBy("point").agg(F.count("*").alias("shops"))
    if points.count() <= num_segments:
        return [row.point for row in points.collect()]
    train_df = points.select(array_to_vector(col("point")).alias("features"), "shops")
    # k-means can produce an empty cluster; retrying with a new seed almost always fixes it.
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, weightCol="shops", maxIter=300, tol=1e-3, seed=seed
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(train_df).clusterCenters()
        ]
        if (
            scaled_df.select(_nearest_centroid(centroids)).distinct().count()
            == num_segments
        ):
            return centroids
    raise RuntimeError(
        f"k-means found fewer than {num_segments} segments in {_MAX_ATTEMPTS} attempts"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to ``point``."""
    point = col("point")
    distances = array(
        *(
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")

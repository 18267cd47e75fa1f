"""Cluster stores by the therapy-area mix of their stock."""

import itertools
import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    transform,
    when,
    zip_with,
)

from shelftally.errors import ConvergenceError
from shelftally.model.categories import with_therapy_area
from shelftally.workspace import materialize

Centroids = list[list[float]]

_STORE_KEY_COLUMNS = ("account_name", "store_code")
# Number of fine-grained clusters per requested segment in the initial k-means fit.
_FINE_CLUSTERS_PER_SEGMENT = 12
MAX_PASSES = 500
# Refinement stops once an iteration reassigns at most this fraction of the stores.
_CONVERGENCE_TOLERANCE = 0.005


def compute_therapy_mixes(stock_df: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return each store's in-stock row count and ``mix``, the share of rows per therapy area."""
    in_stock_df = stock_df.filter(
        (col("stock_qty") > 0) & col("store_code").isNotNull()
    )
    counts_df = with_therapy_area(
        in_stock_df.groupBy(*_STORE_KEY_COLUMNS, "category").count(), category_map
    )
    # The manually maintained map has only about a dozen areas. None is added for unmapped rows.
    area_rows = category_map.select("clean_therapy_area").dropna().distinct().collect()
    areas = [None, *sorted(area for (area,) in area_rows)]
    shares = [
        F.sum(
            when(col("clean_therapy_area").eqNullSafe(area), col("count")).otherwise(0)
        )
        / F.sum("count")
        for area in areas
    ]
    mix = array(*shares).alias("mix")
    return counts_df.groupBy(*_STORE_KEY_COLUMNS).agg(
        F.sum("count").alias("row_count"), mix
    )


def assign_segments(mixes_df: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Replace ``mix`` with a k-means ``segment_no`` and the ``squared_distance`` to its centroid.

    A single k-means run often converges to a poor local optimum, and each restart would cost many
    passes over the data. Instead, this fits many fine-grained clusters once, merges them into
    ``count`` clusters using Ward linkage, and refines the result with Lloyd's algorithm over all
    stores. Raises ``ConvergenceError`` if the refinement doesn't converge.
    """
    mixes_df = materialize(mixes_df)
    points_df = materialize(mixes_df.groupBy("mix").agg(F.count("*").alias("stores")))
    count = points_df.limit(count).count()
    centroids = _merge_clusters(
        *_compute_centroids(_fit_fine_clusters(points_df, count, seed)), count
    )
    for _ in range(MAX_PASSES):
        new_centroids, sizes = _compute_centroids(
            points_df.withColumn("cluster", _nearest_centroid(centroids))
        )
        if len(new_centroids) < count:
            outlier = points_df.agg(
                max_by("mix", array_min(_squared_distances(new_centroids)))
            ).first()[0]
            centroids = [*new_centroids, outlier]
            continue
        reassigned = when(
            _nearest_centroid(new_centroids) != _nearest_centroid(centroids),
            col("stores"),
        )
        num_reassigned = points_df.agg(F.sum(reassigned)).first()[0] or 0
        if num_reassigned <= _CONVERGENCE_TOLERANCE * sum(sizes):
            break
        centroids = new_centroids
    else:
        raise ConvergenceError(f"The segments did not settle in {MAX_PASSES} passes")
    squared_distance = get(_squared_distances(new_centroids), col("segment_no"))
    segmented_df = mixes_df.withColumn("segment_no", _nearest_centroid(centroids))
    return segmented_df.withColumn("squared_distance", squared_distance).drop("mix")


def _fit_fine_clusters(points_df: DataFrame, count: int, seed: int) -> DataFrame:
    if count < 2:
        return points_df.withColumn("cluster", lit(0))
    kmeans = KMeans(
        weightCol="stores",
        predictionCol="cluster",
        k=count * _FINE_CLUSTERS_PER_SEGMENT,
        maxIter=3,
        seed=seed,
        # The block solver fails when it finds fewer than k distinct points.
        solver="row",
    )
    features_df = points_df.withColumn("features", array_to_vector(col("mix")))
    return kmeans.fit(features_df).transform(features_df)


def _compute_centroids(clustered_df: DataFrame) -> tuple[Centroids, list[int]]:
    """Return the centroid and store count of each non-empty cluster, ordered by cluster ID."""
    shares_df = clustered_df.select(
        "cluster", "stores", posexplode("mix").alias("area", "share")
    )
    weighted_mean = F.sum(col("share") * col("stores")) / F.sum("stores")
    stats = sorted(
        shares_df.groupBy("cluster", "area")
        .agg(weighted_mean, F.sum("stores"))
        .collect()
    )
    clusters = [
        list(rows) for _, rows in itertools.groupby(stats, lambda row: row.cluster)
    ]
    return [[row[2] for row in rows] for rows in clusters], [
        rows[0][3] for rows in clusters
    ]


def _merge_clusters(
    initial_centroids: Centroids, sizes: list[int], count: int
) -> Centroids:
    """Repeatedly merge the two clusters with the lowest Ward linkage cost until ``count`` remain."""
    centroids = np.array(initial_centroids)
    weights = np.array(sizes, dtype=float)
    while len(centroids) > count:
        sq_distances = np.square(centroids[:, None] - centroids[None, :]).sum(axis=2)
        costs = (
            sq_distances * np.outer(weights, weights) / np.add.outer(weights, weights)
        )
        np.fill_diagonal(costs, np.inf)
        target, source = pair = list(np.unravel_index(costs.argmin(), costs.shape))
        centroids[target] = np.average(centroids[pair], axis=0, weights=weights[pair])
        weights[target] += weights[source]
        centroids = np.delete(centroids, source, axis=0)
        weights = np.delete(weights, source)
    return centroids.tolist()


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from ``mix`` to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("mix", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"), squared_distance
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")

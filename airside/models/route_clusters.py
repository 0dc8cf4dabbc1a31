"""Route clustering by arrival delay distribution."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, sqrt, struct, when

from airside.functions.arithmetic import rate
from airside.functions.lateness import arrival_delay
from airside.operators.punctuality import MIN_EVALUATED_FLIGHTS
from airside.schema import ROUTE_KEY
from airside.sources.scratch import materialize

SHARES = ["on_time", "slightly_late", "delayed", "badly_delayed"]

_SEEDS = range(20)


def delay_profiles(flights: DataFrame) -> DataFrame:
    """Compute the shares of four arrival delay bands per airline and route with enough flights."""
    delay = col("delay")
    bands = [delay <= 0, delay.between(1, 14), delay.between(15, 59), delay >= 60]
    shares = [
        rate(count_if(band), count(delay)).alias(n) for n, band in zip(SHARES, bands)
    ]
    return (
        flights.withColumn("delay", arrival_delay())
        .groupBy("airline_id", *ROUTE_KEY)
        .agg(count(delay).alias("flight_count"), *shares)
        .filter(col("flight_count") >= MIN_EVALUATED_FLIGHTS)
    )


def cluster_routes(flights: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each airline route's k-means cluster and its distance from the centroid.

    Clusters are numbered from the most punctual to the least.
    """
    profiles = materialize(delay_profiles(flights), "profiles")
    sample = profiles.select(SHARES).distinct().limit(num_clusters + 1).collect()
    if len(sample) <= num_clusters:
        clustered = profiles.withColumn("cluster", struct(*SHARES))
        centroids = [(p, p) for p in sample]
    else:
        clustered, centroids = _k_means(profiles, num_clusters)

    cluster_id = lit(None).cast("int")
    centroid = lit(None).cast("array<double>")
    for rank, (cluster, mean) in enumerate(
        sorted(centroids, key=lambda c: c[1], reverse=True)
    ):
        is_member = col("cluster") == _centroid_literal(cluster)
        cluster_id = when(is_member, rank).otherwise(cluster_id)
        centroid = when(is_member, lit(list(mean))).otherwise(centroid)
    squared_diffs = [
        (col(name) - col("centre")[i]) ** 2 for i, name in enumerate(SHARES)
    ]
    return clustered.withColumn("centre", centroid).select(
        "airline_id",
        *ROUTE_KEY,
        "flight_count",
        cluster_id.alias("cluster_id"),
        sqrt(reduce(add, squared_diffs)).alias("centre_distance"),
    )


def _k_means(profiles: DataFrame, num_clusters: int) -> tuple[DataFrame, list]:
    """Fit k-means and return the profiles with a ``cluster`` column and each cluster's centroid."""
    points = profiles.withColumn("features", array_to_vector(array(*SHARES)))
    # K-means can produce empty clusters; if it does, retry with another seed.
    for seed in _SEEDS:
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-3, predictionCol="cluster"
        )
        clustered = k_means.fit(points).transform(points)
        centroids = clustered.groupBy("cluster").avg(*SHARES).collect()
        if len(centroids) == num_clusters:
            return clustered, [(row[0], row[1:]) for row in centroids]
    raise RuntimeError(f"k-means found no {num_clusters} non-empty clusters")


def _centroid_literal(cluster) -> Column:
    if isinstance(cluster, int):
        return lit(cluster)
    return struct(*(lit(share).alias(name) for name, share in zip(SHARES, cluster)))

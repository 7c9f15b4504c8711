"""Cluster symbols by their intraday trading profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapetalk.functions.time import utc_hour_of_day
from tapetalk.workspace import materialize

NUM_CLUSTERS = 4
HOURS = range(24)
SEED = 7
MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-12

Centroids = list[list[float]]


def build_hourly_profiles(trades: DataFrame) -> DataFrame:
    """Return each symbol's trade count (``trades``) and share of trades per UTC hour of day (``profile``)."""
    shares = ", ".join(f"sum(if(hour = {hour}, n, 0)) / sum(n)" for hour in HOURS)
    return (
        trades.groupBy("symbol", utc_hour_of_day("trade_time").alias("hour"))
        .agg(F.count("*").alias("n"))
        .groupBy("symbol")
        .agg(F.sum("n").alias("trades"), F.expr(f"array({shares})").alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means to convergence and return ``symbol, trades, cluster, distance``.

    Each cluster is labeled with its first symbol in sort order. If MLlib leaves a cluster empty, it is reseeded
    with the profile furthest from its assigned centroid, unless there are too few distinct profiles to fill it.
    """
    profiles = materialize(profiles)
    num_clusters = len(profiles.select("profile").distinct().take(num_clusters))
    if num_clusters < 2:
        min_symbol = profiles.select(F.min("symbol")).scalar()
        return profiles.select(
            "symbol",
            "trades",
            min_symbol.alias("cluster"),
            F.lit(0.0).alias("distance"),
        )

    kmeans = KMeans(
        k=num_clusters, seed=SEED, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
    )
    model = kmeans.fit(profiles.select(array_to_vector("profile").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assignments)
        previous_centroids = centroids
        centroids = [cluster.centre for cluster in summaries]
        if len(summaries) < num_clusters:
            centroids.append(
                max(summaries, key=lambda cluster: cluster.radius).furthest
            )
        elif (
            max(map(math.dist, previous_centroids, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            labels = F.lit([cluster.name for cluster in summaries])
            return assignments.select(
                "symbol",
                "trades",
                labels[F.col("nearest")].alias("cluster"),
                "distance",
            )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x, F.sqrt
        )
        return F.struct(distance.alias("distance"), index.alias("nearest"))

    nearest = F.array_min(F.transform(F.lit(centroids), score_centroid))
    return profiles.withColumn("best", nearest).select(*profiles.columns, "best.*")


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one summary row per non-empty cluster, ordered by centroid index."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    summary = assignments.groupBy("nearest").agg(
        F.expr(f"array({means})").alias("centre"),
        F.min("symbol").alias("name"),
        F.max("distance").alias("radius"),
        F.max_by("profile", "distance").alias("furthest"),
    )
    return sorted(summary.collect())

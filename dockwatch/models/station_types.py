"""Similarity search and clustering of stations by their run-out profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.rankings import count_by_station
from dockwatch.functions.clock import SLOTS_PER_WEEK, slot_index
from dockwatch.operators.similarity import find_most_similar
from dockwatch.storage.scratch import materialize
from dockwatch.storage.versions import publish_table

MIN_RUNOUTS = 10
_STATIONS_PER_TASK = 20_000
_MAX_RESTARTS = 20


def _build_profiles(
    runouts: DataFrame, period: Column, num_periods: int, min_runouts: int
) -> DataFrame:
    """Return each station's run-out count ``n`` and a ``vector`` of the fraction in each period."""
    fractions = F.transform(
        F.sequence(F.lit(0), F.lit(num_periods - 1)),
        lambda index: F.coalesce(F.try_element_at("counts", index), F.lit(0))
        / F.col("n"),
    )
    return (
        count_by_station(runouts, period.alias("period"))
        .groupBy("station")
        .agg(
            F.sum("n").alias("n"),
            F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("counts"),
        )
        .filter(F.col("n") >= min_runouts)
        .select("station", "n", fractions.alias("vector"))
    )


def find_similar_stations(
    runouts: DataFrame,
    k: int = 3,
    tolerance: float = 0.05,
    min_runouts: int = MIN_RUNOUTS,
) -> DataFrame:
    """Find each station's top ``k`` matches by cosine similarity of weekly run-out profiles."""
    weekly_profiles = _build_profiles(
        runouts, slot_index("observed_at"), SLOTS_PER_WEEK, min_runouts
    )
    return find_most_similar(weekly_profiles, k, tolerance)


def cluster(
    runouts: DataFrame,
    table: str,
    k: int = 4,
    seed: int = 0,
    min_runouts: int = MIN_RUNOUTS,
) -> DataFrame:
    """Run k-means on the stations' hour-of-day profiles and write the centroids to ``table``.

    Returns each station's ``cluster_id`` and its ``distance`` from the centroid. Clusters are
    numbered in order of their peak hour.
    """
    daily_profiles = materialize(
        _build_profiles(runouts, F.hour("observed_at"), 24, min_runouts)
    )
    assignments = _assign_clusters(daily_profiles, k, seed)
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    centroids = (
        assignments.groupBy("group")
        .agg(
            F.count("*").alias("stations"),
            F.array(*[F.avg(F.col("vector")[hour]) for hour in range(24)]).alias(
                "profile"
            ),
        )
        .withColumn("peak_hour", peak_hour)
        .withColumn(
            "cluster_id", F.row_number().over(Window.orderBy("peak_hour", "group")) - 1
        )
    )
    centroids = materialize(centroids)
    publish_table(
        centroids.select("cluster_id", "stations", "peak_hour", "profile"), table
    )
    squared_diffs = F.zip_with(
        "vector", "profile", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "group").select(
        "station", "n", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    station_count, distinct_count = profiles.agg(
        F.count("*"), F.count_distinct("vector")
    ).first()
    k = min(k, distinct_count)
    if k < 2:
        return profiles.withColumn("group", F.lit(0))
    # Seeded k-means initialization depends on partitioning and row order; make both deterministic.
    features_df = (
        profiles.repartition(math.ceil(station_count / _STATIONS_PER_TASK), "station")
        .sortWithinPartitions("station")
        .withColumn("features", array_to_vector(F.col("vector")))
    )
    for restart in range(_MAX_RESTARTS):
        estimator = KMeans(
            k=k, seed=seed + restart, maxIter=200, tol=1e-6, predictionCol="group"
        )
        model = estimator.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_RESTARTS} different starts"
    )

"""K-means clustering of ports by daily load profile.

Multiple restarts run together and share each pass over the profiles. Only centroids and
aggregates are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    log,
    min_by,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sanmetrics.model import PORT_KEY
from sanmetrics.session import checkpoint

HOURS = range(24)
N_RESTARTS = 6
# Profiles that are closer than this differ only by rounding error.
DISTANCE_TOLERANCE = 1e-9

Centroids = list[list[float]]


def build_daily_profiles(history: DataFrame) -> DataFrame:
    """Return each port's 24 hourly means, normalized by their average (``level``).

    ``history`` must contain a single metric.
    """
    hour = F.hour("bucket_start")
    hourly = history.groupBy(*PORT_KEY, hour.alias("hour")).agg(
        avg("value").alias("mean")
    )
    means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    ports = hourly.groupBy(*PORT_KEY).agg(
        means.alias("means"), avg("mean").alias("level")
    )
    valid_ports = ports.where((size("means") == len(HOURS)) & (col("level") > 0))
    profile = transform("means", lambda mean: mean / col("level"))
    return valid_ports.select(*PORT_KEY, "level", profile.alias("profile"))


def cluster_profiles(
    profiles: DataFrame, k: int = 4, n_restarts: int = N_RESTARTS
) -> DataFrame:
    """Run k-means and add each profile's ``cluster`` and ``distance`` to its centroid.

    Clusters are numbered from 0 in order of peak hour. Any profile can be an initial centroid,
    and each restart runs until its assignments stop changing. Sampling hashes the port key, so
    results are reproducible regardless of partitioning.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    active_attempts: dict[int, Centroids] = {
        attempt: [] for attempt in range(n_restarts)
    }
    seen_assignments, converged = set(), []
    while active_attempts:
        assigned = _assign_clusters(
            profiles, _init_centroids(profiles, active_attempts, k)
        )
        cluster_stats = assigned.groupBy("attempt", "cluster").agg(
            _mean_profile(),
            F.sum(col("distance") ** 2).alias("squares"),
            bit_xor(xxhash64(*PORT_KEY)).alias("members"),
        )
        clusters = sorted(cluster_stats.collect())
        for attempt in list(active_attempts):
            attempt_clusters = [row for row in clusters if row.attempt == attempt]
            active_attempts[attempt] = [row.mean_profile for row in attempt_clusters]
            assignment = attempt, frozenset(row.members for row in attempt_clusters)
            if assignment in seen_assignments:
                inertia = float(
                    np.float32(sum(row.squares for row in attempt_clusters))
                )
                converged.append((inertia, attempt, active_attempts.pop(attempt)))
            seen_assignments.add(assignment)
    best_centroids = sorted(
        min(converged)[2], key=lambda centroid: np.round(centroid, 9).argmax()
    )
    return _assign_clusters(profiles, {0: best_centroids}).drop("attempt")


def compute_mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return ``n_ports`` and ``mean_profile`` for each cluster."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("n_ports"), _mean_profile()
    )


def _mean_profile() -> Column:
    return expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean_profile"
    )


def _assign_clusters(profiles: DataFrame, attempts: dict[int, Centroids]) -> DataFrame:
    """Return one row per profile and ``attempt`` with the nearest ``cluster`` and ``distance``."""

    def distance_struct(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    centroids_json = json.dumps(
        [{"attempt": key, "centres": value} for key, value in attempts.items()]
    )
    schema = "array<struct<attempt: int, centres: array<array<double>>>>"
    with_centroids = profiles.select(
        "*", inline(from_json(lit(centroids_json), schema))
    )
    nearest = with_centroids.withColumn(
        "nearest", array_min(transform("centres", distance_struct))
    )
    return nearest.select(
        *profiles.columns, "attempt", "nearest.cluster", "nearest.distance"
    )


def _init_centroids(
    profiles: DataFrame, attempts: dict[int, Centroids], k: int
) -> dict[int, Centroids]:
    """Add centroids until each attempt has ``k``, or one per distinct profile.

    Attempt 0 uses farthest-first initialization so that rare profiles are not missed. The others
    use k-means++, sampling profiles with probability proportional to squared distance.
    """
    attempts = dict(attempts)
    pending = [attempt for attempt, centroids in attempts.items() if len(centroids) < k]
    while pending:
        n_centroids = lit(sum(len(attempts[attempt]) for attempt in pending))
        uniform = (
            pmod(xxhash64(*PORT_KEY, "attempt", n_centroids), lit(2**50)) + 0.5
        ) / 2**50
        exponential = when(col("attempt") == 0, 1.0).otherwise(-log(uniform))
        sampling_key = exponential / coalesce(col("distance") ** 2, lit(1.0))
        assigned = _assign_clusters(
            profiles, {attempt: attempts[attempt] for attempt in pending}
        )
        candidates = assigned.where(
            col("distance").isNull() | (col("distance") > DISTANCE_TOLERANCE)
        )
        sampled = (
            candidates.groupBy("attempt")
            .agg(min_by("profile", struct(sampling_key, *PORT_KEY)))
            .collect()
        )
        attempts |= {
            attempt: [*attempts[attempt], profile] for attempt, profile in sampled
        }
        pending = [attempt for attempt, _ in sampled if len(attempts[attempt]) < k]
    return attempts

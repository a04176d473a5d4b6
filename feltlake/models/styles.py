"""Playing style models: player similarity search and k-means clustering."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    DECISION_TYPES,
    VOLUNTARY_TYPES,
    filter_decisions,
    has_action_type,
)
from feltlake.plans.neighbors import nearest_neighbors
from feltlake.plans.scratch import checkpoint
from feltlake.schemas import ACTIONS, Table
from feltlake.sources.warehouse import Warehouse, read_tables, replace

STYLE_CENTROIDS = Table(
    "style_centres",
    {
        "cluster": "int",
        "looseness": "double",
        "aggression": "double",
        "n_players": "bigint",
    },
    key=("cluster",),
)

_STYLE_FEATURES = ("looseness", "aggression")
_GRID_STEPS = 64
_NUM_RESTARTS = 16
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 2e-4


def approx_similar_players(
    spark: SparkSession, data_dir: str, k: int = 5, min_decisions: int = 50
) -> DataFrame:
    """Find each player's ``k`` approximate nearest neighbors by decision frequencies.

    A profile is a vector of ten frequencies: fold, check, call, bet and raise, both preflop and
    postflop. Only players in nearby cells of that space are compared, avoiding an all-pairs join.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    is_preflop = F.col("street") == "preflop"
    frequencies = (
        F.count_if(in_phase & has_action_type(decision)) / F.count("*")
        for in_phase in (is_preflop, ~is_preflop)
        for decision in DECISION_TYPES
    )
    profiles = (
        filter_decisions(actions)
        .filter("name_key IS NOT NULL")
        .groupBy(F.col("name_key").alias("id"))
        .agg(F.array(*frequencies).alias("vector"), F.count("*").alias("n"))
        .filter(F.col("n") >= min_decisions)
    )
    return nearest_neighbors(profiles, k).toDF(
        "name_key", "position", "neighbor_key", "distance"
    )


def compute_style_features(actions: DataFrame, min_preflop: int = 30) -> DataFrame:
    """Compute ``looseness`` and ``aggression`` for each nickname with enough preflop decisions."""
    is_preflop = F.col("street") == "preflop"
    is_voluntary = has_action_type(*VOLUNTARY_TYPES)
    is_aggressive = has_action_type(*AGGRESSIVE_TYPES)
    return (
        filter_decisions(actions)
        .filter("name_key IS NOT NULL")
        .groupBy("name_key")
        .agg(
            F.count_if(is_preflop).alias("n_preflop"),
            F.try_divide(
                F.count_if(is_preflop & is_voluntary), F.count_if(is_preflop)
            ).alias("looseness"),
            F.try_divide(F.count_if(is_aggressive), F.count_if(is_voluntary)).alias(
                "aggression"
            ),
        )
        .filter(F.col("n_preflop") >= min_preflop)
        .select("name_key", *_STYLE_FEATURES)
        .fillna(0.0)
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster regular players into ``k`` styles with k-means and save the centroids.

    K-means is sensitive to initialization, so multiple restarts run on a fixed grid over the two
    features. The best result seeds Lloyd's algorithm on all players.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    features = checkpoint(compute_style_features(warehouse.read(ACTIONS)))
    grid_cell = F.struct(
        *(F.floor(F.col(feature) * _GRID_STEPS) for feature in _STYLE_FEATURES)
    )
    centroids = _init_centroids(_collect_feature_means(features, grid_cell), k)
    for _ in range(_MAX_ITERATIONS):
        updated = _collect_feature_means(features, _nearest_centroid(centroids))[:, :2]
        if updated.shape == centroids.shape and np.allclose(
            updated, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated
    warehouse.load(
        "learn styles",
        [
            replace(
                STYLE_CENTROIDS, _feature_means(features, _nearest_centroid(centroids))
            )
        ],
    )
    return assign_styles(warehouse, features)


def assign_styles(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Add the nearest stored centroid's ``cluster`` to rows from :func:`compute_style_features`."""
    centroid_rows = sorted(warehouse.read(STYLE_CENTROIDS).collect())
    centroids = np.array(
        [[row[feature] for feature in _STYLE_FEATURES] for row in centroid_rows]
    )
    cluster_ids = F.lit([row["cluster"] for row in centroid_rows]).cast("array<int>")
    return features.withColumn(
        "cluster", F.get(cluster_ids, _nearest_centroid(centroids))
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = (
        f"struct(hypot(looseness - {x!r}D, aggression - {y!r}D) AS distance, {index} AS place)"
        for index, (x, y) in enumerate(centroids.tolist() or [(0, 0)])
    )
    return F.expr(f"array_min(array({', '.join(distances)})).place")


def _feature_means(features: DataFrame, group_key: Column) -> DataFrame:
    """Average features per group, using decimals so sums are order-independent and reproducible."""
    means = (
        F.avg(F.col(c).cast("decimal(11,10)")).cast("double").alias(c)
        for c in _STYLE_FEATURES
    )
    return features.groupBy(group_key.alias("cluster")).agg(
        *means, F.count("*").alias("n_players")
    )


def _collect_feature_means(features: DataFrame, group_key: Column) -> np.ndarray:
    """Collect feature means and player counts per grid cell or cluster; the result size is bounded."""
    return np.array(
        [row[1:] for row in sorted(_feature_means(features, group_key).collect())]
    ).reshape(-1, 3)


def _init_centroids(grid_cells: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid."""
    points = grid_cells[:, :2]
    weights = grid_cells[:, 2]
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            updated = np.divide(
                member_weights @ points, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        return centroids

    candidates = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    best = min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best[np.argsort(best[:, 0])]

"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

A k-d tree partitions the points into cells of roughly equal count. A point's neighbours within its
own cell bound its search radius, and only cells within that radius are searched.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.plans.scratch import checkpoint
from feltlake.plans.skew import lookup_join

_TARGET_CELL_POINTS = 4096
_MIN_CELL_POINTS = 64
_MEDIAN_ACCURACY = 100
_MAX_DISTANCES_PER_BATCH = 1 << 17
_ROUNDING_TOLERANCE = 1 + 1e-9
_CELL_POINT_SCHEMA = "id string, vector array<double>, cell long"


class KDTree(NamedTuple):
    """A complete binary tree of splits, where node ``i`` has children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    axis_of: np.ndarray
    cut_at: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, depth: int) -> KDTree:
        """Build the tree by repeatedly splitting the points at the median of a principal axis.

        Each level runs one aggregation and collects only an axis and a median per node.
        """
        tree = cls(_principal_axes(points), np.zeros(1, int), np.zeros(1))
        projection_exprs = [
            " + ".join(f"vector[{i}] * {weight!r}D" for i, weight in enumerate(axis))
            for axis in tree.axes.T.tolist()
        ]
        for _ in range(depth):
            splits = (
                tree.place(points)
                .selectExpr(
                    "cell",
                    f"posexplode(array({', '.join(projection_exprs)})) AS (axis, at)",
                )
                .groupBy("cell", "axis")
                .agg(F.var_pop("at"), F.percentile_approx("at", 0.5, _MEDIAN_ACCURACY))
                .toDF("cell", "axis", "spread", "median")
                .groupBy("cell")
                .agg(F.max(F.struct("spread", "axis", "median")))
            )
            split_axes, split_values = (
                np.append(values, 0 * values) for values in tree[1:]
            )
            for node, (_, axis, median) in splits.collect():
                split_axes[node], split_values[node] = axis, median
            tree = cls(tree.axes, split_axes, split_values)
        return tree

    def place(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the leaf node that contains each point."""

        def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(
                    cell=self.within(_to_matrix(batch), np.zeros(len(batch)))[1]
                )

        return points.mapInPandas(assign_cells, _CELL_POINT_SCHEMA)

    def within(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each vector's own cell and all cells closer than its radius.

        Returns parallel arrays of row indices and cell ids.
        """
        projected = vectors @ self.axes
        row_indices = np.arange(len(projected))
        nodes = np.ones(len(projected), int)
        cell_offsets = np.zeros_like(projected)
        for _ in range(len(self.cut_at).bit_length() - 1):
            axis = self.axis_of[nodes]
            split_offset = projected[row_indices, axis] - self.cut_at[nodes]
            near_child = 2 * nodes + (split_offset > 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(row_indices)), axis] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[row_indices]
            row_indices = np.concatenate([row_indices, row_indices[crosses_split]])
            nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return row_indices, nodes


def nearest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours by Euclidean distance, or all others if fewer.

    ``points`` must have a string ``id`` and a ``vector``. Returns ``id``, ``position``,
    ``neighbor`` and ``distance``.
    """
    points = checkpoint(points.select("id", "vector"))
    # Indexing k + 1 copies of a vector is enough; the rest use their duplicates as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = checkpoint(
        points.withColumn("copy", duplicate_rank).where(F.col("copy") <= k + 1)
    )
    representatives = indexed.where(F.col("copy") <= k)
    ids_by_vector = representatives.groupBy("vector").agg(
        F.collect_list("id").alias("ids")
    )
    duplicate_pairs = lookup_join(
        points.join(indexed, "id", "anti"), ids_by_vector, ["vector"], "inner"
    ).selectExpr("id", "explode(ids) AS neighbor", "0D AS distance")
    n_points = indexed.count()
    candidates = (
        duplicate_pairs.unionByName(_find_candidates(indexed.drop("copy"), n_points, k))
        if n_points
        else duplicate_pairs
    )
    neighbor_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor")
    )
    return candidates.select(
        "id", neighbor_rank.alias("position"), "neighbor", "distance"
    ).where(F.col("position") <= k)


def _find_candidates(points: DataFrame, n_points: int, k: int) -> DataFrame:
    """Return candidate neighbours from every cell that may hold one of a point's ``k`` nearest."""
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_cells = max(
        n_points / _TARGET_CELL_POINTS, min(n_cores, n_points / _MIN_CELL_POINTS), 1
    )
    depth = math.ceil(math.log2(n_cells))
    tree = KDTree.fit(points, depth)

    def replicate_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        _, distances = _brute_force_knn(
            _to_matrix(cell_points), _to_matrix(cell_points), k + 1
        )
        radius = (
            distances.max(axis=1)
            if len(cell_points) > k
            else np.full(len(cell_points), np.inf)
        )
        row_indices, cell_ids = tree.within(_to_matrix(cell_points), radius)
        return cell_points.iloc[row_indices].assign(
            cell=cell_ids, radius=radius[row_indices] * _ROUNDING_TOLERANCE
        )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        neighbor_indices, distances = _brute_force_knn(
            _to_matrix(queries), _to_matrix(cell_points), k + 1
        )
        within_radius = distances <= queries[["radius"]].to_numpy()
        return pd.DataFrame(
            {
                "id": queries["id"].to_numpy().repeat(within_radius.sum(axis=1)),
                "neighbor": cell_points["id"].to_numpy()[
                    neighbor_indices[within_radius]
                ],
                "distance": distances[within_radius],
            }
        )

    # Set the partition count explicitly: the rows are small but expensive to process.
    n_partitions = max(n_cores, (1 << depth) // 4)
    points_by_cell = checkpoint(tree.place(points)).repartition(n_partitions, "cell")
    cell_queries = points_by_cell.groupBy("cell").applyInPandas(
        replicate_queries, f"{_CELL_POINT_SCHEMA}, radius double"
    )
    return (
        cell_queries.repartition(n_partitions, "cell")
        .groupBy("cell")
        .cogroup(points_by_cell.groupBy("cell"))
        .applyInPandas(search_cell, "id string, neighbor string, distance double")
        .where("id != neighbor")
    )


def _principal_axes(points: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the points' covariance matrix, one per column."""
    covariances = (
        points.selectExpr("vector", "posexplode(vector) AS (i, x)")
        .selectExpr("i", "x", "posexplode(vector) AS (j, y)")
        .groupBy("i", "j")
        .agg(F.covar_pop("x", "y"))
    )
    entries = np.array([value for _, _, value in sorted(covariances.collect())])
    return np.linalg.eigh(entries.reshape(math.isqrt(len(entries)), -1)).eigenvectors


def _to_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["vector"].to_numpy())


def _brute_force_knn(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's ``k`` nearest targets, unsorted."""
    k = min(k, len(targets))
    squared_norms = (targets**2).sum(axis=1)
    batches = np.array_split(
        queries, math.ceil(len(queries) * len(targets) / _MAX_DISTANCES_PER_BATCH)
    )
    indices = np.concatenate(
        [
            np.argpartition(squared_norms - 2 * batch @ targets.T, k - 1)[:, :k].copy()
            for batch in batches
        ]
    )
    return indices, np.linalg.norm(queries[:, None] - targets[indices], axis=2)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

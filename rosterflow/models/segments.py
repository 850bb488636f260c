"""Cluster accounts into geographic segments using spherical k-means."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.errors import ConvergenceError
from rosterflow.functions.constants import nested_literal
from rosterflow.functions.geo import AXES, unit_vector
from rosterflow.schemas import DOUBLE, INT, make_struct
from rosterflow.sinks.commits import SnapshotTable
from rosterflow.storage import materialize

_CENTROID_SCHEMA = make_struct(cluster_id=INT, x=DOUBLE, y=DOUBLE, z=DOUBLE)

_CELLS_PER_SPREAD = 200
_MIN_PARTITIONS = 8
_CELLS_PER_PARTITION = 200_000
_CONVERGENCE_TOLERANCE = 0.005
_MOST_REFINEMENTS = 500


@dataclass(frozen=True)
class Segments:
    """Cluster centroids as unit vectors. A segment's ``cluster_id`` is the index of its centroid."""

    centres: np.ndarray

    @classmethod
    def fit(cls, locations: DataFrame, count: int = 20, seed: int = 7) -> "Segments":
        """Fit at most ``count`` centroids to rows with valid coordinates. The input is scanned several times.

        MLlib first clusters a fine grid of weighted cells, which is much smaller than the input. Full
        passes then update each centroid to the normalized mean of its cluster until convergence.
        The result is deterministic for a given input.
        """
        points = locations.withColumns(unit_vector()).select(*AXES)
        segments = cls(_normalize_vectors(_rough_centres(points, count, seed)))
        if not len(segments.centres):
            return segments
        for _ in range(_MOST_REFINEMENTS):
            clusters = points.groupBy(segments._nearest().alias("cluster_id"))
            means = np.array(sorted(clusters.avg(*AXES).collect()))
            previous_centroids = segments.centres[means[:, 0].astype(int)]
            segments = cls(_normalize_vectors(means[:, 1:]))
            if (
                np.linalg.norm(segments.centres - previous_centroids, axis=1).max()
                < _CONVERGENCE_TOLERANCE
            ):
                return cls(previous_centroids)
        raise ConvergenceError(
            f"the centres still move after {_MOST_REFINEMENTS} passes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        rows = sorted(SnapshotTable(spark, path, _CENTROID_SCHEMA).read().collect())
        return cls(np.array(rows).reshape(-1, 4)[:, 1:])

    def save(self, spark: SparkSession, path: str) -> None:
        indexed_centroids = F.posexplode(_matrix_literal(self.centres)).alias(
            "cluster_id", "centre"
        )
        centroids_df = spark.range(1, numPartitions=1).select(indexed_centroids)
        SnapshotTable(spark, path, _CENTROID_SCHEMA).replace(
            centroids_df.withColumns(
                {axis: F.col("centre")[i] for i, axis in enumerate(AXES)}
            )
        )

    def assign(self, locations: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and position to rows with valid coordinates. Supports streaming."""
        x, y, z = self.centres.T
        lat_lon_degrees = np.degrees(
            np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        )
        centroid = F.get(_matrix_literal(lat_lon_degrees), "cluster_id")
        assigned_df = locations.withColumns(unit_vector()).select(
            *locations.columns, self._nearest().alias("cluster_id")
        )
        return assigned_df.withColumns(
            {"centre_latitude": centroid[0], "centre_longitude": centroid[1]}
        )

    def _nearest(self) -> Column:
        if not len(self.centres):
            return F.lit(None).cast("int")

        def build_squared_distance_sql(centroid: list[float]) -> str:
            return " + ".join(
                f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centroid)
            )

        # A SQL string builds the hundreds of terms in a single JVM call, which matters as fit() repeats this every pass.
        distances = F.expr(
            f"array({', '.join(map(build_squared_distance_sql, self.centres.tolist()))})"
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _rough_centres(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Compute initial centroids by clustering the occupied cells of a 3D grid much finer than the points' spread."""
    variance = points.select(sum(F.var_pop(axis) for axis in AXES)).first()[0] or 0.0
    cell_size = 2.0 ** math.floor(
        math.log2(max(math.sqrt(variance) / _CELLS_PER_SPREAD, 1e-12))
    )
    cells = points.groupBy(
        *(
            ((F.floor(F.col(axis) / cell_size) + 0.5) * cell_size).alias(axis)
            for axis in AXES
        )
    ).count()
    cells = materialize(cells, "location-cells")

    cell_count = cells.count()
    if cell_count <= count:
        return np.array(sorted(cells.select(*AXES).collect())).reshape(-1, 3)
    # KMeans initialization depends on partitioning and row order, so derive both from the cells for determinism.
    num_partitions = max(_MIN_PARTITIONS, cell_count // _CELLS_PER_PARTITION)
    sorted_cells = cells.repartition(num_partitions, *AXES).sortWithinPartitions(*AXES)
    features = sorted_cells.select(
        array_to_vector(F.array(*AXES)).alias("features"), "count"
    )
    return np.array(
        KMeans(k=count, seed=seed, weightCol="count", tol=cell_size / 2)
        .fit(features)
        .clusterCenters()
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, rounding away floating-point differences caused by summation order."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.round(
        np.where(norms > 0, vectors / np.maximum(norms, 1e-300), [0.0, 0.0, 1.0]), 10
    )


def _matrix_literal(matrix: np.ndarray) -> Column:
    return nested_literal(matrix.tolist(), "array<array<double>>")

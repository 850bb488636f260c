"""Nearest-neighbour joins on a sphere. Both inputs store positions as unit vectors in ``x``, ``y`` and ``z``."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    great_circle_km,
    squared_chord,
)
from rosterflow.operators.joins import can_broadcast, salted_join
from rosterflow.operators.projection import select_once

# Quantize distances to micrometres so that differences caused only by rounding error count as ties.
_STEPS_PER_RADIUS = EARTH_RADIUS_KM * 1e9

# Fraction of the radius searched in the first pass, which matches most rows using far fewer candidates.
_INITIAL_RADIUS_FRACTION = 1 / 8


def find_nearest_by_key(
    df: DataFrame, places: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``nearest`` struct with the ``place_id`` and ``distance_km`` of the nearest place matching on ``keys``.

    Ties are broken by lowest ID, and unmatched rows get null. Input rows must be distinct. If ``places``
    is small enough to broadcast, each row scans its own candidate array and ``df`` is not shuffled.
    """
    point = [F.col(axis) for axis in AXES]

    def distance_key(place: Column) -> Column:
        quantized_distance = F.floor(
            F.sqrt(squared_chord(point, [place[axis] for axis in AXES]))
            * _STEPS_PER_RADIUS
        )
        return F.struct(quantized_distance.alias("steps"), place.alias("place"))

    candidates = places.select(*keys, F.struct("place_id", *AXES).alias("_place"))
    if can_broadcast(places.select(*keys, "place_id", *AXES)):
        candidates_by_key = candidates.groupBy(*keys).agg(
            F.collect_list("_place").alias("_places")
        )
        best_matches = df.join(
            F.broadcast(candidates_by_key), list(keys), "left"
        ).withColumn(
            "_best", F.array_min(F.transform("_places", distance_key))["place"]
        )
    else:
        pairs = salted_join(df, candidates, keys)
        best_matches = pairs.groupBy(*df.columns).agg(
            F.min(distance_key(F.col("_place")))["place"].alias("_best")
        )

    place = F.col("_best")
    distance = great_circle_km(point, [place[axis] for axis in AXES])
    nearest = F.when(
        place.isNotNull(),
        F.struct(place["place_id"].alias("place_id"), distance.alias("distance_km")),
    )
    return select_once(best_matches, df.columns, [nearest.alias("nearest")])


def find_nearest_within(
    df: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``nearest`` as in :func:`find_nearest_by_key`, searching all places within ``radius_km``.

    Space is partitioned into a grid of cubes. Each place is replicated to the cubes that its search
    radius overlaps, so each row only needs to search its own cube.
    """
    unique_places = places.groupBy(*AXES).agg(F.min("place_id").alias("place_id"))
    result = df.withColumn(
        "_found", F.lit(None).cast("struct<place_id:bigint,distance_km:double>")
    )
    for search_radius_km in (radius_km * _INITIAL_RADIUS_FRACTION, radius_km):
        angular_radius = search_radius_km / EARTH_RADIUS_KM
        indexed_places = unique_places.withColumn(
            "_cube", F.explode(_neighbour_cube_hashes(angular_radius))
        )
        query_points = result.withColumn(
            "_cube", F.when(F.col("_found").isNull(), _cube_hash(angular_radius))
        )
        nearest_in_radius = F.when(
            F.col("nearest.distance_km") <= search_radius_km, F.col("nearest")
        )
        result = find_nearest_by_key(query_points, indexed_places, ["_cube"]).select(
            *df.columns, F.coalesce("_found", nearest_in_radius).alias("_found")
        )
    return result.withColumnRenamed("_found", "nearest")


def _cube_hash(radius: float) -> Column:
    """Return the hash of the grid cube, with side ``2 * radius``, that contains the point."""
    return F.xxhash64(*(F.floor(F.col(axis) / (2 * radius)) for axis in AXES))


def _neighbour_cube_hashes(radius: float) -> Column:
    """Return the hashes of the eight grid cubes that cover everything within ``radius`` of the point."""
    lower_indices = [F.floor(F.col(axis) / (2 * radius) - 0.5) for axis in AXES]
    return F.array(
        *(
            F.xxhash64(*cube)
            for cube in product(*((index, index + 1) for index in lower_indices))
        )
    )

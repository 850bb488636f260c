"""Tests for nearest places and dense areas, including edge cases at the poles and the antimeridian."""

from collections import Counter
from random import Random

import pytest

from rosterflow.reports.geography import dense_areas, find_nearest_places
from rosterflow.schemas import POSTAL_PLACE_SCHEMA
from tests.by_hand import distance_km
from tests.support import collect_dicts, make_df, make_landed_df, collect_row_counts

CENTRES = [(0, 0), (10, 180), (89.9, 0), (-90, 0), (45, 45)]


def random_point_near_centre(rng: Random) -> tuple[float, float]:
    latitude, longitude = rng.choice(CENTRES)
    longitude_offset = (
        rng.uniform(-180, 180) if abs(latitude) > 80 else rng.uniform(-1, 1)
    )
    return (
        max(-90.0, min(90.0, latitude + rng.uniform(-1, 1))),
        (longitude + longitude_offset + 180) % 360 - 180,
    )


def located(point: tuple[float, float], **columns) -> dict:
    return {"latitude": point[0], "longitude": point[1], **columns}


def test_nearest_place_matches_brute_force_search(spark, either_size):
    rng = Random(1)
    place_coords = [random_point_near_centre(rng) for _ in range(40)]
    place_coords += place_coords[:5]
    points = [random_point_near_centre(rng) for _ in range(500)] + [
        (lat, lon + 0.01) for lat, lon in place_coords if lon < 179
    ]
    places = [
        located(coords, place_id=place_id, city=f"town {place_id}")
        for place_id, coords in enumerate(place_coords)
    ]
    invalid_rows = [located((91.0, 0.0)), located((float("nan"), 0.0)), {}]

    landed_df = make_landed_df(spark, [*map(located, points), *invalid_rows])
    nearest_df = find_nearest_places(
        landed_df, make_df(spark, [*places, {"place_id": -1}], POSTAL_PLACE_SCHEMA)
    )
    for point, row in zip(points, collect_dicts(nearest_df, "record_id"), strict=True):
        km, place_id = min(
            (round(distance_km(point, coords), 8), place_id)
            for place_id, coords in enumerate(place_coords)
        )
        expected = (place_id, pytest.approx(km, abs=1e-6)) if km <= 50 else (None, None)
        assert (row["place_id"], row["distance_km"]) == expected, point


def test_dense_cells_connect_diagonally_and_across_antimeridian(spark):
    dense_points = [(0.1, 179.9), (0.3, 180.0), (0.6, -179.7), (-0.1, 5.0), (-0.6, 5.0)]
    sparse_points = [(-0.3, 5.0)] * 2
    rows = (
        located(point, username=f"user{i}")
        for i, point in enumerate(dense_points * 3 + sparse_points)
    )
    assert collect_row_counts(dense_areas(make_landed_df(spark, rows))) == Counter(
        [(0, 719, 3, 9), (-1, 20, 1, 3), (-3, 20, 1, 3)]
    )

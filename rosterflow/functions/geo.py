"""Spherical geometry for rows with ``latitude`` and ``longitude`` columns.

Points are represented as unit vectors, so the antimeridian and the poles need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are in range (inclusive). NaN is treated as out of range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def grid_index(coordinate_column: str, cell_degrees: float) -> Column:
    """Return the row or column index of the grid cell containing the coordinate."""
    return F.floor(F.col(coordinate_column) / cell_degrees).cast("int")


def unit_vector() -> dict[str, Column]:
    """Convert latitude and longitude to the unit vector components ``x``, ``y`` and ``z``."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def squared_chord(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance between two points."""
    x, y, z = (a_i - b_i for a_i, b_i in zip(a, b))
    return x * x + y * y + z * z


def great_circle_km(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Return the great-circle distance in km between unit vectors, accurate even for nearby or antipodal points."""
    antipode = [-component for component in b]
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(squared_chord(a, b)), F.sqrt(squared_chord(a, antipode)))
    )

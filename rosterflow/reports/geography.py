"""Geospatial reports on account locations and the consistency of addresses with coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.geo import (
    AXES,
    grid_index,
    has_valid_coordinates,
    unit_vector,
)
from rosterflow.operators import accounts
from rosterflow.operators.components import connected_components
from rosterflow.operators.enrichment import with_zip
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.nearest import find_nearest_by_key, find_nearest_within
from rosterflow.storage import materialize

# Grid cell size in degrees at zoom levels 0, 1 and 2.
ZOOM_CELL_DEGREES = (8, 1, 0.125)

_AREA_CELL_DEGREES = 0.25
_AREA_ROWS_PER_HEMISPHERE = int(90 / _AREA_CELL_DEGREES)
_AREA_COLUMNS = int(360 / _AREA_CELL_DEGREES)


def build_density_map(landed: DataFrame) -> DataFrame:
    """Count accounts per grid cell at each zoom level, with the cell's most frequent nation."""
    min_cell_degrees = min(ZOOM_CELL_DEGREES)
    locations = accounts.get_current_locations(landed, "nation")
    counts = locations.groupBy(
        grid_index("latitude", min_cell_degrees).alias("row"),
        grid_index("longitude", min_cell_degrees).alias("column"),
        "nation",
    ).count()

    scale_factors = F.lit([size / min_cell_degrees for size in ZOOM_CELL_DEGREES])
    with_zoom = counts.select("*", F.posexplode(scale_factors).alias("zoom", "width"))
    cell_indices = {
        "cell_row": F.floor(F.col("row") / F.col("width")),
        "cell_col": F.floor(F.col("column") / F.col("width")),
    }
    nation_counts = with_zoom.groupBy(
        "zoom",
        *(index.cast("int").alias(name) for name, index in cell_indices.items()),
        "nation"
    ).agg(F.sum("count").alias("accounts"))
    sort_key = F.when(
        F.col("nation").isNotNull(), F.struct(-F.col("accounts"), "nation")
    )
    return nation_counts.groupBy("zoom", *cell_indices).agg(
        F.sum("accounts").alias("accounts"),
        F.min(sort_key)["nation"].alias("top_nation"),
    )


def find_nearest_places(
    landed: DataFrame, places: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Find the nearest postal place within ``radius_km``, if any, for each row with valid coordinates."""
    matches = find_nearest_within(
        _to_unit_vectors(landed, "record_id", "nation"),
        _to_unit_vectors(places, "place_id"),
        radius_km,
    )
    place_details = places.select(
        "place_id",
        F.col("city").alias("place_city"),
        F.col("nation").alias("place_nation"),
    )
    return (
        LookupTable(place_details, ["place_id"])
        .join(matches.select("record_id", "nation", "nearest.*"))
        .withColumn("same_nation", F.col("nation") == F.col("place_nation"))
        .select("record_id", "place_id", "place_city", "distance_km", "same_nation")
    )


def find_postcode_mismatches(
    landed: DataFrame, places: DataFrame, tolerance_km: float = 100
) -> DataFrame:
    """Find rows more than ``tolerance_km`` from every place with the same nation and postcode."""
    join_keys = ["nation", "zip"]
    hashed_places = materialize(
        _to_unit_vectors(with_zip(places), "place_id", *join_keys), "hashed-places"
    )
    matches = find_nearest_by_key(
        _to_unit_vectors(
            landed.dropna(subset=join_keys), "record_id", "username", *join_keys
        ),
        hashed_places,
        join_keys,
    )
    return matches.select("record_id", "username", "nearest.*").where(
        F.col("distance_km") > tolerance_km
    )


def dense_areas(landed: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Cluster adjacent quarter-degree cells with at least ``min_accounts`` each, wrapping at the antimeridian.

    Each area is identified by its southernmost cell, with ties going to the westernmost.
    """

    def encode_cell_id(row: Column, column: Column) -> Column:
        return (row + _AREA_ROWS_PER_HEMISPHERE) * _AREA_COLUMNS + F.pmod(
            column + _AREA_COLUMNS // 2, F.lit(_AREA_COLUMNS)
        )

    def decode_cell_id(id_column: str) -> tuple[Column, Column]:
        row = (
            F.floor(F.col(id_column) / _AREA_COLUMNS).cast("int")
            - _AREA_ROWS_PER_HEMISPHERE
        )
        return row, F.col(id_column) % _AREA_COLUMNS - _AREA_COLUMNS // 2

    cell_id = encode_cell_id(
        grid_index("latitude", _AREA_CELL_DEGREES),
        grid_index("longitude", _AREA_CELL_DEGREES),
    )
    cell_counts = (
        accounts.get_current_locations(landed)
        .groupBy(cell_id.alias("node"))
        .agg(F.count("*").alias("accounts"))
    )
    dense_cells = materialize(
        cell_counts.where(F.col("accounts") >= min_accounts), "dense-cells"
    )

    row, column = decode_cell_id("node")
    forward_neighbours = [
        encode_cell_id(row + north, column + east)
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    )
    edges = candidate_edges.join(dense_cells.select(F.col("node").alias("b")), "b")

    labelled_cells = dense_cells.join(connected_components(edges), "node", "left")
    areas = labelled_cells.groupBy(F.coalesce("component", "node").alias("area")).agg(
        F.count("*").alias("cells"), F.sum("accounts").alias("accounts")
    )
    row, column = decode_cell_id("area")
    return areas.select(
        row.alias("cell_row"), column.alias("cell_col"), "cells", "accounts"
    )


def _to_unit_vectors(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.where(has_valid_coordinates())
        .withColumns(unit_vector())
        .select(*columns, *AXES)
    )

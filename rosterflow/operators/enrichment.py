"""Enrich batch or streaming profiles with data from lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.hashing import postcode_hash
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.projection import select_once
from rosterflow.storage import materialize


def with_zip(places: DataFrame) -> DataFrame:
    """Add ``zip``, the hashed postcode used as a join key between postal places and profiles."""
    hashed = places.withColumn("zip", postcode_hash(F.col("postcode")))
    return select_once(hashed, places.columns, [F.col("zip")])


def enrich_profiles(
    profiles: DataFrame, countries: DataFrame, places: DataFrame
) -> DataFrame:
    """Add ``country_code``, ``world_region`` and ``postal_city``, which are null where there is no match.

    Postcodes are deduplicated per nation, keeping the lowest ``place_id``, so the join does not fan out.
    """
    cities = (
        with_zip(places)
        .groupBy("nation", "zip")
        .agg(F.min_by("city", "place_id").alias("postal_city"))
    )
    country_lookup = LookupTable(
        countries.select("nation", "country_code", "world_region"), ["nation"]
    )
    city_lookup = LookupTable(materialize(cities, "towns"), ["nation", "zip"])
    enriched = city_lookup.join(country_lookup.join(profiles))
    return enriched.select(
        *profiles.columns, "country_code", "world_region", "postal_city"
    )

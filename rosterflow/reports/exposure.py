"""Privacy reports on stored personal data and re-identification risk."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import sum_if
from rosterflow.functions.profile import email_key, null_if_blank
from rosterflow.operators import accounts
from rosterflow.operators.enrichment import with_zip
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.storage import materialize


def measure_postcode_hash_exposure(landed: DataFrame, places: DataFrame) -> DataFrame:
    """Count the postcode hashes per nation that a dictionary attack with a public postcode list would reveal."""
    hash_lookup = LookupTable(
        with_zip(places).select("zip", F.lit(True).alias("exposed")).distinct(), ["zip"]
    )
    hash_counts = hash_lookup.join(landed.groupBy("nation", "zip").count())
    nation_stats = hash_counts.groupBy("nation").agg(
        sum_if(F.col("zip").isNotNull(), "count").alias("hashed_rows"),
        sum_if(F.col("exposed"), "count").alias("exposed_rows"),
        F.count("zip").alias("hashes"),
        F.count("exposed").alias("exposed_hashes"),
    )
    return nation_stats.withColumn(
        "exposed_share", F.try_divide("exposed_rows", "hashed_rows")
    )


def measure_reidentification_risk(
    landed: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Count the accounts per nation that fail k-anonymity on city, gender and age, with k = ``min_group_size``."""
    quasi_identifiers = ["nation", "city", "gender", "age"]
    group_sizes = (
        accounts.current(landed, *quasi_identifiers)
        .groupBy(*quasi_identifiers)
        .agg(F.count("*").alias("size"))
    )
    nation_stats = group_sizes.groupBy("nation").agg(
        F.sum("size").alias("accounts"),
        F.count("*").alias("peer_groups"),
        F.min("size").alias("smallest_group"),
        F.count_if(F.col("size") == 1).alias("unique_accounts"),
        sum_if(F.col("size") < min_group_size, "size").alias("at_risk_accounts"),
    )
    return nation_stats.withColumn(
        "at_risk_share", F.col("at_risk_accounts") / F.col("accounts")
    )


def count_rows_per_erasure(
    requests: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows matching each erasure request in each profile store, as ``<store>_rows``.

    Uses inclusion-exclusion: username matches plus email matches, minus rows matching both. Each term is
    aggregated before the join, so requests never fan out to individual rows.
    """
    identifiers = [
        null_if_blank(F.col("username")).alias("username"),
        email_key(F.col("email")).alias("email"),
    ]
    tagged_stores = (
        df.select(*identifiers, F.lit(name).alias("store"))
        for name, df in stores.items()
    )
    count_exprs = (F.count_if(F.col("store") == name).alias(name) for name in stores)
    store_counts = materialize(
        reduce(DataFrame.union, tagged_stores)
        .groupBy("username", "email")
        .agg(*count_exprs),
        "rows-held",
    )

    normalized_requests = requests.select("erasure_id", "requested_at", *identifiers)
    with_counts = normalized_requests
    for match_type, join_keys in {
        "by_username": ["username"],
        "by_email": ["email"],
        "by_both": ["username", "email"],
    }.items():
        counts = store_counts.groupBy(*join_keys).agg(
            F.struct(*(F.sum(name).alias(name) for name in stores)).alias(match_type)
        )
        with_counts = salted_join(
            with_counts, counts, join_keys, sample=normalized_requests
        )

    def count_matching_rows(store: str) -> Column:
        by_username, by_email, by_both = (
            F.coalesce(F.col(match_type)[store], F.lit(0))
            for match_type in ("by_username", "by_email", "by_both")
        )
        return (by_username + by_email - by_both).alias(f"{store}_rows")

    return with_counts.select(
        "erasure_id", "requested_at", *map(count_matching_rows, stores)
    )

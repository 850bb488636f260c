"""Entity resolution reports on likely duplicate and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.profile import email_key, has_account, phone_key
from rosterflow.operators import accounts
from rosterflow.operators.components import connected_components
from rosterflow.operators.joins import many_to_many_join, salted_join
from rosterflow.operators.similarity import find_similar_pairs
from rosterflow.storage import materialize

_ADDRESS_KEYS = ["zip", "address"]


def find_duplicate_pairs(landed: DataFrame) -> DataFrame:
    """Find all account pairs at the same address whose lowercased names have an edit distance of at most two.

    Cost scales with the number of accounts and similar names, not quadratically with accounts per address.
    """
    latest = accounts.current(landed, "full_name", *_ADDRESS_KEYS).dropna()
    profiles = materialize(
        latest.select("username", F.lower("full_name").alias("name"), *_ADDRESS_KEYS),
        "people",
    )
    profiles = profiles.withColumn("home", F.xxhash64(*_ADDRESS_KEYS))
    shared_addresses = (
        profiles.groupBy("home").count().where(F.col("count") > 1).select("home")
    )
    candidates = materialize(
        salted_join(profiles, shared_addresses, ["home"], "left_semi").drop("home"),
        "neighbours",
    )

    name_counts = materialize(
        candidates.groupBy(*_ADDRESS_KEYS, "name").count(), "names"
    )
    exact_matches = name_counts.where(F.col("count") > 1).select(
        *_ADDRESS_KEYS, "name", "name", F.lit(0)
    )
    pairs = find_similar_pairs(name_counts, _ADDRESS_KEYS, "name").union(exact_matches)
    for side in "ab":
        side_accounts = candidates.select(
            *_ADDRESS_KEYS,
            F.col("name").alias(f"text_{side}"),
            F.col("username").alias(side),
        )
        pairs = many_to_many_join(
            side_accounts, pairs, [*_ADDRESS_KEYS, f"text_{side}"], row_id=side
        )

    return pairs.where((F.col("distance") > 0) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("username_a"),
        F.greatest("a", "b").alias("username_b"),
        F.col("distance").alias("name_distance"),
    )


def group_linked_accounts(landed: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared emails or phone numbers."""
    account_contacts = materialize(
        landed.where(has_account()).select("username", "email", "phone").distinct(),
        "contacts",
    )
    email = F.when(F.col("email").contains("@"), email_key(F.col("email")))
    contacts = account_contacts.select(
        "username",
        F.explode(F.array(email, phone_key(F.col("phone")))).alias("contact"),
    ).dropna()

    # Linking every account that shares a contact to the minimum username connects them with one edge each.
    username_bounds = contacts.groupBy("contact").agg(
        F.min("username").alias("b"), F.max("username").alias("last")
    )
    shared_contacts = username_bounds.where(F.col("b") != F.col("last")).select(
        "contact", "b"
    )
    edges = salted_join(contacts, shared_contacts, ["contact"], "inner").select(
        F.col("username").alias("a"), "b"
    )

    components = connected_components(edges).withColumnRenamed("node", "username")
    all_accounts = account_contacts.select("username").distinct()
    return all_accounts.join(components, "username", "left").select(
        "username",
        F.coalesce("component", "username").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )

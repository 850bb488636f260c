"""Analytics reports and models built on user profiles."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rosterflow.models import anomalies, matching, nations, volume
from rosterflow.models.segments import Segments
from rosterflow.operators import accounts
from rosterflow.operators.messages import decode_fields
from rosterflow.reports import audience, geography, identity, sketches
from rosterflow.sinks.commits import replace_table
from rosterflow.sources.tables import TableReader
from rosterflow.storage import new_scratch_path, materialize

NATION_TRAINING_END = datetime(2025, 4, 17, tzinfo=timezone.utc)
FORECAST_START = datetime(2025, 4, 24, tzinfo=timezone.utc)


def demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current accounts by nation, gender and age band, with all subtotals."""
    return audience.summarize_demographics(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly user growth per nation."""
    return audience.count_monthly_registrations(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def top_cities_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the most current accounts in each nation."""
    return audience.find_top_cities(TableReader(spark, data_dir)["landed_profiles"])


def email_domain_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares and concentration of email domains among current accounts."""
    return audience.compute_email_domain_shares(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's account count relative to its population, and its median user age."""
    tables = TableReader(spark, data_dir)
    return audience.compute_country_coverage(
        tables["landed_profiles"], tables["countries"]
    )


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account relocations between countries."""
    tables = TableReader(spark, data_dir)
    return audience.summarize_relocations(
        tables["landed_profiles"], tables["countries"]
    )


def weekly_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new accounts."""
    return audience.compute_cohort_retention(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def account_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current accounts per grid cell at three zoom levels."""
    return geography.build_density_map(TableReader(spark, data_dir)["landed_profiles"])


def nearest_postal_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest postal place for each landed row and check whether it is in the row's nation."""
    tables = TableReader(spark, data_dir)
    return geography.find_nearest_places(
        tables["landed_profiles"], tables["postal_places"]
    )


def postcode_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed rows whose coordinates are far from their postcode's location."""
    tables = TableReader(spark, data_dir)
    return geography.find_postcode_mismatches(
        tables["landed_profiles"], tables["postal_places"]
    )


def dense_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of current accounts."""
    return geography.dense_areas(TableReader(spark, data_dir)["landed_profiles"])


def duplicate_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with the same address and a fuzzy name match."""
    return identity.find_duplicate_pairs(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared emails or phone numbers."""
    return identity.group_linked_accounts(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily account sketches and use them to estimate daily, weekly and monthly active accounts."""
    daily_sketches = sketches.build_daily_account_sketches(
        TableReader(spark, data_dir)["landed_profiles"]
    )
    return sketches.estimate_active_accounts(
        replace_table(daily_sketches, new_scratch_path(spark, "account-sketches"))
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the account overlap between the landed table, the legacy table and the topic."""
    tables = TableReader(spark, data_dir)
    topic_usernames = decode_fields(tables.profile_messages(), ["username"], keep=())
    return sketches.estimate_account_overlap(
        {
            "landed": tables["landed_profiles"],
            "legacy": tables["legacy_profiles"],
            "topic": topic_usernames,
        }
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of twenty geographic clusters, and assign each current account to one."""
    locations = materialize(
        accounts.get_current_locations(TableReader(spark, data_dir)["landed_profiles"]),
        "located-accounts",
    )
    model_path = new_scratch_path(spark, "segments")
    Segments.fit(locations).save(spark, model_path)
    return (
        Segments.load(spark, model_path).assign(locations).drop("latitude", "longitude")
    )


def predict_missing_nation(
    spark: SparkSession, data_dir: str, trained_until: datetime = NATION_TRAINING_END
) -> DataFrame:
    """Train a model on coordinates and predict the nation of each account outside the training set."""
    tables = TableReader(spark, data_dir)
    model_path = new_scratch_path(spark, "nation-model")
    return nations.predict_nations(
        tables["landed_profiles"], tables["countries"], trained_until, model_path
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly landing volume from the history before ``cutoff``."""
    return volume.forecast_week(TableReader(spark, data_dir)["landed_profiles"], cutoff)


def learned_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn match weights for record linkage and score likely account pairs."""
    return matching.find_probable_matches(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def unusual_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by anomaly score to identify potentially fake or corrupt profiles."""
    return anomalies.score_account_anomalies(
        TableReader(spark, data_dir)["landed_profiles"]
    )

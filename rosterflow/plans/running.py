"""Streaming jobs that update their results incrementally. Each processes the backlog and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.profile import has_account
from rosterflow.operators.bloom import BloomFilter
from rosterflow.sources.tables import TableReader
from rosterflow.storage import new_scratch_path
from rosterflow.streaming.accounts import (
    AccountBursts,
    ContactChanges,
    CurrentProfiles,
    NewAccounts,
)
from rosterflow.streaming.replies import (
    RequestTimeoutDetector,
    union_requests_and_responses,
)
from rosterflow.streaming.screening import KnownAccountTagger
from rosterflow.streaming.totals import (
    NationTotals,
    MalformedMessageAlerts,
    WindowCounts,
)


def upsert_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table of current profiles from the landed history and upsert topic messages into it."""
    tables = TableReader(spark, data_dir)
    current_profiles = CurrentProfiles(
        spark, new_scratch_path(spark, "current-profiles")
    )
    current_profiles.create_from(tables["landed_profiles"])
    return current_profiles.catch_up(tables.profile_stream())


def stream_nation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running message counts and age statistics per nation and gender."""
    totals = NationTotals(spark, new_scratch_path(spark, "nation-totals"))
    return totals.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct usernames per nation in five-minute event-time windows."""
    counts = WindowCounts(spark, new_scratch_path(spark, "window-counts"))
    return counts.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_unreadable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malformed message rate over a one-hour sliding window and flag likely producer failures."""
    alerts = MalformedMessageAlerts(spark, new_scratch_path(spark, "unreadable-alerts"))
    return alerts.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's messages, starting a new session after a gap of more than 30 minutes."""
    bursts = AccountBursts(spark, new_scratch_path(spark, "account-bursts"))
    return bursts.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts on the topic that are not in the landed table."""
    tables = TableReader(spark, data_dir)
    new_accounts = NewAccounts(
        spark,
        new_scratch_path(spark, "new-accounts"),
        lambda: tables["landed_profiles"],
    )
    return new_accounts.catch_up(tables.profile_stream())


def stream_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of each account's email and phone number."""
    changes = ContactChanges(spark, new_scratch_path(spark, "contact-changes"))
    return changes.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API request, flagged if no response arrived within two minutes."""
    tables = TableReader(spark, data_dir)
    events = union_requests_and_responses(
        tables.stream("fetch_requests"), tables.stream("api_responses")
    )
    return RequestTimeoutDetector(
        spark, new_scratch_path(spark, "overdue-requests")
    ).catch_up(events)


def approx_known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each message's account as probably known or definitely new, using only a Bloom filter."""
    tables = TableReader(spark, data_dir)
    accounts = tables["landed_profiles"].where(has_account())
    bloom_filter = BloomFilter.build(
        accounts, "username", new_scratch_path(spark, "known-accounts")
    )
    return KnownAccountTagger(
        spark, new_scratch_path(spark, "tagged"), bloom_filter
    ).catch_up(tables.profile_stream())

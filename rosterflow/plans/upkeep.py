"""Maintenance jobs that rewrite the landed history or derive account tables from it."""

import os
import secrets
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rosterflow.maintenance import privacy, repair
from rosterflow.operators import accounts
from rosterflow.sinks.commits import replace_table
from rosterflow.sources.tables import TableReader
from rosterflow.storage import new_scratch_path, write_new

LAST_EXPORT = datetime(2025, 4, 1, tzinfo=timezone.utc)
RETENTION_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest landed record, with its first-seen timestamp and row count."""
    return accounts.current_profiles(TableReader(spark, data_dir)["landed_profiles"])


def best_known_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each account's records into one profile with the latest populated value of every field."""
    return accounts.best_known_profiles(TableReader(spark, data_dir)["landed_profiles"])


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each account's address and contact details."""
    return replace_table(
        accounts.history(TableReader(spark, data_dir)["landed_profiles"]),
        new_scratch_path(spark, "history"),
    )


def profile_change_feed(
    spark: SparkSession, data_dir: str, last_export: datetime = LAST_EXPORT
) -> DataFrame:
    """Return the accounts inserted or updated since the last export, with their changed fields."""
    return accounts.get_changes_since(
        TableReader(spark, data_dir)["landed_profiles"], last_export
    )


def migrate_legacy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table to the lossless schema, writing it to a new directory."""
    return write_new(
        repair.to_lossless(TableReader(spark, data_dir)["legacy_profiles"]),
        new_scratch_path(spark, "migrated"),
    )


def recover_legacy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each legacy row's lost postcode hash and picture from the account's later rows."""
    tables = TableReader(spark, data_dir)
    return repair.recover_lost_fields(
        tables["legacy_profiles"], tables["landed_profiles"]
    )


def erase_requested_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed table without the data subjects who requested erasure."""
    tables = TableReader(spark, data_dir)
    return privacy.erase(
        tables["landed_profiles"],
        tables["erasure_requests"],
        new_scratch_path(spark, "erased"),
    )


def expire_old_profiles(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Rewrite the landed table without superseded rows older than ``cutoff``, and count removals per day."""
    landed = TableReader(spark, data_dir)["landed_profiles"]
    return privacy.count_removed_rows_by_day(
        landed, privacy.expire(landed, cutoff, new_scratch_path(spark, "retained"))
    )


def masked_export(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Export a pseudonymized copy of the landed table for analysts, without direct identifiers.

    The key defaults to ``ROSTERFLOW_MASKING_KEY``. If that is also unset, a random per-process key is
    used, so the export cannot be linked to exports from any other process.
    """
    key = (
        key
        or os.environ.get(privacy.MASKING_KEY_ENV_VAR, "").encode()
        or _generate_ephemeral_key()
    )
    return write_new(
        privacy.mask(TableReader(spark, data_dir)["landed_profiles"], key),
        new_scratch_path(spark, "export"),
    )


@cache
def _generate_ephemeral_key() -> bytes:
    return secrets.token_bytes(32)

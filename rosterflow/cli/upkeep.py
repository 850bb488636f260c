"""Maintenance commands that repair or rewrite stored tables. Input data is never deleted."""

import logging
import os
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from rosterflow.cli import options
from rosterflow.cli.options import (
    BROKER_OPTIONS,
    RESPONSES_OPTION,
    STATE_OPTION,
    command,
    option,
    path,
)
from rosterflow.errors import FeedError
from rosterflow.functions.instants import utc_midnight
from rosterflow.maintenance import privacy, repair
from rosterflow.maintenance.compaction import TARGET_FILE_BYTES, Compactor
from rosterflow.operators import responses
from rosterflow.schemas import DECLARED_SCHEMA, RESPONSE_SCHEMA
from rosterflow.sinks.commits import SnapshotTable, read_table, replace_table
from rosterflow.storage import write_new
from rosterflow.streaming.quarantine import QuarantineRoutingLanding

logger = logging.getLogger(__name__)

_LANDED_TABLE_OPTION = path("--table", "the landed table")
_OUTPUT_DIR_OPTION = path("--output", "a new folder for the Parquet files")
_VERSIONED_OUTPUT_OPTION = path(
    "--output",
    "a versioned table, which gets a new version; an input of that kind may be given again",
)


@command(RESPONSES_OPTION, _VERSIONED_OUTPUT_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the profile table from stored responses, including every result in bulk responses."""
    replace_table(
        responses.extract_all_profiles(
            spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
        ),
        args.output,
    )


@command(STATE_OPTION)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess the quarantined messages of a quarantined-landing job, recovering them where possible."""
    QuarantineRoutingLanding(spark, args.state).replay()


@command(
    BROKER_OPTIONS,
    path("--table", "a table of decoded messages in daily folders"),
    option(
        "--day", type=date.fromisoformat, required=True, help="UTC date, as YYYY-MM-DD"
    ),
)
def reland(spark: SparkSession, args: Namespace) -> None:
    """Reprocess one day of messages from the topic and overwrite that day's table partition."""
    messages_df = options.broker(args).read(
        spark, [args.topic], since=utc_midnight(args.day)
    )
    repair.reprocess_day(
        messages_df, repair.daily_messages_table(spark, args.table), args.day
    )


@command(
    path("--table", "a flat folder of small Parquet files"),
    path("--output", "the table of daily folders"),
    option("--time-column", default="landed_at", help="(default: %(default)s)"),
    option("--date-column", default="landed_date", help="(default: %(default)s)"),
    option(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to aim for"
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a directory of small files into larger files partitioned by date."""
    Compactor(spark, args.table, args.output, args.time_column, args.date_column).run(
        args.file_bytes
    )


@command(path("--table", "a table in the declared types"), _OUTPUT_DIR_OPTION)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a table from the declared schema to the lossless schema."""
    write_new(
        repair.to_lossless(spark.read.schema(DECLARED_SCHEMA).parquet(args.table)),
        args.output,
    )


@command(
    _LANDED_TABLE_OPTION,
    path("--requests", "Parquet table with username and email"),
    _VERSIONED_OUTPUT_OPTION,
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Write a table that excludes users who requested erasure."""
    retained_df = privacy.erase(
        read_table(spark, args.table), spark.read.parquet(args.requests), args.output
    )
    _warn_superseded_versions(SnapshotTable(spark, args.output, retained_df.schema))


@command(
    _LANDED_TABLE_OPTION,
    option(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC date to keep, as YYYY-MM-DD",
    ),
    _VERSIONED_OUTPUT_OPTION,
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Write a table that excludes rows older than the retention cutoff, always keeping each account's latest row."""
    retained_df = privacy.expire(
        read_table(spark, args.table), utc_midnight(args.before), args.output
    )
    _warn_superseded_versions(SnapshotTable(spark, args.output, retained_df.schema))


@command(_LANDED_TABLE_OPTION, _OUTPUT_DIR_OPTION)
def mask(spark: SparkSession, args: Namespace) -> None:
    """Export a table without direct identifiers. The pseudonymization key is read from the environment."""
    key = os.environ.get(privacy.MASKING_KEY_ENV_VAR)
    if not key:
        raise FeedError(
            f"the export needs {privacy.MASKING_KEY_ENV_VAR} in the environment"
        )
    write_new(privacy.mask(read_table(spark, args.table), key.encode()), args.output)


def _warn_superseded_versions(table: SnapshotTable) -> None:
    for version_dir in table.superseded():
        logger.warning(
            "%s still holds the removed rows; delete it once nobody reads it",
            version_dir,
        )


COMMANDS = (backfill, replay, reland, compact, migrate, erase, expire, mask)

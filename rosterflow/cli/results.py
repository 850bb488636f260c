"""Commands for running streaming jobs and plans and exporting their results."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rosterflow.cli import options
from rosterflow.cli.options import BROKER_OPTIONS, STATE_OPTION, command, option
from rosterflow.errors import FeedError
from rosterflow.plans import build_catalog
from rosterflow.sinks.commits import read_table
from rosterflow.streaming.accounts import (
    AccountBursts,
    ContactChanges,
    CurrentProfiles,
    NewAccounts,
)
from rosterflow.streaming.job import StreamJob
from rosterflow.streaming.quarantine import QuarantineRoutingLanding
from rosterflow.streaming.screening import DeduplicatedLanding, ErasureFilteredLanding
from rosterflow.streaming.totals import (
    FinalizedWindowCounts,
    NationTotals,
    MalformedMessageAlerts,
    WindowCounts,
)

_JOBS = {
    "quarantined-landing": QuarantineRoutingLanding,
    "deduplicated-landing": DeduplicatedLanding,
    "erasure-screened-landing": ErasureFilteredLanding,
    "current-profiles": CurrentProfiles,
    "new-accounts": NewAccounts,
    "contact-changes": ContactChanges,
    "account-bursts": AccountBursts,
    "nation-totals": NationTotals,
    "window-counts": WindowCounts,
    "closed-windows": FinalizedWindowCounts,
    "unreadable-alerts": MalformedMessageAlerts,
}

_JOB_OPTION = option("job", choices=_JOBS)
_RESULT_OUTPUT_OPTION = option(
    "--output",
    metavar="PATH",
    help="a new folder for the result as Parquet; by default it is shown",
)


@command(
    _JOB_OPTION,
    STATE_OPTION,
    BROKER_OPTIONS,
    options.trigger("1 minute"),
    option(
        "--table",
        metavar="PATH",
        help="the erasure requests to screen by, or the landed table for current-profiles and new-accounts",
    ),
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that consumes the topic and updates its stored result."""
    job = _create_job(spark, args.job, args.state, args.table)
    if isinstance(job, CurrentProfiles) and args.table:
        job.create_from(read_table(spark, args.table))
    job.start(
        options.broker(args).subscribe(spark, [args.topic]), options.interval(args)
    ).awaitTermination()


@command(_JOB_OPTION, STATE_OPTION, _RESULT_OUTPUT_OPTION)
def export(spark: SparkSession, args: Namespace) -> None:
    """Show or write the current result of a streaming job. The job can keep running."""
    _write_or_show(_create_job(spark, args.job, args.state).read(), args.output)


@command(
    option(
        "plan", choices=build_catalog(), metavar="plan", help="see the command list"
    ),
    options.path("--data", "folder with the tables"),
    _RESULT_OUTPUT_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a directory of tables, and show or write its result."""
    _write_or_show(build_catalog()[args.plan](spark, args.data), args.output)


def _create_job(
    spark: SparkSession, name: str, state_dir: str, table_path: str | None = None
) -> StreamJob | QuarantineRoutingLanding:
    def load_table() -> DataFrame:
        if not table_path:
            raise FeedError(f"{name} needs --table")
        return read_table(spark, table_path)

    job_class = _JOBS[name]
    return (
        job_class(spark, state_dir, load_table)
        if job_class in (ErasureFilteredLanding, NewAccounts)
        else job_class(spark, state_dir)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


COMMANDS = (follow, export, run)

"""Commands for fetching, publishing and landing profiles."""

import json
import time
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.cli import options
from rosterflow.cli.options import (
    BROKER_OPTIONS,
    DATA_LOSS_OPTION,
    RESPONSES_OPTION,
    STATE_OPTION,
    STREAM_OUTPUT_OPTIONS,
    TYPES_OPTION,
    command,
    option,
)
from rosterflow.errors import FeedError
from rosterflow.maintenance import publishing
from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sinks.commits import read_table
from rosterflow.sinks.files import FORMATS, FileTable
from rosterflow.sources.files import stream_files
from rosterflow.sources.http import FetchLimits, fetch_and_store
from rosterflow.sources.tables import TableReader
from rosterflow.storage import Location, write_new
from rosterflow.streaming.audited import AuditedLanding
from rosterflow.streaming.curation import CuratedLanding
from rosterflow.streaming.feed import Feed, fetch_and_ingest
from rosterflow.streaming.ingest import Ingest
from rosterflow.streaming.landing import (
    DATED_PARTITION_COLUMNS,
    LIVE_TRIGGER_INTERVAL,
    dated_rows,
    landed_rows,
    stamped_rows,
)
from rosterflow.streaming.rekeying import KEYED_TOPIC, RekeyingJob

# Row transform and partition columns for each landing table layout.
_LAYOUTS = {
    "plain": (landed_rows, ()),
    "stamped": (stamped_rows, ()),
    "dated": (dated_rows, DATED_PARTITION_COLUMNS),
}

_REQUEST_OPTIONS = options.combine_options(
    options.mutually_exclusive(
        option(
            "--requests", metavar="PATH", help="Parquet table with request_id and url"
        ),
        option("--url", help="one URL to call repeatedly"),
    ),
    option(
        "--calls",
        type=int,
        default=12,
        help="how often to call --url (default: %(default)s)",
    ),
    option(
        "--timeout",
        type=float,
        default=FetchLimits.timeout_seconds,
        help="seconds per call",
    ),
    option(
        "--tasks",
        type=int,
        default=FetchLimits.tasks,
        help="Spark tasks that make calls",
    ),
    option(
        "--calls-per-task",
        type=int,
        default=FetchLimits.calls_per_task,
        help="open calls in each task",
    ),
)


@command(_REQUEST_OPTIONS, RESPONSES_OPTION)
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Call the API and store the raw responses."""
    fetch_and_store(
        _load_requests(spark, args), args.responses, limits=_build_fetch_limits(args)
    )


@command(RESPONSES_OPTION, STATE_OPTION, BROKER_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the responses stored since the last run, print the counts and exit."""
    job = Ingest(
        spark, args.state, options.get_producer_broker(spark, args), args.topic
    )
    print(
        json.dumps(
            asdict(
                job.run(
                    stream_files(
                        spark, args.responses, RESPONSE_SCHEMA, args.max_per_batch
                    )
                )
            )
        )
    )


@command(
    _REQUEST_OPTIONS,
    STATE_OPTION,
    BROKER_OPTIONS,
    options.path("--output", "folder to which the outcome of each call is appended"),
)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Fetch and ingest in one run, recording each request's partition and offset or why it was not published."""
    job = Ingest(
        spark, args.state, options.get_producer_broker(spark, args), args.topic
    )
    fetch_and_ingest(
        _load_requests(spark, args), job, limits=_build_fetch_limits(args)
    ).write.mode("append").parquet(args.output)


@command(
    options.path(
        "--requests", "Parquet table of the calls, with their runs and attempts"
    ),
    RESPONSES_OPTION,
    BROKER_OPTIONS,
    options.path("--output", "a new folder for the outcome of each run"),
)
def ingest_strictly(spark: SparkSession, args: Namespace) -> None:
    """Publish each run's profiles up to its first failed request, with one retry. Progress is not checkpointed."""
    if Location(spark, args.output).exists():
        raise FeedError(
            f"{args.output} exists, so these runs may have been published already"
        )
    requests_df = spark.read.parquet(args.requests)
    responses_df = spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
    outcomes_df = publishing.ingest_fail_fast(
        requests_df, responses_df, options.get_producer_broker(spark, args), args.topic
    )
    write_new(outcomes_df, args.output)


@command(
    BROKER_OPTIONS,
    STREAM_OUTPUT_OPTIONS,
    TYPES_OPTION,
    options.trigger(LIVE_TRIGGER_INTERVAL),
    DATA_LOSS_OPTION,
    option(
        "--format", choices=FORMATS, default="parquet", help="(default: %(default)s)"
    ),
    option(
        "--where", default="true", help="SQL condition that landed profiles must meet"
    ),
    option(
        "--layout",
        choices=_LAYOUTS,
        default="plain",
        help="stamped adds record_id and landed_at; dated makes folders by topic and day, and --topic may list several",
    ),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Decode messages from the topic and append them to a landing table."""
    if args.fail_on_data_loss and args.broker_folder:
        raise FeedError(
            "a folder can't tell that messages have expired; the command audit checks their offsets"
        )
    if "," in args.topic and args.layout != "dated":
        raise FeedError(
            "only --layout dated keeps the messages of several topics apart"
        )
    messages_df = options.broker(args).subscribe(
        spark, args.topic.split(","), args.fail_on_data_loss
    )
    transform, partition_columns = _LAYOUTS[args.layout]
    profiles_df = transform(messages_df, options.schema(args)).where(args.where)
    FileTable(args.output, args.checkpoint, args.format, partition_columns).start(
        profiles_df, options.interval(args)
    ).awaitTermination()


@command(
    RESPONSES_OPTION, STATE_OPTION, BROKER_OPTIONS, STREAM_OUTPUT_OPTIONS, TYPES_OPTION
)
def feed(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion and landing once, and reconcile their row counts."""
    broker = options.get_producer_broker(spark, args)
    table = FileTable(args.output, args.checkpoint)
    Feed(
        args.responses, args.state, broker, table, options.schema(args), args.topic
    ).run(spark)


@command(STATE_OPTION, BROKER_OPTIONS, options.trigger("1 minute"), DATA_LOSS_OPTION)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic to a landing table, logging offsets, data loss and lag for each batch."""
    landing = AuditedLanding(
        spark, args.state, options.broker(args), args.topic, args.fail_on_data_loss
    )
    landing.follow(options.interval(args)).awaitTermination()


@command(BROKER_OPTIONS, STREAM_OUTPUT_OPTIONS, options.trigger(LIVE_TRIGGER_INTERVAL))
def archive(spark: SparkSession, args: Namespace) -> None:
    """Append raw messages from all topics to a directory that can later be used as --broker-folder."""
    messages_df = options.broker(args).subscribe(spark, topics=None)
    FileTable(args.output, args.checkpoint).start(
        messages_df, options.interval(args)
    ).awaitTermination()


@command(
    options.path("--table", "a landed table in the lossless types"), BROKER_OPTIONS
)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish a landing table and print the number of messages delivered per partition."""
    broker = options.get_producer_broker(spark, args)
    print(
        json.dumps(
            publishing.republish(read_table(spark, args.table), broker, args.topic),
            sort_keys=True,
        )
    )


@command(
    RESPONSES_OPTION,
    BROKER_OPTIONS,
    options.path("--output", "the table of outcomes, which is replaced"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each valid response once, recording its partition and offset or error. Progress is not checkpointed."""
    responses_df = spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
    publishing.publish_with_outcomes(
        responses_df, options.get_producer_broker(spark, args), args.topic, args.output
    )


@command(
    STATE_OPTION,
    BROKER_OPTIONS,
    options.trigger("1 minute"),
    option("--keyed-topic", default=KEYED_TOPIC),
)
def rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy messages to another topic, keyed by username."""
    broker = options.broker(args)
    job = RekeyingJob(spark, args.state, broker, args.keyed_topic)
    job.start(
        broker.subscribe(spark, [args.topic]), options.interval(args)
    ).awaitTermination()


@command(
    STATE_OPTION,
    BROKER_OPTIONS,
    options.trigger("1 minute"),
    options.path(
        "--data", "folder with the tables erasure_requests, countries and postal_places"
    ),
)
def curate(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic to curated and quarantine tables, with a reconciliation summary covering every message."""
    job = CuratedLanding(spark, args.state, TableReader(spark, args.data))
    job.start(
        options.broker(args).subscribe(spark, [args.topic]), options.interval(args)
    ).awaitTermination()
    job.verify()


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.requests:
        return spark.read.parquet(args.requests)
    first_id = time.time_ns()
    return (
        spark.range(first_id, first_id + args.calls)
        .toDF("request_id")
        .withColumn("url", F.lit(args.url))
    )


def _build_fetch_limits(args: Namespace) -> FetchLimits:
    return FetchLimits(args.timeout, args.tasks, args.calls_per_task)


COMMANDS = (
    fetch,
    ingest,
    deliver,
    ingest_strictly,
    land,
    feed,
    audit,
    archive,
    republish,
    publish,
    rekey,
    curate,
)

"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rosterflow.schemas import DECLARED_SCHEMA, LOSSLESS_SCHEMA
from rosterflow.session import object_store_settings
from rosterflow.sources.brokers import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
)

#: Adds one or more arguments to a parser.
Option = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    handler: Handler
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[Handler], Command]:
    """Define a CLI command named after the decorated function, using its docstring as the help text."""
    return lambda handler: Command(handler, options)


def option(name: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def path(name: str, help_text: str) -> Option:
    return option(name, required=True, metavar="PATH", help=help_text)


def combine_options(*options: Option) -> Option:
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option, required: bool = True) -> Option:
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def trigger(default_interval: str) -> Option:
    return mutually_exclusive(
        option(
            "--interval",
            default=default_interval,
            help="time between batches (default: %(default)s)",
        ),
        option("--once", action="store_true", help="stop when the backlog is done"),
        required=False,
    )


_SCHEMAS = {"lossless": LOSSLESS_SCHEMA, "declared": DECLARED_SCHEMA}

RESPONSES_OPTION = path("--responses", "folder of stored API responses")
STATE_OPTION = path(
    "--state", "the job's own folder, for its checkpoint and its tables"
)
STREAM_OUTPUT_OPTIONS = combine_options(
    path("--output", "folder of the table, which may be an s3a:// path"),
    path("--checkpoint", "folder for the progress of this output"),
)
TYPES_OPTION = option(
    "--types",
    choices=_SCHEMAS,
    default="lossless",
    help="the column types (default: %(default)s)",
)
DATA_LOSS_OPTION = option(
    "--fail-on-data-loss", action="store_true", help="stop if messages expired unread"
)
BROKER_OPTIONS = combine_options(
    mutually_exclusive(
        option("--brokers", help="Kafka servers as host:port, separated by commas"),
        option(
            "--broker-folder", metavar="PATH", help="a shared folder in place of Kafka"
        ),
    ),
    option("--topic", default=DEFAULT_TOPIC, help="(default: %(default)s)"),
    option(
        "--partitions",
        type=int,
        help="partitions to deal to (default: Kafka chooses; a folder has 6)",
    ),
    option(
        "--client-id",
        default=KafkaBroker.client_id,
        help="the producer's name in the brokers' logs",
    ),
    option(
        "--max-per-batch", type=int, help="Kafka offsets, or files, to read per batch"
    ),
    option(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a client setting, as for TLS",
    ),
)
OBJECT_STORE_OPTIONS = combine_options(
    option(
        "--s3-endpoint",
        metavar="URL",
        help="an S3-compatible store; its keys come from the environment",
    ),
    option(
        "--s3-virtual-hosts",
        action="store_true",
        help="address buckets by host name, not by path",
    ),
)


def broker(args: Namespace) -> Broker:
    if args.broker_folder:
        return FolderBroker(
            args.broker_folder,
            args.partitions or DEFAULT_PARTITIONS,
            args.max_per_batch,
        )
    client_options = dict(setting.split("=", 1) for setting in args.kafka_option)
    return KafkaBroker(
        args.brokers,
        args.client_id,
        args.partitions,
        args.max_per_batch,
        client_options=client_options,
    )


def get_producer_broker(spark: SparkSession, args: Namespace) -> Broker:
    """Like :func:`broker`, but create the broker directory if missing. For consumers, that more likely means a typo."""
    producer_broker = broker(args)
    return (
        producer_broker.create(spark)
        if isinstance(producer_broker, FolderBroker)
        else producer_broker
    )


def schema(args: Namespace) -> StructType:
    return _SCHEMAS[args.types]


def interval(args: Namespace) -> str | None:
    return None if args.once else args.interval


def build_session_config(args: Namespace) -> dict[str, str]:
    return (
        object_store_settings(args.s3_endpoint, not args.s3_virtual_hosts)
        if args.s3_endpoint
        else {}
    )

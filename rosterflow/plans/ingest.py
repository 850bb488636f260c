"""Jobs that ingest profiles from API responses into the topic."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.maintenance import publishing
from rosterflow.operators import responses
from rosterflow.operators.messages import WIRE_SCHEMA, decode, value_text
from rosterflow.schemas import DECLARED_SCHEMA
from rosterflow.sinks.commits import replace_table
from rosterflow.sinks.files import FileTable
from rosterflow.sources.brokers import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    Broker,
    FolderBroker,
)
from rosterflow.sources.http import Endpoint, http_get
from rosterflow.sources.tables import TableReader
from rosterflow.storage import new_scratch_path
from rosterflow.streaming.feed import Feed, fetch_and_ingest
from rosterflow.streaming.ingest import Ingest
from rosterflow.streaming.rekeying import KEYED_TOPIC, RekeyingJob


def create_folder_broker(
    spark: SparkSession, partitions: int = DEFAULT_PARTITIONS
) -> FolderBroker:
    """Create a broker backed by an empty scratch directory."""
    return FolderBroker(new_scratch_path(spark, "broker"), partitions).create(spark)


def ingest_responses_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each valid response and return the topic's decoded messages."""
    ingest = Ingest(
        spark, new_scratch_path(spark, "ingest"), create_folder_broker(spark)
    )
    return decode(
        ingest.catch_up(TableReader(spark, data_dir).stream("api_responses")),
        WIRE_SCHEMA,
        keep=(),
    )


def ingest_live_api_to_broker(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    endpoint: Endpoint = http_get,
) -> DataFrame:
    """Call the API for every request, publish the profiles, and return each outcome as read back from the topic.

    ``endpoint`` makes real HTTP calls by default, and ``broker`` defaults to a new ``FolderBroker``.
    """
    ingest = Ingest(
        spark, new_scratch_path(spark, "ingest"), broker or create_folder_broker(spark)
    )
    return fetch_and_ingest(
        TableReader(spark, data_dir)["fetch_requests"], ingest, endpoint
    )


def responses_to_landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and landing end to end, reconcile their counts, and return the table with the declared schema."""
    feed = Feed(
        responses_path=TableReader(spark, data_dir).path("api_responses"),
        ingest_folder=new_scratch_path(spark, "ingest"),
        broker=create_folder_broker(spark),
        table=FileTable.under(new_scratch_path(spark, "landing")),
        schema=DECLARED_SCHEMA,
    )
    return feed.run(spark)


def ingest_fail_fast_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's profiles up to its first failed request, retry once, and report per run."""
    tables = TableReader(spark, data_dir)
    return publishing.ingest_fail_fast(
        tables["fetch_requests"],
        tables.for_parsing("api_responses"),
        create_folder_broker(spark),
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses that yield no profile, with their raw bodies and rejection reasons."""
    rejects = responses.rejects(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )
    return replace_table(rejects, new_scratch_path(spark, "rejects"))


def backfill_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the profile table directly from stored responses, including every result of a bulk response."""
    profiles = responses.extract_all_profiles(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )
    return replace_table(profiles, new_scratch_path(spark, "backfill"))


def republish_landed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed table to a new topic and return each message's raw text and decoded fields."""
    broker = create_folder_broker(spark)
    publishing.republish(TableReader(spark, data_dir)["landed_profiles"], broker)
    published = broker.read(spark, [DEFAULT_TOPIC]).withColumn("msg_text", value_text())
    return decode(published, WIRE_SCHEMA, keep=["msg_partition", "msg_text"])


def publish_with_delivery_outcomes(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish one profile per request with a valid response, and record its partition and offset or the broker error."""
    api_responses = TableReader(spark, data_dir).for_parsing("api_responses")
    return publishing.publish_with_outcomes(
        api_responses,
        broker or create_folder_broker(spark),
        topic,
        new_scratch_path(spark, "outcomes"),
    )


def rekey_topic_by_account(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    source_topic: str = DEFAULT_TOPIC,
    keyed_topic: str = KEYED_TOPIC,
) -> DataFrame:
    """Copy messages that belong to an account to a topic keyed by username, and return that topic's messages.

    Without a ``broker``, read the exported log and write to a new ``FolderBroker`` with four partitions.
    """
    messages = (broker or TableReader(spark, data_dir).broker).subscribe(
        spark, [source_topic]
    )
    target_broker = broker or create_folder_broker(spark, partitions=4)
    return RekeyingJob(
        spark, new_scratch_path(spark, "rekeying"), target_broker, keyed_topic
    ).catch_up(messages)

"""Jobs that land topic messages in storage. Each returns a result read back from its output."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.cleaning import clean_profiles
from rosterflow.operators.enrichment import enrich_profiles
from rosterflow.operators.messages import decode, describe_values
from rosterflow.schemas import (
    DECLARED_SCHEMA,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
)
from rosterflow.sinks.files import FileTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, Broker
from rosterflow.sources.tables import TableReader
from rosterflow.storage import new_scratch_path
from rosterflow.streaming.audited import AuditedLanding
from rosterflow.streaming.curation import CuratedLanding
from rosterflow.streaming.landing import (
    DATED_PARTITION_COLUMNS,
    LIVE_TRIGGER_INTERVAL,
    dated_rows,
    landed_rows,
)
from rosterflow.streaming.quarantine import QuarantineRoutingLanding
from rosterflow.streaming.screening import DeduplicatedLanding, ErasureFilteredLanding

PROFILE_TOPICS = (DEFAULT_TOPIC, "partner-topic")


def land_topic_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one row per message using the declared schema, in which hashes and picture URLs become null."""
    return _land(
        landed_rows(TableReader(spark, data_dir).profile_stream(), DECLARED_SCHEMA)
    )


def land_topic_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one row per message, with its partition and offset, using the lossless schema."""
    return _land(landed_rows(TableReader(spark, data_dir).profile_stream()))


def land_live_broker_to_bucket(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Run the landing query with the one-second production trigger, and stop it once it has caught up.

    ``broker`` defaults to the exported log. ``bucket`` is an ``s3a://`` path and defaults to shared scratch storage.
    """
    messages = (broker or TableReader(spark, data_dir).broker).subscribe(
        spark, [DEFAULT_TOPIC]
    )
    table = FileTable.under(bucket or new_scratch_path(spark, "landing"))
    query = table.start(landed_rows(messages), LIVE_TRIGGER_INTERVAL)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read(spark, POSITIONED_PROFILE_SCHEMA)


def land_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lossless rows as CSV, preserving nulls, empty strings and line breaks."""
    return _land(
        landed_rows(TableReader(spark, data_dir).profile_stream()), file_format="csv"
    )


def land_as_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lossless rows as Avro files and read them back using their embedded schema."""
    table = FileTable.under(new_scratch_path(spark, "landing"), file_format="avro")
    landed = table.catch_up(landed_rows(TableReader(spark, data_dir).profile_stream()))
    return table.read(spark) if landed.inputFiles() else landed


def land_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land profiles after normalizing whitespace and case and removing invalid values."""
    profiles = decode(
        TableReader(spark, data_dir).profile_stream(),
        keep=[*POSITION_COLUMNS, "msg_time"],
    )
    return _land(clean_profiles(profiles).drop("msg_time"))


def land_filtered(
    spark: SparkSession, data_dir: str, condition: Column | str | None = None
) -> DataFrame:
    """Land the profiles that meet ``condition``: by default, adults who registered in 2020 or later."""
    if condition is None:
        condition = (F.col("age") >= 18) & (
            F.col("registered_date") >= datetime(2020, 1, 1, tzinfo=timezone.utc)
        )
    return _land(
        landed_rows(TableReader(spark, data_dir).profile_stream()).where(condition)
    )


def land_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land profiles enriched with country code, region and the town looked up by postcode hash."""
    tables = TableReader(spark, data_dir)
    return _land(
        enrich_profiles(
            landed_rows(tables.profile_stream()),
            tables["countries"],
            tables["postal_places"],
        )
    )


def land_in_dated_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both profile topics partitioned by topic and day, and summarize each partition."""
    messages = TableReader(spark, data_dir).broker.subscribe(spark, PROFILE_TOPICS)
    by_partition = _land(
        dated_rows(messages), partition_by=DATED_PARTITION_COLUMNS
    ).groupBy(*DATED_PARTITION_COLUMNS)
    return by_partition.agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("username").alias("usernames"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full message envelopes from all topics and describe the archived values."""
    return describe_values(
        _land(TableReader(spark, data_dir).broker.subscribe(spark, topics=None))
    )


def land_despite_data_loss(
    spark: SparkSession, data_dir: str, fail_on_data_loss: bool = False
) -> DataFrame:
    """Land the messages still available on the topic and report the number of lost offsets per partition."""
    broker = TableReader(spark, data_dir).broker
    landing = AuditedLanding(
        spark,
        new_scratch_path(spark, "landing"),
        broker,
        fail_on_data_loss=fail_on_data_loss,
    )
    landing.follow().awaitTermination()
    return landing.losses()


def land_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land complete profiles, quarantine the other messages, and return each message's validation result."""
    return _run_quarantined_landing(spark, data_dir).verdicts()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined records whose only errors are quoted numbers, key casing or an enclosing array."""
    return _run_quarantined_landing(spark, data_dir).replay()


def land_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each produced message once, deduplicating redeliveries across all partitions."""
    landing = DeduplicatedLanding(spark, new_scratch_path(spark, "landing"))
    return landing.catch_up(TableReader(spark, data_dir).profile_stream())


def stream_block_erased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all messages except those matching an erasure request."""
    tables = TableReader(spark, data_dir)
    landing = ErasureFilteredLanding(
        spark, new_scratch_path(spark, "landing"), lambda: tables["erasure_requests"]
    )
    return landing.catch_up(tables.profile_stream())


def curate_topic_in_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic into curated and quarantine tables, and summarize all messages by day, outcome and region."""
    tables = TableReader(spark, data_dir)
    landing = CuratedLanding(spark, new_scratch_path(spark, "curation"), tables)
    summary = landing.catch_up(tables.profile_stream())
    landing.verify()
    return summary


def _land(rows: DataFrame, **layout) -> DataFrame:
    return FileTable.under(
        new_scratch_path(rows.sparkSession, "landing"), **layout
    ).catch_up(rows)


def _run_quarantined_landing(
    spark: SparkSession, data_dir: str
) -> QuarantineRoutingLanding:
    landing = QuarantineRoutingLanding(spark, new_scratch_path(spark, "landing"))
    landing.start(TableReader(spark, data_dir).profile_stream()).awaitTermination()
    return landing

"""Tests for the broker and object store connectors. No server is required, and all hosts and credentials are fake."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rosterflow.errors import FeedError
from rosterflow.schemas import (
    BINARY,
    ENVELOPE_SCHEMA,
    ENVELOPE_WITH_HEADERS_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    make_struct,
    with_fields,
)
from rosterflow.session import object_store_settings
from rosterflow.sources.brokers import (
    DEFAULT_TOPIC,
    FolderBroker,
    KafkaBroker,
    from_kafka_records,
)
from tests.support import (
    START_TIME,
    timestamp_at,
    column,
    collect_dicts,
    make_df,
    make_message,
)

KAFKA_BROKER = KafkaBroker(
    "one.example:9092,two.example:9092",
    "ingest-7",
    client_options={"security.protocol": "SSL"},
)
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": KAFKA_BROKER.servers,
    "kafka.security.protocol": "SSL",
}


def make_sequential_values_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=4).select(
        F.col("id").cast("string").cast("binary").alias("msg_value")
    )


def test_kafka_reader_defaults_to_earliest_offsets_and_tolerates_data_loss():
    expected = CONNECTION_OPTIONS | {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert KAFKA_BROKER.reader_options(["a", "b"]).items() >= expected.items()
    assert (
        KAFKA_BROKER.reader_options(["a"], fail_on_data_loss=True)["failOnDataLoss"]
        == "true"
    )
    assert KAFKA_BROKER.reader_options(None).keys() & {
        "subscribe",
        "subscribePattern",
    } == {"subscribePattern"}
    assert (
        KafkaBroker("one.example:9092", max_offsets_per_batch=5).reader_options(["a"])[
            "maxOffsetsPerTrigger"
        ]
        == "5"
    )


def test_kafka_batch_read_supports_starting_timestamp():
    options = KAFKA_BROKER.batch_options(["a"], since=START_TIME)
    assert options["startingTimestamp"] == "1746057600000"
    assert not options.keys() & {"startingOffsets", "maxOffsetsPerTrigger"}
    assert (
        KAFKA_BROKER.batch_options(["a"], since=None)["startingOffsets"] == "earliest"
    )


def test_kafka_records_convert_to_envelope_schema(spark):
    record = {
        "value": b"x",
        "topic": "a",
        "partition": 3,
        "offset": 2**40,
        "timestamp": START_TIME,
        "timestampType": 0,
    }
    base_schema = make_struct(
        key=BINARY, value=BINARY, topic=STRING, partition=INT, offset=LONG
    )
    envelopes_df = from_kafka_records(
        make_df(
            spark,
            [record],
            with_fields(base_schema, timestamp=TIMESTAMP, timestampType=INT),
        )
    )
    assert envelopes_df.schema == ENVELOPE_SCHEMA
    assert collect_dicts(envelopes_df) == [
        make_message(2**40, b"x", partition=3, topic="a", msg_key=None)
    ]


def test_kafka_publish_uses_default_partitioner_and_counts_stored_records(
    spark, monkeypatch
):
    sent_records = []

    def fake_read(broker, spark, topics, since, with_headers):
        """Simulate a 600-partition topic that lost the first record and contains one from another producer."""
        stored_records = [
            make_message(0, r["value"], partition=599 - i % 2, msg_headers=r["headers"])
            for i, r in enumerate(sent_records)
        ]
        return make_df(
            spark,
            [*stored_records[1:], make_message(0, b"0")],
            ENVELOPE_WITH_HEADERS_SCHEMA,
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: sent_records.extend(collect_dicts(writer._df)),
    )
    monkeypatch.setattr(KafkaBroker, "read", fake_read)
    assert KAFKA_BROKER.publish(
        make_sequential_values_df(spark, 0, 100), "a", "first"
    ) == {598: 50, 599: 49}
    assert len(sent_records) == 100 and sent_records[0].keys() == {"value", "headers"}

    assert replace(KAFKA_BROKER, partitions=3).publish(
        make_sequential_values_df(spark, 0, 20), "a", "second"
    ) == {598: 10, 599: 10}
    assert {record["partition"] for record in sent_records[100:]} == {0, 1, 2}
    assert KAFKA_BROKER.writer_options("a") == CONNECTION_OPTIONS | {
        "topic": "a",
        "kafka.client.id": "ingest-7",
        "kafka.acks": "all",
    }


def test_kafka_publish_keyed_preserves_offset_order(spark, monkeypatch):
    sent_records = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: sent_records.extend(collect_dicts(writer._df)),
    )
    source_messages = [
        make_message(offset, str(offset), msg_key=b"k") for offset in (3, 1, 2)
    ]
    KAFKA_BROKER.publish_keyed(
        make_df(spark, source_messages, ENVELOPE_SCHEMA).repartition(3), "a", "first"
    )
    assert [(record["key"], record["value"]) for record in sent_records] == [
        (b"k", b"1"),
        (b"k", b"2"),
        (b"k", b"3"),
    ]


def test_kafka_offer_returns_rejected_records_with_errors(spark, monkeypatch):
    error = "org.apache.kafka.common.errors.TimeoutException: Expiring 1 record(s)"

    def fail_save(writer):
        raise PySparkException(f"Job aborted\nCaused by: {error}\n")

    monkeypatch.setattr(DataFrameWriter, "save", fail_save)
    rejected_df = replace(KAFKA_BROKER, max_value_bytes=1).offer(
        make_sequential_values_df(spark, 9, 11), "a", "first"
    )
    assert column(rejected_df, "error_text", "msg_value") == [
        "message too large",
        error,
    ]


def test_kafka_latest_offsets_come_from_query_progress(spark):
    progress = SimpleNamespace(
        json=json.dumps({"sources": [{"latestOffset": {"a": {"0": 10, "1": 3}}}]})
    )
    assert KAFKA_BROKER.latest_offsets(
        spark, "a", SimpleNamespace(lastProgress=progress)
    ) == {0: 9, 1: 2}
    assert (
        KAFKA_BROKER.latest_offsets(spark, "a", SimpleNamespace(lastProgress=None))
        == {}
    )


def test_folder_broker_partitions_round_robin_without_gaps_or_duplicates(
    spark, tmp_path
):
    broker = FolderBroker(str(tmp_path), partitions=3)
    assert broker.publish(make_sequential_values_df(spark, 0, 10), "a", "first") == {
        0: 4,
        1: 3,
        2: 3,
    }
    assert broker.publish(make_sequential_values_df(spark, 0, 0), "a", "empty") == {}
    for _ in range(2):
        assert broker.publish(
            make_sequential_values_df(spark, 10, 12), "a", "second"
        ) == {1: 1, 2: 1}
    broker.publish(make_sequential_values_df(spark, 0, 1), "b", "first")

    messages = collect_dicts(broker.read(spark, ["a"]), "msg_offset", "msg_partition")
    actual = [
        (row["msg_offset"], row["msg_partition"], int(row["msg_value"]), row["msg_key"])
        for row in messages
    ]
    assert actual == [(*divmod(index, 3), index, None) for index in range(12)]
    assert broker.latest_offsets(spark, "a", None) == {0: 3, 1: 3, 2: 3}
    assert broker.read(spark, None).count() == 13


def test_folder_broker_updates_latest_offsets_from_new_files_only(spark, topic):
    first_file = topic.deliver(
        make_message(5, None), make_message(9, None, partition=1)
    )
    assert topic.broker.latest_offsets(spark, DEFAULT_TOPIC, None) == {0: 5, 1: 9}
    first_file.write_bytes(b"spoilt on purpose: reading this file again would fail")
    topic.deliver(
        make_message(7, None),
        make_message(2, None, partition=1),
        make_message(99, None, topic="other"),
    )
    assert topic.broker.latest_offsets(spark, DEFAULT_TOPIC, None) == {0: 7, 1: 9}


def test_folder_broker_batch_read_supports_starting_timestamp(spark, topic):
    topic.deliver(
        make_message(0, None, timestamp_at(days=1)),
        make_message(1, None, timestamp_at(microseconds=-1)),
        make_message(2, None, START_TIME),
    )
    assert column(topic.broker.read(spark, None, since=START_TIME), "msg_offset") == [
        0,
        2,
    ]


def test_object_store_reads_credentials_from_environment():
    # These are dummy credentials for the test.
    environment = {
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    assert object_store_settings(
        "http://store.example:9000", environment=environment
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    }
    with pytest.raises(FeedError, match="AWS_SECRET_ACCESS_KEY"):
        object_store_settings(
            "https://store.example", environment={"AWS_ACCESS_KEY_ID": "made-up-id"}
        )

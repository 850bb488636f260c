"""Message brokers between ingest and landing, backed by a Kafka cluster or a shared folder.

Both return messages with :data:`rosterflow.schemas.ENVELOPE_SCHEMA`, so jobs are independent of the
broker implementation.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from typing import ClassVar, Protocol
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.errors import CountMismatchError, FeedError
from rosterflow.functions.constants import nested_literal
from rosterflow.operators.ordered import OrderedGroups, running_sum
from rosterflow.schemas import (
    ENVELOPE_SCHEMA,
    ENVELOPE_WITH_HEADERS_SCHEMA,
    POSITION_COLUMNS,
)
from rosterflow.sources.files import stream_files
from rosterflow.storage import Location, OwnFolder, escape_glob, write_new

DEFAULT_TOPIC = "streaming-topic"
DEFAULT_PARTITIONS = 6

# About a terabyte of profiles. A larger backlog is split across micro-batches.
_OFFSETS_PER_BATCH = 2_000_000_000

_KAFKA_ERROR_PATTERN = re.compile(r"org\.apache\.kafka\.[\w.]+Exception: .*")
_KEYED = "keyed"
_NEXT_OFFSETS_FILE = "_next_offsets.json"

#: Topic names, or None for all topics.
Topics = Sequence[str] | None

# Maps envelope columns to Kafka source columns.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
    "msg_headers": "headers",
}


def headers(**values: Column) -> Column:
    """Build a ``msg_headers`` array: message metadata sent separately from the key and value."""
    as_bytes = {
        name: value.cast("string").cast("binary") for name, value in values.items()
    }
    return F.array(
        *(
            F.struct(F.lit(name).alias("key"), value.alias("value"))
            for name, value in as_bytes.items()
        )
    )


def header_value(name: str) -> Column:
    """Return the value of the last header named ``name`` as a string, or null if there is none."""
    matching_headers = F.filter("msg_headers", lambda header: header["key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["value"].cast("string")


class Broker(Protocol):
    #: Whether retrying a publication after a crash may deliver duplicates (at-least-once delivery).
    may_redeliver: ClassVar[bool]

    def subscribe(
        self, spark: SparkSession, topics: Topics, fail_on_data_loss: bool = False
    ) -> DataFrame:
        """Stream ``topics`` from the earliest retained message or from the checkpoint."""

    def read(
        self,
        spark: SparkSession,
        topics: Topics,
        since: datetime | None = None,
        with_headers: bool = False,
    ) -> DataFrame:
        """Read the retained messages of ``topics``, from ``since`` if given, optionally with ``msg_headers``."""

    def publish(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> dict[int, int]:
        """Publish each ``msg_value`` without a key, including ``msg_headers`` if that column is present.

        Returns the number of published messages stored in each partition. Raises if delivery fails.
        ``messages`` is evaluated twice, so it must be cached or read from files without a shuffle. Retries
        must pass the same ``publication_id``.
        """

    def offer(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        """Like :meth:`publish`, but does not raise when the broker rejects messages.

        Returns the messages that may not have been stored, with the broker's ``error_text``.
        """

    def publish_keyed(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> None:
        """Republish stored messages from another topic, partitioned by ``msg_key``.

        Messages with the same key and source ``msg_partition`` keep their source ``msg_offset`` order.
        """

    def latest_offsets(
        self, spark: SparkSession, topic: str, query: StreamingQuery | None
    ) -> dict[int, int]:
        """Return the latest known offset for each partition of the topic that ``query`` is streaming."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. The session needs the ``spark-sql-kafka-0-10`` package.

    ``client_options`` are passed to both producers and consumers, for example for TLS or SASL. By default the producer
    chooses among all partitions of a topic. Setting ``partitions`` to N assigns messages round-robin to the first N.
    ``clock_skew`` is the maximum clock difference between the cluster's machines.
    """

    servers: str
    client_id: str = "rosterflow"
    partitions: int | None = None
    max_offsets_per_batch: int | None = None
    max_offsets_per_task: int = 1_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    clock_skew: timedelta = timedelta(minutes=1)
    max_value_bytes: int = 1_000_000

    may_redeliver: ClassVar[bool] = True

    def reader_options(
        self, topics: Topics, fail_on_data_loss: bool = False
    ) -> dict[str, str]:
        return {
            **self._connection(),
            **(
                {"subscribePattern": "(?!__).*"}
                if topics is None
                else {"subscribe": ",".join(topics)}
            ),
            "startingOffsets": "earliest",
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            # Without this, each task reads a whole Kafka partition regardless of skew.
            "maxRecordsPerPartition": str(self.max_offsets_per_task),
            "maxOffsetsPerTrigger": str(
                self.max_offsets_per_batch or _OFFSETS_PER_BATCH
            ),
        }

    def batch_options(self, topics: Topics, since: datetime | None) -> dict[str, str]:
        options = self.reader_options(topics)
        del options["maxOffsetsPerTrigger"]
        if since:
            del options["startingOffsets"]
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            # Return no rows instead of failing when a partition has no message at or after the timestamp.
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options

    def writer_options(self, topic: str) -> dict[str, str]:
        return {
            "topic": topic,
            "kafka.client.id": self.client_id,
            "kafka.acks": "all",
            **self._connection(),
        }

    def subscribe(
        self, spark: SparkSession, topics: Topics, fail_on_data_loss: bool = False
    ) -> DataFrame:
        options = self.reader_options(topics, fail_on_data_loss)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(
        self,
        spark: SparkSession,
        topics: Topics,
        since: datetime | None = None,
        with_headers: bool = False,
    ) -> DataFrame:
        records = spark.read.load(
            format="kafka",
            includeHeaders=with_headers,
            **self.batch_options(topics, since),
        )
        return _filter_since(from_kafka_records(records), since)

    def publish(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> dict[int, int]:
        attempt_id = uuid.uuid4().hex
        since = datetime.now(timezone.utc) - self.clock_skew
        all_headers = F.concat(
            F.coalesce(_headers_column(messages), F.array()),
            headers(attempt=F.lit(attempt_id)),
        )
        self._send(
            to_kafka_records(
                messages.withColumn("msg_headers", all_headers), self.partitions
            ),
            topic,
        )
        stored_df = self.read(
            messages.sparkSession, [topic], since, with_headers=True
        ).where(header_value("attempt") == attempt_id)
        return dict(stored_df.groupBy("msg_partition").count().collect())

    def offer(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        """Spark's sink fails on the first rejection without identifying the record, so a rejection returns all messages."""
        within_size_limit = (
            F.coalesce(F.octet_length("msg_value"), F.lit(0)) <= self.max_value_bytes
        )
        error_text = None
        try:
            self._send(
                to_kafka_records(messages.where(within_size_limit), self.partitions),
                topic,
            )
        except (Py4JJavaError, PySparkException) as error:
            if not (error_match := _KAFKA_ERROR_PATTERN.search(str(error))):
                raise
            error_text = error_match[0]
        errors_df = messages.withColumn(
            "error_text",
            F.when(within_size_limit, error_text).otherwise("message too large"),
        )
        return errors_df.where(F.isnotnull("error_text"))

    def publish_keyed(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> None:
        """Spark's sink can't set record timestamps, so the source timestamp is sent in the ``source_micros`` header."""
        all_headers = F.concat(
            F.coalesce(_headers_column(messages), F.array()),
            headers(source_micros=F.unix_micros("msg_time")),
        )
        sorted_df = messages.repartition(
            "msg_key", "msg_partition"
        ).sortWithinPartitions("msg_offset")
        self._send(
            sorted_df.select("msg_key", "msg_value", all_headers).toDF(
                "key", "value", "headers"
            ),
            topic,
        )

    def latest_offsets(
        self, spark: SparkSession, topic: str, query: StreamingQuery | None
    ) -> dict[int, int]:
        progress = query.lastProgress if query else None
        end_offsets = (
            json.loads(progress.json)["sources"][0].get("latestOffset")
            if progress
            else None
        )
        return {
            int(partition): end - 1
            for partition, end in (end_offsets or {}).get(topic, {}).items()
        }

    def _send(self, records: DataFrame, topic: str) -> None:
        """Write the records to Kafka, blocking until all are acknowledged."""
        records.write.format("kafka").options(**self.writer_options(topic)).save()

    def _connection(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files of message envelopes, for exported logs, backfills and tests.

    Each publication is committed with a single rename, so publishing requires a file system with atomic
    renames and only one writer per topic at a time.

    ``fail_on_data_loss`` only detects files deleted while being read. A file deleted earlier
    just leaves an offset gap, which :class:`rosterflow.streaming.audited.AuditedLanding` detects.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS
    max_files_per_batch: int | None = None
    # Per-topic cache of the files already scanned and the latest offsets found in them.
    _ends: dict[str, tuple[set[str], dict[int, int]]] = field(
        default_factory=dict, init=False, compare=False
    )

    may_redeliver: ClassVar[bool] = False

    def create(self, spark: SparkSession) -> "FolderBroker":
        """Create the folder so that readers can subscribe before anything is published."""
        Location(spark, self.path).make_folder()
        return self

    def subscribe(
        self, spark: SparkSession, topics: Topics, fail_on_data_loss: bool = False
    ) -> DataFrame:
        messages = stream_files(
            spark,
            self.path,
            ENVELOPE_SCHEMA,
            self.max_files_per_batch,
            skip_vanished=not fail_on_data_loss,
        )
        return _filter_by_topics(messages, topics)

    def read(
        self,
        spark: SparkSession,
        topics: Topics,
        since: datetime | None = None,
        with_headers: bool = False,
    ) -> DataFrame:
        schema = ENVELOPE_WITH_HEADERS_SCHEMA if with_headers else ENVELOPE_SCHEMA
        messages = spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return _filter_since(_filter_by_topics(messages, topics), since)

    def publish(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> dict[int, int]:
        """Assign messages to partitions round-robin and write them to ``<topic>/<start>-<end>-<id>``."""
        spark = messages.sparkSession
        topic_folder = Location(spark, self.path) / topic
        if topic_folder.glob(f"{_KEYED}-*"):
            raise FeedError(
                f"{topic} holds keyed messages, and a folder can't mix the two kinds"
            )
        sequence_ranges = dict(
            _parse_publication(path) for path in topic_folder.glob("[0-9]*-*-*")
        )
        if publication_id not in sequence_ranges:
            start = max(
                (sequence_range.stop for sequence_range in sequence_ranges.values()),
                default=0,
            )
            numbered_df, sequence_range = _assign_sequence_numbers(messages, start)
            staging_folder = OwnFolder(topic_folder / "_staging", "")
            stored_count = write_new(
                self._envelopes(numbered_df, topic), staging_folder.path
            ).count()
            if stored_count != len(sequence_range):
                staging_folder.discard()
                raise CountMismatchError(
                    f"{len(sequence_range)} messages were sent to {topic} but {stored_count} were stored"
                )
            staging_folder.rename(
                topic_folder
                / f"{sequence_range.start:020d}-{sequence_range.stop:020d}-{publication_id}"
            )
            sequence_ranges[publication_id] = sequence_range
        sequence_numbers = sequence_ranges[publication_id]
        partition_ranges = (
            sequence_numbers[i :: self.partitions] for i in range(self.partitions)
        )
        return {
            numbers.start % self.partitions: len(numbers)
            for numbers in partition_ranges
            if numbers
        }

    def offer(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        """Publish the messages and return an empty DataFrame, since this broker never rejects a message."""
        self.publish(messages, topic, publication_id)
        return messages.limit(0).withColumn("error_text", F.lit(""))

    def publish_keyed(
        self, messages: DataFrame, topic: str, publication_id: str
    ) -> None:
        """Write the messages and the next offsets to ``<topic>/keyed-<number>-<id>``, preserving source timestamps."""
        spark = messages.sparkSession
        topic_folder = Location(spark, self.path) / topic
        if topic_folder.glob("[0-9]*"):
            raise FeedError(
                f"{topic} holds unkeyed messages, and a folder can't mix the two kinds"
            )
        existing_paths = topic_folder.glob(f"{_KEYED}-*")
        if any(path.endswith(f"-{publication_id}") for path in existing_paths):
            return
        start_offsets = (
            json.loads(
                (Location(spark, existing_paths[-1]) / _NEXT_OFFSETS_FILE).read_text()
            )
            if existing_paths
            else None
        )
        start_offsets = start_offsets or [0] * self.partitions

        assigned_df = messages.withColumn(
            "target",
            F.pmod(F.xxhash64("msg_key"), F.lit(len(start_offsets))).cast("int"),
        )
        ranked_df = (
            OrderedGroups.of(assigned_df, ["target"], POSITION_COLUMNS)
            .add(rank=running_sum(F.lit(1)))
            .rows()
        )
        envelope_columns = {
            "topic": F.lit(topic),
            "msg_partition": F.col("target"),
            "msg_offset": nested_literal(start_offsets, "array<bigint>")[
                F.col("target")
            ]
            + F.col("rank")
            - 1,
            "msg_time_type": F.lit(0),
            "msg_headers": _headers_column(messages),
        }
        staging_folder = OwnFolder(topic_folder / "_staging", "")
        stored_df = write_new(
            ranked_df.withColumns(envelope_columns).select(
                *ENVELOPE_WITH_HEADERS_SCHEMA.names
            ),
            staging_folder.path,
        )
        counts = dict(stored_df.groupBy("msg_partition").count().collect())
        next_offsets = [
            start + counts.get(partition, 0)
            for partition, start in enumerate(start_offsets)
        ]
        (staging_folder / _NEXT_OFFSETS_FILE).write_bytes(
            json.dumps(next_offsets).encode()
        )
        staging_folder.rename(
            topic_folder / f"{_KEYED}-{len(existing_paths):020d}-{publication_id}"
        )

    def latest_offsets(
        self, spark: SparkSession, topic: str, query: StreamingQuery | None
    ) -> dict[int, int]:
        """Return the latest offset per partition, reading only files added since the last call."""
        scanned_files, offsets = self._ends.get(topic, (set(), {}))
        files = set(self.read(spark, None).inputFiles())
        if new_files := files - scanned_files:
            messages = (
                spark.read.schema(ENVELOPE_SCHEMA)
                .option("ignoreMissingFiles", True)
                .parquet(*map(_uri_to_glob, new_files))
            )
            max_offsets = (
                _filter_by_topics(messages, [topic])
                .groupBy("msg_partition")
                .max("msg_offset")
                .collect()
            )
            offsets = offsets | {
                partition: max(offset, offsets.get(partition, offset))
                for partition, offset in max_offsets
            }
        self._ends[topic] = files, offsets
        return dict(offsets)

    def _envelopes(self, numbered_df: DataFrame, topic: str) -> DataFrame:
        return numbered_df.select(
            F.lit(topic).alias("topic"),
            (F.col("turn") % self.partitions).cast("int").alias("msg_partition"),
            F.call_function("div", F.col("turn"), F.lit(self.partitions)).alias(
                "msg_offset"
            ),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("msg_time_type"),
            "msg_headers",
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    column_mapping = {
        name: kafka_name
        for name, kafka_name in _KAFKA_COLUMNS.items()
        if kafka_name in records.columns
    }
    return records.select(*column_mapping.values()).toDF(*column_mapping)


def to_kafka_records(
    messages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Convert messages to unkeyed Kafka records. With ``num_partitions``, each task assigns partitions round-robin."""
    records = messages.select(
        F.col("msg_value").alias("value"), _headers_column(messages).alias("headers")
    )
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    return (
        records.withColumn(
            "partition", (round_robin_index % num_partitions).cast("int")
        )
        if num_partitions
        else records
    )


def _headers_column(messages: DataFrame) -> Column:
    column = F.col("msg_headers") if "msg_headers" in messages.columns else F.lit(None)
    return column.cast(ENVELOPE_WITH_HEADERS_SCHEMA["msg_headers"].dataType).alias(
        "msg_headers"
    )


def _uri_to_glob(file_uri: str) -> str:
    return escape_glob(unquote(file_uri))


def _filter_by_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    return messages if topics is None else messages.where(F.col("topic").isin(*topics))


def _filter_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return messages if since is None else messages.where(F.col("msg_time") >= since)


def _parse_publication(path: str) -> tuple[str, range]:
    start, end, publication_id = path.rpartition("/")[2].split("-", 2)
    return publication_id, range(int(start), int(end))


def _assign_sequence_numbers(
    messages: DataFrame, start: int
) -> tuple[DataFrame, range]:
    """Add consecutive sequence numbers as ``turn``, using per-partition counts to avoid shuffling the messages."""
    counts = dict(messages.groupBy(F.spark_partition_id()).count().collect())
    starts = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0) + 1)
            ),
            initial=start,
        )
    )
    starts_array = nested_literal(starts, "array<bigint>")

    # monotonically_increasing_id puts the partition ID in the upper bits and the row index in the lower 33.
    partition_id = F.shiftright("_id", 33).cast("int")
    row_index = F.col("_id") % (1 << 33)
    sequence_number = F.get(starts_array, partition_id) + row_index
    validated_number = F.when(
        sequence_number < F.get(starts_array, partition_id + 1), sequence_number
    ).otherwise(
        F.raise_error(
            "the messages changed between counting and publishing; cache them first"
        )
    )
    with_id_df = messages.withColumn("_id", F.monotonically_increasing_id())
    return with_id_df.select(
        "msg_value", _headers_column(messages), validated_number.alias("turn")
    ), range(start, starts[-1])

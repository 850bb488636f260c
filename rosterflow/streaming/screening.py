"""Landing jobs that check each batch against stored data: message history, erasure requests or known accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.hashing import sha256
from rosterflow.functions.instants import utc_date
from rosterflow.functions.profile import has_account
from rosterflow.operators.bloom import BloomFilter
from rosterflow.operators.erasure import ErasureList
from rosterflow.operators.messages import decode, decode_fields
from rosterflow.schemas import (
    BOOLEAN,
    BINARY,
    DATE,
    TIMESTAMP,
    LOSSLESS_SCHEMA,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
    PROFILE_FIELDS,
    select_fields,
    with_fields,
)
from rosterflow.sinks.commits import AppendTable
from rosterflow.sinks.history import HistoryIndex, IndexKey
from rosterflow.streaming.job import StreamJob, TableLoader


class _AppendingJob(StreamJob):
    table: AppendTable

    def has_output(self) -> bool:
        return self.table.has_commits()

    def read(self) -> DataFrame:
        return self.table.read()


class DeduplicatedLanding(_AppendingJob):
    """Lands messages deduplicated by timestamp and payload.

    A duplicate can arrive arbitrarily late, so no watermark could bound a state store. Instead, the output
    table stores a digest of each payload. Since a duplicate has the same timestamp as the original, each batch
    looks up only the digests for its own timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = with_fields(
            LOSSLESS_SCHEMA, msg_time=TIMESTAMP, digest=BINARY, msg_date=DATE
        )
        self.table = AppendTable(
            spark, f"{folder}/table", schema, partition_by=["msg_date"]
        )
        self._sends = HistoryIndex(
            self.table,
            f"{folder}/index",
            ["msg_time", "digest"],
            IndexKey("msg_time", is_instant=True),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "msg_time", "msg_value", utc_date("msg_time").alias("msg_date")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = F.coalesce(sha256("msg_value"), F.lit(b""))
        deduped_df = batch_df.distinct().withColumn("digest", digest)
        if batch_id > 0:
            deduped_df = deduped_df.join(
                self._sends.matching(batch_df, batch_id),
                ["msg_time", "digest"],
                "left_anti",
            )
        self.table.append(
            decode(deduped_df, keep=["msg_time", "digest", "msg_date"]), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().select("msg_time", *PROFILE_FIELDS)


class ErasureFilteredLanding(_AppendingJob):
    """Lands every message that doesn't match an erasure request. Matching messages are never written.

    ``load_requests`` is called for every batch, so a new request takes effect without a restart.
    """

    def __init__(self, spark: SparkSession, folder: str, load_requests: TableLoader):
        super().__init__(spark, folder)
        self.load_requests = load_requests
        self.table = AppendTable(spark, f"{folder}/table", POSITIONED_PROFILE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            ErasureList.of(self.load_requests()).remove_from(batch_df), batch_id
        )


class KnownAccountTagger(_AppendingJob):
    """Adds a ``maybe_known`` flag to each message that has an account, using a Bloom filter of known usernames."""

    def __init__(self, spark: SparkSession, folder: str, known_usernames: BloomFilter):
        super().__init__(spark, folder)
        self.known = known_usernames
        schema = with_fields(
            select_fields(POSITIONED_PROFILE_SCHEMA, [*POSITION_COLUMNS, "username"]),
            maybe_known=BOOLEAN,
        )
        self.table = AppendTable(spark, f"{folder}/table", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_fields(stream_df, ["username"]).where(has_account())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.known.tag(batch_df, "username", "maybe_known"), batch_id)

"""Republish the unkeyed topic to a topic keyed by account, so each account's messages share one partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.profile import has_account
from rosterflow.operators.messages import decode_fields
from rosterflow.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS, select_fields
from rosterflow.sinks.commits import AppendTable
from rosterflow.sources.brokers import Broker, header_value, headers
from rosterflow.storage import discarding_scratch, materialize
from rosterflow.streaming.job import StreamJob

KEYED_TOPIC = "profiles-by-account"

_MESSAGE = select_fields(ENVELOPE_SCHEMA, [*POSITION_COLUMNS, "msg_time", "msg_value"])


class RekeyingJob(StreamJob):
    """Publishes each message that has an account to ``topic``, keyed by username and with its payload unchanged.

    Headers carry the source partition and offset, and order is preserved per account and source partition. Messages
    without an account go to the ``set_aside`` table. That table is written last, so a batch committed there is never
    republished.
    """

    def __init__(
        self, spark: SparkSession, folder: str, broker: Broker, topic: str = KEYED_TOPIC
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topic = topic
        self.set_aside = AppendTable(spark, f"{folder}/set-aside", _MESSAGE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_fields(stream_df, ["username"], keep=_MESSAGE.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.set_aside.has_batch(batch_id):
            return
        source_headers = headers(
            source_partition=F.col("msg_partition"), source_offset=F.col("msg_offset")
        )
        key = F.when(has_account(), F.col("username").cast("binary"))
        with discarding_scratch():
            messages_df = materialize(
                batch_df.select(*_MESSAGE.names, key.alias("msg_key")), "rekeyed"
            )
            keyed_df = messages_df.where(F.isnotnull("msg_key")).withColumn(
                "msg_headers", source_headers
            )
            self.broker.publish_keyed(
                keyed_df, self.topic, f"{self.checkpoint.query_id()}-{batch_id}"
            )
            self.set_aside.append(messages_df.where(F.isnull("msg_key")), batch_id)

    def has_output(self) -> bool:
        return self.set_aside.has_commits()

    def read(self) -> DataFrame:
        """Read the keyed topic, with each message's source partition and offset, and its key as ``username``."""
        return self.broker.read(self.spark, [self.topic], with_headers=True).select(
            header_value("source_partition").cast("int").alias("source_partition"),
            header_value("source_offset").cast("long").alias("source_offset"),
            F.col("msg_key").cast("string").alias("username"),
            "msg_value",
            "msg_time",
            *POSITION_COLUMNS,
        )

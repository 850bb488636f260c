"""The ingest stage of the feed: publish stored API responses to a topic."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.errors import CountMismatchError
from rosterflow.operators import responses
from rosterflow.schemas import LONG, make_struct
from rosterflow.sinks.commits import AppendTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, Broker, headers
from rosterflow.storage import literal_row
from rosterflow.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = make_struct(responses_read=LONG, published=LONG, rejected=LONG)


@dataclass(frozen=True)
class IngestCounts:
    responses_read: int = 0
    published: int = 0
    rejected: int = 0

    def __add__(self, other: "IngestCounts") -> "IngestCounts":
        return IngestCounts(
            self.responses_read + other.responses_read,
            self.published + other.published,
            self.rejected + other.rejected,
        )


class Ingest(StreamJob):
    """Publishes the first profile of each valid response and writes the other responses to a rejects table.

    ``folder`` holds the checkpoint, the ``rejects`` with their raw bodies, and a ``ledger`` of
    per-batch counts. The ledger is written last, so a batch recorded there is never republished.
    Each message identifies its API request in the ``request_id`` header.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        topic: str = DEFAULT_TOPIC,
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topic = topic
        self.rejects = AppendTable(spark, f"{folder}/rejects", responses.REJECT_SCHEMA)
        self.ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._this_run = IngestCounts()

    def run(self, stream_df: DataFrame) -> IngestCounts:
        """Process the responses stored since the last run, then stop and return this run's counts."""
        self._this_run = IngestCounts()
        self.start(stream_df).awaitTermination()
        return self._this_run

    def totals(self) -> IngestCounts:
        """Return the cumulative counts across all runs."""
        sums = (
            self.ledger.read()
            .select(*(F.sum(name) for name in _LEDGER_SCHEMA.names))
            .first()
        )
        return IngestCounts(*(total or 0 for total in sums))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return responses.to_outcomes(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has_batch(batch_id):
            return
        is_valid = F.col("reason").isNull()
        batch_df.persist()
        try:
            read_count, rejected_count = batch_df.select(
                F.count("*"), F.count("reason")
            ).first()
            self.rejects.append(batch_df.where(~is_valid), batch_id)
            publication_id = f"{self.checkpoint.query_id()}-{batch_id}"
            messages_df = batch_df.where(is_valid).withColumn(
                "msg_headers", headers(request_id=F.col("request_id"))
            )
            delivered_by_partition = self.broker.publish(
                messages_df, self.topic, publication_id
            )
        finally:
            batch_df.unpersist()

        counts = IngestCounts(read_count, read_count - rejected_count, rejected_count)
        delivered_count = sum(delivered_by_partition.values())
        if delivered_count < counts.published or (
            delivered_count > counts.published and not self.broker.may_redeliver
        ):
            raise CountMismatchError(
                f"batch {batch_id} doesn't add up: {counts}, but {delivered_count} are on the topic"
            )
        self.ledger.append(
            literal_row(self.spark, _LEDGER_SCHEMA, **asdict(counts)), batch_id
        )
        self._this_run += counts
        logger.info(
            "batch %d: %s; delivered to %s by partition: %s",
            batch_id,
            counts,
            self.topic,
            delivered_by_partition,
        )

    def has_output(self) -> bool:
        return self.rejects.has_commits()

    def read(self) -> DataFrame:
        """Return the messages on the topic, including their headers."""
        return self.broker.read(self.spark, [self.topic], with_headers=True)

"""A landing job that audits offsets for data loss and logs per-batch progress."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.errors import DataLossError
from rosterflow.functions.constants import nested_literal
from rosterflow.functions.instants import millis_between
from rosterflow.operators.messages import decode
from rosterflow.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
    make_struct,
    with_fields,
)
from rosterflow.sinks.commits import AppendTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, Broker
from rosterflow.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_PROGRESS_SCHEMA = make_struct(
    batch_id=LONG,
    msg_partition=INT,
    first_offset=LONG,
    last_offset=LONG,
    landed_rows=LONG,
    lost_offsets=LONG,
    offset_lag=LONG,
    time_lag_ms=LONG,
    duration_ms=LONG,
    finished_at=TIMESTAMP,
)


class AuditedLanding(StreamJob):
    """Writes one topic to ``table`` using lossless types and records batch metrics in a ``progress`` log.

    Offset gaps, within a batch or since the previous one, count as data loss. By default the job
    logs them and continues. With ``fail_on_data_loss`` it fails before the batch is committed.
    Don't enable that option on compacted or transactional topics, whose offsets have gaps by design.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        topic: str = DEFAULT_TOPIC,
        fail_on_data_loss: bool = False,
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topic = topic
        self.fail_on_data_loss = fail_on_data_loss
        self.table = AppendTable(
            spark,
            f"{folder}/table",
            with_fields(POSITIONED_PROFILE_SCHEMA, msg_time=TIMESTAMP),
        )
        self.log = AppendTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA)

    def follow(self, interval: str | None = None) -> StreamingQuery:
        """Subscribe to the topic and start the streaming query."""
        return self.start(
            self.broker.subscribe(self.spark, [self.topic], self.fail_on_data_loss),
            interval,
        )

    def progress(self) -> DataFrame:
        """Return offsets, row count, lost offsets, duration and lag for each batch and partition seen so far.

        ``offset_lag`` is the distance to the latest known offset, and ``time_lag_ms`` is the age of the
        batch's latest message at write time. An idle partition repeats its ``last_offset``.
        """
        return self.log.read()

    def losses(self) -> DataFrame:
        """Return the offset range and missing offset count for each topic partition in the landed table."""
        expected_count = F.col("last_offset") - F.col("first_offset") + 1
        return (
            _compute_offset_ranges(self.read())
            .drop("newest")
            .withColumn("lost_offsets", expected_count - F.col("landed_rows"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode(stream_df, keep=[*POSITION_COLUMNS, "msg_time"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()

        def audit_batch(written_df: DataFrame) -> None:
            duration_ms = int(1000 * (time.monotonic() - start_time))
            self.log.append(
                self._progress_of(written_df, batch_id, duration_ms),
                batch_id,
                check=self._judge_losses,
            )

        self.table.append(batch_df, batch_id, check=audit_batch)

    def has_output(self) -> bool:
        return self.table.has_commits()

    def read(self) -> DataFrame:
        return self.table.read()

    def _progress_of(
        self, written_df: DataFrame, batch_id: int, duration_ms: int
    ) -> DataFrame:
        query = self.spark.streams.get(self.checkpoint.query_id())
        latest_offsets = self.broker.latest_offsets(self.spark, self.topic, query)
        broker_offset = nested_literal(latest_offsets, "map<string,bigint>")[
            F.col("msg_partition").cast("string")
        ]

        previous_df = self.log.read_batch(batch_id - 1).select(
            "msg_partition", F.col("last_offset").alias("reached")
        )
        row_count = F.coalesce("landed_rows", F.lit(0))
        last_offset = F.greatest("last_offset", "reached")
        expected_count = last_offset - F.coalesce("reached", F.col("first_offset") - 1)
        return (
            _compute_offset_ranges(written_df)
            .join(previous_df, "msg_partition", "full")
            .withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("bigint"),
                    "last_offset": last_offset,
                    "landed_rows": row_count,
                    "lost_offsets": F.greatest(expected_count - row_count, F.lit(0)),
                    "offset_lag": F.when(
                        broker_offset.isNotNull(),
                        F.greatest(broker_offset - last_offset, F.lit(0)),
                    ),
                    "time_lag_ms": millis_between("newest", F.current_timestamp()),
                    "duration_ms": F.lit(duration_ms).cast("bigint"),
                    "finished_at": F.current_timestamp(),
                }
            )
        )

    def _judge_losses(self, progress_df: DataFrame) -> None:
        lost_counts = dict(
            progress_df.where(F.col("lost_offsets") > 0)
            .select("msg_partition", "lost_offsets")
            .collect()
        )
        if lost_counts and self.fail_on_data_loss:
            raise DataLossError(
                f"offsets of {self.topic} expired unread, by partition: {lost_counts}"
            )
        if lost_counts:
            logger.warning(
                "%d offsets of %s expired unread", sum(lost_counts.values()), self.topic
            )


def _compute_offset_ranges(landed_df: DataFrame) -> DataFrame:
    return landed_df.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("landed_rows"),
        F.max("msg_time").alias("newest"),
    )

"""Match the API request stream with the response stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.schemas import TIMESTAMP, INT, LONG, make_struct
from rosterflow.streaming.job import IncrementalMergeJob


def union_requests_and_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Union the requests with the responses that have a status, filling missing columns with nulls."""
    request_events_df = requests_df.select("request_id", "run_id", "requested_at")
    response_events_df = responses_df.where(F.col("status").isNotNull()).select(
        "request_id", "status", "received_at"
    )
    return request_events_df.unionByName(response_events_df, allowMissingColumns=True)


class RequestTimeoutDetector(IncrementalMergeJob):
    """Flags requests from :func:`union_requests_and_responses` that got no response within ``deadline_seconds``.

    A stream-stream outer join would buffer the latest requests until the watermark passed them, and would
    drop responses that are read late. This job merges both sides by ``request_id`` in any arrival order
    and compares only their timestamps. A request counts as overdue until an on-time response has been read.
    """

    schema = make_struct(
        request_id=LONG,
        run_id=LONG,
        requested_at=TIMESTAMP,
        status=INT,
        received_at=TIMESTAMP,
    )
    keys = ("request_id",)
    deadline_seconds = 120

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("request_id").agg(
            *(F.max(name).alias(name) for name in self.schema.names[1:])
        )

    def read(self) -> DataFrame:
        latency_micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
        is_on_time = latency_micros.between(
            0, self.deadline_seconds * 1_000_000
        ).eqNullSafe(True)
        requests_df = super().read().where(F.col("requested_at").isNotNull())
        return requests_df.select(
            "request_id",
            "run_id",
            "requested_at",
            (~is_on_time).alias("overdue"),
            F.when(is_on_time, F.col("status")).alias("status"),
            F.when(is_on_time, F.col("received_at")).alias("received_at"),
        )

"""Batch jobs that publish messages to a topic and reconcile their delivery."""

import logging
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.hashing import sha256
from rosterflow.operators import responses as api
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.operators.messages import decode_fields, encode
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sinks.commits import replace_table
from rosterflow.sources.brokers import DEFAULT_TOPIC, Broker, header_value, headers
from rosterflow.storage import materialize

logger = logging.getLogger(__name__)

#: Maximum tolerated clock skew between the fetching and publishing hosts.
CLOCK_SKEW = timedelta(minutes=10)


def republish(
    profiles: DataFrame, broker: Broker, topic: str = DEFAULT_TOPIC
) -> dict[int, int]:
    """Publish every row of a stored profile table and return the delivered message count per partition."""
    delivered_counts = broker.publish(encode(profiles), topic, uuid.uuid4().hex)
    logger.info("republished to %s, by partition: %s", topic, delivered_counts)
    return delivered_counts


def publish_with_outcomes(
    responses: DataFrame, broker: Broker, topic: str, path: str
) -> DataFrame:
    """Publish one profile per valid response, write the delivery outcomes to ``path`` and return that table.

    A message is ``delivered`` if its request ID is found when reading the topic back; ``username`` and ``email`` come
    from the message found. Undelivered messages get the broker's ``error_text``. Since one failure can block other
    messages, they are retried for as long as each attempt delivers at least one.
    """
    run_id = uuid.uuid4().hex
    start_time = datetime.now(timezone.utc) - CLOCK_SKEW
    ok_responses = api.deduplicate_responses(
        responses.where(api.is_ok()).select("request_id", "status", "body")
    )
    msg_headers = headers(run=F.lit(run_id), request_id=F.col("request_id"))
    messages = materialize(
        encode(api.extract_first_profiles(ok_responses), ["request_id"]), "sends"
    ).withColumn("msg_headers", msg_headers)

    pending_df = messages
    pending_count = messages.count()
    previous_count = None
    while previous_count is None or 0 < pending_count < previous_count:
        errors = broker.offer(pending_df, topic, uuid.uuid4().hex).select(
            "request_id", "error_text"
        )
        run_messages = broker.read(
            responses.sparkSession, [topic], start_time, with_headers=True
        ).where(header_value("run") == run_id)
        delivered_df = run_messages.withColumn(
            "request_id", header_value("request_id").cast("long")
        )
        delivered_df = materialize(
            decode_fields(
                delivered_df, ["username", "email"], ["request_id", *POSITION_COLUMNS]
            ),
            "arrived",
        )
        missing_ids = materialize(
            pending_df.select("request_id").join(
                delivered_df, "request_id", "left_anti"
            ),
            "missing",
        )
        pending_df = materialize(
            LookupTable(missing_ids, ["request_id"]).join(pending_df, "left_semi"),
            "pending",
        )
        pending_count, previous_count = pending_df.count(), pending_count
    logger.info(
        "found on %s, by partition: %s",
        topic,
        dict(delivered_df.groupBy("msg_partition").count().collect()),
    )

    first_deliveries = delivered_df.groupBy("request_id").agg(
        F.min(F.struct(*POSITION_COLUMNS, "username", "email")).alias("copy")
    )
    joined_df = (
        messages.select("request_id")
        .join(first_deliveries, "request_id", "left")
        .join(errors, "request_id", "left")
    )
    error_text = F.when(
        F.isnull("copy"), F.coalesce("error_text", F.lit("not found on the topic"))
    )
    outcomes = joined_df.withColumns(
        {"delivered": F.isnotnull("copy"), "error_text": error_text}
    )
    return replace_table(
        outcomes.select("request_id", "delivered", "error_text", "copy.*"), path
    )


def ingest_fail_fast(
    requests: DataFrame,
    responses: DataFrame,
    broker: Broker,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Ingest runs of API calls with fail-fast semantics and return one summary row per run.

    A call fails unless its response contains a complete profile. The first failure aborts the attempt,
    without rolling back earlier messages. A run whose first attempt failed is retried once. Runs are
    independent, so they are evaluated together by finding the first failure in each attempt.
    """
    messages = encode(
        api.extract_complete_profiles(responses), keep=["request_id"]
    ).dropDuplicates(["request_id"])
    calls = requests.select("request_id", "run_id", "attempt", "call_no").join(
        messages, "request_id", "left"
    )
    calls = materialize(
        calls.withColumn("failed", F.col("msg_value").isNull()), "strict-calls"
    )

    call_position = F.struct("call_no", "request_id")
    attempts = materialize(
        _get_executed_attempts(calls, F.when(F.col("failed"), call_position)),
        "strict-attempts",
    )
    attempt_calls = salted_join(calls, attempts, ["run_id", "attempt"], "inner")
    is_before_failure = F.col("stop").isNull() | (call_position < F.col("stop"))

    outbox = materialize(
        attempt_calls.where(is_before_failure).select("msg_value"), "strict-outbox"
    )
    logger.info(
        "published to %s, by partition: %s",
        topic,
        broker.publish(outbox, topic, uuid.uuid4().hex),
    )

    return attempt_calls.groupBy("run_id").agg(
        F.max("attempt_no").alias("attempts"),
        F.count_if(is_before_failure).alias("published"),
        F.bool_or(F.col("stop").isNull()).alias("succeeded"),
        F.max(F.when(F.col("attempt_no") == 1, F.col("stop.request_id"))).alias(
            "failed_request_id"
        ),
    )


def reconcile_deliveries(responses: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Return each call's outcome: ``delivered`` with its topic position, ``missing``, or the rejection reason.

    A call is delivered only if a message matches both its ``request_id`` header and its exact expected payload.
    An identical payload from another call does not count. For duplicate deliveries, the earliest is reported.
    """
    digest = sha256("msg_value").alias("digest")
    expected_df = (
        api.to_outcomes(responses)
        .select("request_id", "status", "reason", digest)
        .distinct()
    )
    grouped_messages = topic_messages.groupBy(
        header_value("request_id").try_cast("long").alias("request_id"), digest
    )
    first_deliveries = grouped_messages.agg(
        F.min(F.struct("msg_time", "topic", *POSITION_COLUMNS)).alias("copy")
    )
    outcome = F.coalesce(
        "reason", F.when(F.col("copy").isNull(), "missing").otherwise("delivered")
    )
    return expected_df.join(first_deliveries, ["request_id", "digest"], "left").select(
        "request_id",
        "status",
        outcome.alias("outcome"),
        "copy.topic",
        "copy.msg_partition",
        "copy.msg_offset",
    )


def _get_executed_attempts(calls: DataFrame, failure_position: Column) -> DataFrame:
    """Return each run's first attempt and, if it failed, its retry. ``stop`` is the position of the first failure."""
    attempts = calls.groupBy("run_id", "attempt").agg(
        F.min(failure_position).alias("stop")
    )
    run_window = Window.partitionBy("run_id").orderBy("attempt")
    first_two_attempts = attempts.withColumn(
        "attempt_no", F.row_number().over(run_window)
    ).where(F.col("attempt_no") <= 2)
    is_executed = (F.col("attempt_no") == 1) | F.lag("stop").over(
        run_window
    ).isNotNull()
    return (
        first_two_attempts.withColumn("is_taken", is_executed)
        .where("is_taken")
        .drop("is_taken")
    )

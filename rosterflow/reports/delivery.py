"""Reports on producer delivery receipts: outcomes, latency and reconciliation against the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.instants import millis_between
from rosterflow.schemas import POSITION_COLUMNS

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summary(receipts: DataFrame) -> DataFrame:
    """Summarize delivered and failed sends by topic, partition and error."""
    group_keys = ["topic", "msg_partition", "error_text"]
    sends = receipts.select("send_id", "producer", "sent_at", *group_keys).distinct()
    return sends.groupBy(*group_keys).agg(
        F.col("error_text").isNull().alias("delivered"),
        F.count("*").alias("sends"),
        F.count_distinct("producer").alias("producers"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def reconcile_receipts(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offsets that were acknowledged but are missing from the log (``lost``), or the reverse (``unconfirmed``).

    Aggregating the union of both inputs takes one shuffle and deduplicates receipts map-side.
    """
    position_keys = ["topic", *POSITION_COLUMNS]
    acknowledged = receipts.where(F.col("error_text").isNull()).dropna(
        subset=list(POSITION_COLUMNS)
    )
    combined = acknowledged.select(*position_keys, "send_id", "sent_at").unionByName(
        messages.select(*position_keys, "msg_time"), allowMissingColumns=True
    )
    by_position = combined.groupBy(*position_keys).agg(
        F.min("send_id").alias("send_id"),
        F.min_by("sent_at", "send_id").alias("sent_at"),
        F.max("msg_time").alias("msg_time"),
    )
    is_lost = F.col("msg_time").isNull()
    return by_position.where(is_lost | F.col("send_id").isNull()).select(
        *position_keys,
        F.when(is_lost, "lost").otherwise("unconfirmed").alias("finding"),
        "send_id",
        F.coalesce("sent_at", "msg_time").alias("sent_at"),
    )


def estimate_latency_quantiles(receipts: DataFrame) -> DataFrame:
    """Estimate median and tail delivery latency per topic and producer, excluding negative latencies."""
    delivered = receipts.where(
        F.col("error_text").isNull() & (F.col("reported_at") >= F.col("sent_at"))
    )
    latency_ms = millis_between("sent_at", "reported_at")
    sends = delivered.select(
        "send_id", "topic", "producer", latency_ms.alias("ms")
    ).distinct()
    quantiles = F.percentile_approx("ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return sends.groupBy("topic", "producer").agg(
        F.count("*").alias("sends"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p95_ms"),
        quantiles[2].alias("p99_ms"),
        F.max("ms").alias("max_ms"),
    )

"""Topic health metrics, computed without decoding message payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.hashing import sha256
from rosterflow.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    millis_between,
    period_index,
    period_start,
    utc_date,
)
from rosterflow.operators.ordered import OrderedGroups, preceding_max, lag_row

_PARTITION_KEYS = ("topic", "msg_partition")


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition."""
    lagged_df = (
        _group_in_offset_order(messages_df)
        .add(before=lag_row("msg_offset", "msg_time"))
        .rows()
    )
    gap_start = F.col("before.msg_offset") + 1
    gap_end = F.col("msg_offset") - 1
    return lagged_df.where(gap_start < F.col("msg_offset")).select(
        *_PARTITION_KEYS,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing"),
        F.col("before.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def measure_lateness(messages_df: DataFrame) -> DataFrame:
    """Summarize message lateness per partition, relative to the maximum timestamp at any earlier offset."""
    running_max_df = (
        _group_in_offset_order(messages_df)
        .add(newest=preceding_max(F.col("msg_time")))
        .rows()
    )
    lateness_ms = F.greatest(millis_between("msg_time", "newest"), F.lit(0))
    return running_max_df.groupBy(*_PARTITION_KEYS).agg(
        F.count("*").alias("messages"),
        F.count_if(lateness_ms > 0).alias("late"),
        F.count_if(lateness_ms > 1000 * MINUTE).alias("over_minute"),
        F.count_if(lateness_ms > 1000 * HOUR).alias("over_hour"),
        F.count_if(lateness_ms > 1000 * DAY).alias("over_day"),
        F.max(lateness_ms).alias("max_lateness_ms"),
    )


def measure_partition_load(messages_df: DataFrame) -> DataFrame:
    """Compute volume, peak messages per minute and share of topic traffic per partition and day."""
    payload_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")
    minute_df = messages_df.groupBy(
        *_PARTITION_KEYS, period_index("msg_time", MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(payload_bytes).alias("bytes"),
        F.max(payload_bytes).alias("largest"),
    )
    daily_df = minute_df.groupBy(
        *_PARTITION_KEYS,
        utc_date(period_start(F.col("minute"), MINUTE)).alias("msg_date"),
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("largest_bytes"),
        F.max("messages").alias("peak_minute_messages"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic", "msg_date"))
    return daily_df.withColumn("topic_share", F.col("messages") / topic_total)


def count_redeliveries(messages_df: DataFrame) -> DataFrame:
    """Count sends delivered more than once, and how many of those span partitions, per topic and day.

    Messages with the same timestamp and payload are treated as duplicates of a single send.
    """
    sends_df = messages_df.groupBy("topic", "msg_time", sha256("msg_value")).agg(
        F.count("*").alias("copies"),
        (F.min("msg_partition") < F.max("msg_partition")).alias("is_scattered"),
    )
    return sends_df.groupBy("topic", utc_date("msg_time").alias("msg_date")).agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("sends"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.count_if("is_scattered").alias("across_partitions"),
        F.max("copies").alias("most_copies"),
    )


def _group_in_offset_order(df: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        df.select(*_PARTITION_KEYS, "msg_offset", "msg_time"),
        _PARTITION_KEYS,
        ["msg_offset"],
    )

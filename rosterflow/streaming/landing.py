"""The landing stage of the feed: decode topic messages into rows for a file sink.

Basic landing is a single stateless stage with no shuffle. To clean, filter or enrich before writing, apply
those operators to the output of :func:`rosterflow.operators.messages.decode` and start a ``FileTable`` on the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.instants import utc_date
from rosterflow.operators.messages import decode
from rosterflow.schemas import DECLARED_SCHEMA, LOSSLESS_SCHEMA, POSITION_COLUMNS

LIVE_TRIGGER_INTERVAL = "1 second"

DATED_PARTITION_COLUMNS = ("topic", "msg_date")

_MAX_PARTITIONS = 100_000


def landed_rows(messages: DataFrame, schema: StructType = LOSSLESS_SCHEMA) -> DataFrame:
    """Decode each message into a row, keeping its partition and offset unless ``schema`` is ``DECLARED_SCHEMA``."""
    return decode(
        messages, schema, keep=() if schema == DECLARED_SCHEMA else POSITION_COLUMNS
    )


def stamped_rows(
    messages: DataFrame, schema: StructType = LOSSLESS_SCHEMA
) -> DataFrame:
    """Decode messages from a single topic into the landed table schema that maintenance jobs and reports expect.

    ``record_id`` is derived from the partition and offset, and ``landed_at`` is the batch timestamp, so a
    replayed batch produces the same rows.
    """
    record_id = F.col("msg_offset") * _MAX_PARTITIONS + F.col("msg_partition")
    return decode(messages, schema).select(
        record_id.alias("record_id"),
        *schema.names,
        F.current_timestamp().alias("landed_at"),
    )


def dated_rows(messages: DataFrame, schema: StructType = LOSSLESS_SCHEMA) -> DataFrame:
    """Decode each message into a row for a table partitioned by :data:`DATED_PARTITION_COLUMNS`.

    The date comes from event time, not processing time, so a late message goes to the partition for its event date.
    """
    return decode(
        messages, schema, keep=["topic", *POSITION_COLUMNS, "msg_time"]
    ).withColumn("msg_date", utc_date("msg_time"))

"""Repair landed data: reprocess a corrupt date partition, and migrate and backfill legacy tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.instants import utc_date, utc_midnight
from rosterflow.functions.numbers import parse_integer
from rosterflow.functions.profile import has_account, landing_order
from rosterflow.operators.joins import salted_join
from rosterflow.operators.messages import decode
from rosterflow.schemas import (
    DATE,
    INT,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
    with_fields,
)
from rosterflow.sinks.commits import DailyTable

# The API returns coordinates with four decimal places; further digits are floating-point noise.
_COORDINATE_DECIMALS = 4


def daily_messages_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of decoded messages, partitioned by the date of ``msg_time``."""
    return DailyTable(
        spark, path, with_fields(POSITIONED_PROFILE_SCHEMA, msg_date=DATE), "msg_date"
    )


def decode_by_day(messages: DataFrame) -> DataFrame:
    """Decode messages into the schema of :func:`daily_messages_table`."""
    return decode(
        messages.withColumn("msg_date", utc_date("msg_time")),
        keep=[*POSITION_COLUMNS, "msg_date"],
    )


def reprocess_day(messages: DataFrame, table: DailyTable, day: date) -> None:
    """Decode one UTC day's messages again and overwrite its partition. No-op if the day has no messages."""
    start = utc_midnight(day)
    day_messages = messages.where(
        (F.col("msg_time") >= start) & (F.col("msg_time") < start + timedelta(days=1))
    )
    table.replace_days(decode_by_day(day_messages))


def to_lossless(legacy_df: DataFrame) -> DataFrame:
    """Convert rows from the declared schema to the lossless schema. Values lost under the old types remain null."""

    def round_coordinate(name: str) -> Column:
        return F.round(F.col(name).cast("double"), _COORDINATE_DECIMALS)

    return legacy_df.withColumns(
        {
            "age": parse_integer(F.trim("age"), INT),
            "zip": F.col("zip").cast("string"),
            "latitude": round_coordinate("latitude"),
            "longitude": round_coordinate("longitude"),
            "picture": F.replace(F.base64("picture"), F.lit("\r\n")),
        }
    )


def recover_lost_fields(legacy_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Recover each legacy row's missing ``zip`` and ``picture`` from later rows of the same account.

    The earliest landed value is used because it is closest in time. A postcode is used only if the address matches.
    """
    address_keys = ["username", "address", "city"]

    def get_earliest_values(field: str, keys: list[str]) -> DataFrame:
        non_null_df = landed.where(has_account() & F.col(field).isNotNull())
        return non_null_df.groupBy(*keys).agg(
            F.min_by(field, landing_order()).alias(f"landed_{field}")
        )

    flagged_df = legacy_df.select(
        *address_keys,
        *(F.col(name).isNull().alias(f"lacks_{name}") for name in ("zip", "picture")),
    )
    with_picture = salted_join(
        flagged_df, get_earliest_values("picture", ["username"]), ["username"]
    )
    with_picture_and_zip = salted_join(
        with_picture,
        get_earliest_values("zip", address_keys),
        address_keys,
        sample=flagged_df,
    )
    return with_picture_and_zip.select(
        *address_keys,
        F.when(F.col("lacks_zip"), F.col("landed_zip")).alias("recovered_zip"),
        F.when(F.col("lacks_picture"), F.col("landed_picture")).alias(
            "recovered_picture"
        ),
    )

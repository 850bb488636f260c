"""Standalone batch versions of each pipeline transformation, for debugging and benchmarking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import messages, responses
from rosterflow.schemas import DECLARED_SCHEMA, POSITION_COLUMNS
from rosterflow.sources.tables import TableReader


def profile_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in one batch stage: flatten, encode and losslessly decode the responses."""
    profiles = responses.extract_first_profiles(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )
    return messages.decode(messages.encode(profiles), keep=())


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored responses to status 200, the only ones that can yield a profile."""
    return TableReader(spark, data_dir)["api_responses"].where(responses.is_ok())


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result count and rejection reason, if any, for each stored response."""
    parsed = responses.parse(TableReader(spark, data_dir).for_parsing("api_responses"))
    return parsed.select("request_id", F.array_size("users").alias("results"), "reason")


def first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the username and name components from the first result of each valid response."""
    users = responses.extract_first_results(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )
    return users.select(
        "request_id",
        "user.login.username",
        "user.name.title",
        F.col("user.name.first").alias("first_name"),
        F.col("user.name.last").alias("last_name"),
    )


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into a profile row."""
    return responses.extract_first_profiles(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's full name, concatenated from title, first name and last name."""
    return flatten_users(spark, data_dir).select("request_id", "full_name")


def street_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's address, concatenated from house number and street."""
    return flatten_users(spark, data_dir).select("request_id", "address")


def postcode_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 128-bit hash that replaces each profile's postcode."""
    return flatten_users(spark, data_dir).select("request_id", "zip")


def coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's numeric coordinates, or null where the API sent a non-numeric value."""
    return flatten_users(spark, data_dir).select("request_id", "latitude", "longitude")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that the ingest job would publish for each valid response."""
    encoded = messages.encode(flatten_users(spark, data_dir), keep=["request_id"])
    return encoded.select("request_id", messages.value_text().alias("msg_text"))


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each profile message's binary payload to a string."""
    return (
        TableReader(spark, data_dir)
        .profile_messages()
        .select(*POSITION_COLUMNS, messages.value_text().alias("value_text"))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each profile message with the lossless schema."""
    return messages.decode(TableReader(spark, data_dir).profile_messages())


def decode_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each profile message with the declared schema used by legacy tables."""
    return messages.decode(
        TableReader(spark, data_dir).profile_messages(), DECLARED_SCHEMA
    )


def decode_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile messages that are not JSON objects and therefore land as all-null rows."""
    flagged = messages.with_readable_flag(
        TableReader(spark, data_dir).profile_messages(),
        keep=[*POSITION_COLUMNS, "msg_value"],
    )
    return flagged.where(~F.col("readable")).select(
        *POSITION_COLUMNS, messages.value_text().alias("value_text")
    )


def registered_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile message's registration timestamp from an ISO string or epoch seconds."""
    return messages.decode_fields(
        TableReader(spark, data_dir).profile_messages(), ["registered_date"]
    )

"""Parse raw API responses into flat profiles, in batch or streaming queries."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rosterflow.functions import json_text
from rosterflow.functions.hashing import postcode_hash
from rosterflow.functions.instants import parse_iso_timestamp
from rosterflow.functions.numbers import finite_number
from rosterflow.functions.profile import full_name, street_address
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.messages import message_value
from rosterflow.operators.projection import select_once
from rosterflow.schemas import (
    API_USER_SCHEMA,
    RESPONSE_SCHEMA,
    STRING,
    make_struct,
    with_fields,
)
from rosterflow.storage import materialize

REJECT_SCHEMA = with_fields(RESPONSE_SCHEMA, reason=STRING)


def is_ok() -> Column:
    """Return whether the status is 200. No other status yields a profile, including other 2xx codes."""
    return F.col("status") == 200


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``request_id``. Duplicates are identical in every column.

    Duplicate keys are found using only the ID column, and only their rows go through ``dropDuplicates``.
    """
    duplicate_ids = (
        responses.groupBy("request_id")
        .count()
        .where(F.col("count") > 1)
        .select("request_id")
    )
    lookup = LookupTable(materialize(duplicate_ids, "repeated-calls"), ["request_id"])
    deduplicated = lookup.join(responses, "left_semi").dropDuplicates(["request_id"])
    return lookup.join(responses, "left_anti").unionByName(deduplicated)


def parse(responses: DataFrame) -> DataFrame:
    """Add ``users``, the parsed ``results`` array, and a rejection ``reason`` if there is no usable first result.

    Elements that aren't objects are null. ``reason`` is null for a response that yields a profile,
    otherwise ``no_reply``, ``bad_status``, ``bad_body`` or ``no_result``.
    """
    body = F.when(is_ok(), F.col("body"))
    parsed = responses.withColumn("_parsed", _parse_body(body, API_USER_SCHEMA))
    with_users = select_once(
        parsed,
        responses.columns,
        [_extract_users(body, F.col("_parsed"), API_USER_SCHEMA).alias("users")],
    )
    reason = (
        F.when(F.col("status").isNull(), "no_reply")
        .when(~is_ok(), "bad_status")
        .when(first_user().isNotNull(), None)
        .when(
            json_text.get_valid_document(
                json_text.parse_document(body, make_struct())
            ).isNotNull(),
            "no_result",
        )
        .otherwise("bad_body")
    )
    return with_users.withColumn("reason", reason)


def first_user() -> Column:
    """Return the first result of a parsed response, or null."""
    return F.get("users", 0)


def result_texts(body: Column) -> Column:
    """Return the elements of a response body's ``results`` array as strings."""
    return json_text.get_valid_document(_parse_body(body, STRING))["results"]


@cache
def flatten(user: str) -> tuple[Column, ...]:
    """Flatten the struct column named by ``user`` into 14 profile columns, each null if any source field is missing."""

    def get_field(path: str) -> Column:
        return F.col(f"{user}.{path}")

    columns = {
        "full_name": full_name(get_field("name")),
        "gender": get_field("gender"),
        "age": get_field("dob.age"),
        "address": street_address(get_field("location.street")),
        "city": get_field("location.city"),
        "email": get_field("email"),
        "phone": get_field("phone"),
        "nation": get_field("location.country"),
        "username": get_field("login.username"),
        "registered_date": get_field("registered.date"),
        "zip": postcode_hash(get_field("location.postcode")),
        "latitude": finite_number(get_field("location.coordinates.latitude")),
        "longitude": finite_number(get_field("location.coordinates.longitude")),
        "picture": get_field("picture.large"),
    }
    return tuple(column.alias(name) for name, column in columns.items())


def extract_first_results(
    responses: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the first result of each valid response as a nested ``user`` struct."""
    users = parse(responses.where(is_ok())).select(*keep, first_user().alias("user"))
    return users.where(F.col("user").isNotNull())


def extract_first_profiles(
    responses: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the first result of each valid response as a flat profile."""
    return extract_first_results(responses, keep).select(*keep, *flatten("user"))


def extract_all_profiles(responses: DataFrame) -> DataFrame:
    """Return all profiles for each request using lossless types, with the array index in ``result_no``."""
    parsed = parse(
        deduplicate_responses(
            responses.where(is_ok()).select("request_id", "status", "body")
        )
    )
    users = parsed.select(
        "request_id", F.posexplode("users").alias("result_no", "user")
    )
    profiles = users.where(F.col("user").isNotNull()).select(
        "request_id", "result_no", *flatten("user")
    )
    return profiles.withColumn(
        "registered_date", parse_iso_timestamp(F.col("registered_date"))
    )


def rejects(responses: DataFrame) -> DataFrame:
    """Return responses that yield no profile, with the rejection reason, deduplicated by ``request_id``."""
    return (
        parse(responses)
        .where(first_user().isNull())
        .select(*REJECT_SCHEMA.names)
        .dropDuplicates(["request_id"])
    )


def to_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per response, with ``msg_value`` if accepted, or ``reason`` and the raw ``body`` if rejected."""
    is_accepted = F.col("reason").isNull()
    users = parse(responses).select(*REJECT_SCHEMA.names, first_user().alias("user"))
    profiles = users.select(*REJECT_SCHEMA.names, *flatten("user"))
    outcome_columns = {
        "body": F.when(~is_accepted, F.col("body")),
        "msg_value": F.when(is_accepted, message_value()),
    }
    return profiles.withColumns(outcome_columns).select(
        *REJECT_SCHEMA.names, "msg_value"
    )


def extract_complete_profiles(responses: DataFrame) -> DataFrame:
    """Return each response's first profile if all leaf fields exist (even as null) and both coordinates are numeric."""
    users = extract_first_results(responses, ["request_id", "body"]).withColumn(
        "is_filled", _all_leaves_not_null("user")
    )
    # Replace ``null`` with ``true`` and read every leaf as a string, so only missing fields parse as null.
    without_nulls = F.get(
        result_texts(F.replace("body", F.lit("null"), F.lit("true"))), 0
    )
    present_fields = json_text.parse_object(
        without_nulls, with_fields(API_USER_SCHEMA, dob=make_struct(age=STRING))
    )
    checked = select_once(
        users,
        ["request_id", "user", "is_filled"],
        [F.when(~F.col("is_filled"), present_fields).alias("held")],
    )
    complete = checked.where(F.col("is_filled") | _all_leaves_not_null("held"))
    return complete.select("request_id", *flatten("user")).dropna(
        subset=["latitude", "longitude"]
    )


def _parse_body(body: Column, element_type: DataType) -> Column:
    return json_text.parse_document(body, make_struct(results=ArrayType(element_type)))


def _extract_users(body: Column, parsed: Column, user_schema: StructType) -> Column:
    """Return the parsed results, falling back to per-element parsing if an error may have nulled the whole array."""

    def parse_element(text: Column, marked_text: Column) -> Column:
        user = json_text.drop_corrupt_record_field(
            json_text.parse_object(text, user_schema)
        )
        return F.when(json_text.get_marked_type(marked_text) == "object", user)

    reparsed = F.zip_with(
        result_texts(body), result_texts(json_text.mark_strings(body)), parse_element
    )
    return F.when(json_text.has_parse_error(parsed), reparsed).otherwise(
        json_text.get_valid_document(parsed)["results"]
    )


def _leaf_paths(parent: str, schema: StructType) -> Iterator[str]:
    for field in schema:
        path = f"{parent}.{field.name}"
        yield from (
            _leaf_paths(path, field.dataType)
            if isinstance(field.dataType, StructType)
            else [path]
        )


def _all_leaves_not_null(user: str) -> Column:
    return F.expr(
        " AND ".join(
            f"{path} IS NOT NULL" for path in _leaf_paths(user, API_USER_SCHEMA)
        )
    )

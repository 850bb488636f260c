"""Row-level profile cleaning, message validation and recovery of rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rosterflow.functions import json_text
from rosterflow.functions.geo import has_valid_coordinates
from rosterflow.functions.profile import (
    any_field_matches,
    list_matching_fields,
    is_plausible_age,
    tidy,
    null_if_blank,
)
from rosterflow.operators.messages import decode
from rosterflow.operators.projection import select_once, with_columns_once
from rosterflow.schemas import (
    DOUBLE,
    INT,
    LOSSLESS_SCHEMA,
    POSITION_COLUMNS,
    PROFILE_FIELDS,
    STRING,
    STRING_FIELDS,
)

# Patterns that a quoted number must match to be recovered.
_QUOTED_NUMBER_PATTERNS = {INT: r"\A-?[0-9]+\z", DOUBLE: r"\A-?[0-9]+(?:\.[0-9]+)?\z"}


def clean_profiles(
    profiles: DataFrame, timestamp_column: str = "msg_time", keep_empty: bool = False
) -> DataFrame:
    """Normalize whitespace and case, null out invalid values and drop all-null profiles unless ``keep_empty`` is set.

    A registration date later than ``timestamp_column`` is invalid. Cleaning is idempotent.
    """
    normalized = with_columns_once(
        profiles, {name: tidy(F.col(name)) for name in STRING_FIELDS}
    )
    string_exprs = {name: null_if_blank(F.col(name)) for name in STRING_FIELDS}
    registered_date = F.col("registered_date")
    cleaning_exprs = string_exprs | {
        "gender": F.lower(string_exprs["gender"]),
        "email": F.lower(string_exprs["email"]),
        "age": F.when(is_plausible_age(), F.col("age")),
        "latitude": F.when(has_valid_coordinates(), F.col("latitude")),
        "longitude": F.when(has_valid_coordinates(), F.col("longitude")),
        "registered_date": F.when(
            registered_date <= F.col(timestamp_column), registered_date
        ),
    }
    cleaned = with_columns_once(normalized, cleaning_exprs)
    return (
        cleaned
        if keep_empty
        else cleaned.where(any_field_matches(lambda field: field.isNotNull()))
    )


def judge(messages: DataFrame) -> DataFrame:
    """Decode and validate each message, adding the profile fields and a ``verdict`` column.

    The verdict is ``empty``, ``malformed``, ``incomplete`` or ``landed``. For incomplete messages,
    ``bad_fields`` lists the fields that decoded to null.
    """
    decoded = decode(messages, keep=messages.columns, diagnose=True)
    is_readable = F.col("readable")
    has_null_field = any_field_matches(lambda field: field.isNull())
    verdict = (
        F.when(is_readable, F.when(has_null_field, "incomplete").otherwise("landed"))
        .when(F.col("msg_value").cast("string").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("empty")
    )
    bad_fields = F.when(
        is_readable & has_null_field,
        list_matching_fields(lambda name: F.col(name).isNull()),
    )
    return with_columns_once(
        decoded.drop("sent"), {"verdict": verdict, "bad_fields": bad_fields}
    ).drop("readable")


def recover_records(messages: DataFrame) -> DataFrame:
    """Decode messages leniently and return only the complete records.

    Arrays are exploded into one record per object, indexed by ``element_no``. Key matching is ASCII
    case-insensitive, and the age and coordinates may be quoted. Truncated JSON is not repaired.
    """
    text = F.col("msg_value").cast("string")

    def parse_elements(json: Column) -> Column:
        is_array = text.rlike(r"\A[ \t\r\n]*+\[")
        return F.when(is_array, json_text.parse_array_elements(json)).otherwise(
            F.array(json)
        )

    zipped = F.arrays_zip(
        parse_elements(text).alias("plain"),
        parse_elements(json_text.mark_strings(text)).alias("marked"),
    )
    records = messages.select(
        *POSITION_COLUMNS, F.posexplode(zipped).alias("element_no", "element")
    )
    keys = [*POSITION_COLUMNS, "element_no"]
    # Once marked, a string containing a JSON object no longer parses as an object, so it yields no entries.
    entries = [
        F.reverse(json_text.parse_object_entries(F.col("element")[form])).alias(form)
        for form in ("plain", "marked")
    ]
    parsed = select_once(records, keys, entries)

    # The entries are reversed, so the first match for a key is its last occurrence in the message.
    entry_columns = [
        _lowercase_ascii_keys(F.col("plain.key")).alias("names"),
        F.col("plain.value").alias("texts"),
    ]
    entry_arrays = select_once(
        parsed, keys, [*entry_columns, F.col("marked.value").alias("marked_values")]
    )
    raw_fields = select_once(
        entry_arrays,
        keys,
        [_last_value(field).alias(field.name) for field in LOSSLESS_SCHEMA],
    )
    profiles = select_once(
        raw_fields,
        keys,
        [_parse_value_leniently(field).alias(field.name) for field in LOSSLESS_SCHEMA],
    )
    return profiles.dropna(subset=list(PROFILE_FIELDS))


def _lowercase_ascii_keys(keys: Column) -> Column:
    """Lowercase ASCII-only keys and replace all other keys with null."""
    return F.transform(
        keys, lambda key: F.when(F.length(key) == F.octet_length(key), F.lower(key))
    )


def _last_value(field: StructField) -> Column:
    index = F.array_position("names", field.name).cast("int") - 1
    return F.get("texts" if field.dataType == STRING else "marked_values", index)


def _parse_value_leniently(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == STRING:
        return value
    if field.dataType in _QUOTED_NUMBER_PATTERNS:
        unquoted = json_text.extract_marked_string(value)
        value = F.when(
            unquoted.rlike(_QUOTED_NUMBER_PATTERNS[field.dataType]), unquoted
        ).otherwise(value)
    return json_text.cast_marked_value(value, field.dataType)

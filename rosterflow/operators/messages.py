"""Encode flat profiles as JSON messages and decode them, for batch or streaming DataFrames."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rosterflow.functions import json_text
from rosterflow.functions.instants import parse_iso_timestamp
from rosterflow.functions.numbers import finite_or_null
from rosterflow.operators.projection import select_once
from rosterflow.schemas import (
    BINARY,
    TIMESTAMP,
    LONG,
    LOSSLESS_SCHEMA,
    POSITION_COLUMNS,
    PROFILE_FIELDS,
    STRING,
    select_fields,
    make_struct,
    with_fields,
)

# Schema of a message on the wire, with the date still a string.
WIRE_SCHEMA = with_fields(LOSSLESS_SCHEMA, registered_date=STRING)

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

# Parsing these types directly would incur an exception for every hash and URL, and would interpret
# timestamps in the session time zone.
_TYPES_READ_AS_STRING = (TIMESTAMP, LONG, BINARY)
_MAX_LONG_CHARS = len(str(-(2**63)))

_PLAIN, _MARKED = "_plain", "_marked"


@cache
def message_value() -> Column:
    """Serialize the 14 profile columns as a UTF-8 JSON object, preserving field order and nulls.

    A numeric ``zip`` is written as an unquoted number, even though it is too large for any Spark numeric type.
    """
    fields = [
        (
            finite_or_null(F.col(name)).alias(name)
            if name in ("latitude", "longitude")
            else name
        )
        for name in PROFILE_FIELDS
    ]
    zip_digits = F.regexp_extract(
        F.coalesce("zip", F.lit("")), r"\A(?:0|[1-9][0-9]*+)\z", 0
    )
    quoted_zip = F.when(
        zip_digits != "", F.concat(F.lit(',"zip":"'), zip_digits, F.lit('"'))
    ).otherwise("")
    text = F.to_json(F.struct(*fields), _WRITE_OPTIONS)
    return F.replace(text, quoted_zip, F.concat(F.lit(',"zip":'), zip_digits)).cast(
        "binary"
    )


def encode(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each profile to ``msg_value``, passing through the ``keep`` columns."""
    return profiles.select(*keep, message_value().alias("msg_value"))


def value_text() -> Column:
    """Return ``msg_value`` as a string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def describe_values(messages: DataFrame) -> DataFrame:
    """Return each message's position and timestamp, with its payload size, UTF-8 validity and text."""
    return messages.select(
        "topic",
        *POSITION_COLUMNS,
        "msg_time",
        F.octet_length("msg_value").alias("value_bytes"),
        F.is_valid_utf8(F.col("msg_value").cast("string")).alias("valid_utf8"),
        value_text().alias("value_text"),
    )


def decode(
    messages: DataFrame,
    schema: StructType = LOSSLESS_SCHEMA,
    keep: Sequence[str] = POSITION_COLUMNS,
    diagnose: bool = False,
) -> DataFrame:
    """Decode each message into exactly one row: the ``keep`` columns, then one column per field of ``schema``.

    If the payload does not start with a complete JSON object, all decoded fields are null. A missing
    field or type mismatch nulls only that column. Keys are case-sensitive, and the last occurrence of
    a duplicate key is used. String columns accept any value as its JSON text.

    ``diagnose`` adds two columns: ``readable`` indicates whether an object was parsed, and the struct
    ``sent`` indicates whether each field had a value, regardless of its type.
    """
    columns = [_decoded_value(field).alias(field.name) for field in schema]
    if diagnose:
        presence_flags = F.struct(
            *(_is_field_present(field).alias(field.name) for field in schema)
        )
        columns += [
            F.col(_PLAIN).isNotNull().alias("readable"),
            presence_flags.alias("sent"),
        ]
    return select_once(_parse_messages(messages, schema), keep, columns)


def decode_fields(
    messages: DataFrame,
    field_names: Sequence[str],
    keep: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Decode a subset of the lossless schema. The parser skips the other fields, which is much cheaper."""
    return decode(messages, select_fields(LOSSLESS_SCHEMA, field_names), keep)


def with_readable_flag(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and ``readable``, true if the payload starts with a complete JSON object."""
    return decode(messages, make_struct(), keep, diagnose=True).drop("sent")


def _parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``_PLAIN`` and ``_MARKED`` struct columns, both null for an unparseable message.

    Most messages are parsed once, into ``_PLAIN``. The few ambiguous ones are reparsed into ``_MARKED``
    with their strings marked, which reveals the JSON type of each value in a non-string field.
    """
    text = json_text.replace_overlong_keys(F.col("msg_value").cast("string"))
    plain = F.col(_PLAIN)
    marked = F.col(_MARKED)
    typed_fields = [field for field in schema if field.dataType != STRING]
    fields_read_as_string = [
        field for field in typed_fields if field.dataType in _TYPES_READ_AS_STRING
    ]

    plain_schema = with_fields(
        schema, **{field.name: STRING for field in fields_read_as_string}
    )
    parsed = messages.withColumn(_PLAIN, json_text.parse_object(text, plain_schema))
    verbatim = _preserve_number_literals(
        plain, text, [field.name for field in schema if field.dataType == STRING]
    )
    # The parser may return partial results for malformed JSON, and these must be discarded.
    if not typed_fields:
        return parsed.withColumn(
            _PLAIN, F.when(json_text.is_valid_object(plain), verbatim)
        )

    needs_reparse = reduce(
        or_,
        map(_needs_exact_parse, fields_read_as_string),
        json_text.has_parse_error(plain),
    )
    reparsed = json_text.parse_object(
        json_text.mark_strings(text),
        make_struct(**{field.name: STRING for field in typed_fields}),
    )
    is_readable = json_text.is_valid_object(plain) | json_text.is_valid_object(marked)
    with_marked = parsed.withColumns(
        {_PLAIN: verbatim, _MARKED: F.when(needs_reparse, reparsed)}
    )
    return with_marked.withColumns(
        {_PLAIN: F.when(is_readable, plain), _MARKED: F.when(is_readable, marked)}
    )


def _preserve_number_literals(
    plain: Column, text: Column, string_fields: Sequence[str]
) -> Column:
    """Reparse the string fields if any may contain a float, since the parser rewrites ``1.50`` as ``1.5``."""
    if not string_fields:
        return plain

    def restore_literals(raw: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(f"`{name}`", raw[name]),
            string_fields,
            plain,
        )

    reparsed = json_text.parse_raw_strings(
        text, make_struct(**dict.fromkeys(string_fields, STRING))
    )
    needs_reparse = json_text.may_contain_float(
        *(plain[name] for name in string_fields)
    )
    return F.when(
        needs_reparse, F.transform(F.array(reparsed), restore_literals)[0]
    ).otherwise(plain)


def _needs_exact_parse(field: StructField) -> Column:
    """Check whether a field read as a string needs reparsing. Times of day, URLs and oversized integers do not."""
    text = F.col(_PLAIN)[field.name]
    return (
        F.length(text) <= _MAX_LONG_CHARS
        if field.dataType == LONG
        else ~text.contains(":")
    )


@cache
def _decoded_value(field: StructField) -> Column:
    plain_value = F.col(_PLAIN)[field.name]
    if field.dataType == STRING:
        return plain_value
    if field.dataType in _TYPES_READ_AS_STRING:
        plain_value = (
            parse_iso_timestamp(plain_value)
            if field.dataType == TIMESTAMP
            else F.lit(None)
        )
    reparsed_value = json_text.cast_marked_value(
        F.col(_MARKED)[field.name], field.dataType
    )
    return F.when(F.col(_MARKED).isNull(), plain_value).otherwise(reparsed_value)


def _is_field_present(field: StructField) -> Column:
    is_present = F.col(_PLAIN)[field.name].isNotNull()
    if field.dataType == STRING:
        return is_present
    return F.when(F.col(_MARKED).isNull(), is_present).otherwise(
        F.col(_MARKED)[field.name].isNotNull()
    )

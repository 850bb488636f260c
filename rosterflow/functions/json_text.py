"""Helpers around ``from_json`` for parsing untrusted JSON.

Parsing a value as a string never fails, but it loses the JSON type: ``42`` and ``"42"`` produce the
same string. When the type matters, :func:`mark_strings` first prefixes every string value with a
marker. A value parsed from such text is a *marked value*, and its first character identifies its
JSON type.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from rosterflow.functions.instants import from_epoch_seconds, parse_iso_timestamp
from rosterflow.functions.numbers import parse_integer
from rosterflow.schemas import BOOLEAN, LONG, STRING, make_struct, with_fields

_CORRUPT_RECORD_FIELD = "_json_fault"
# Randomized so that input can't spoof the wrappers and markers added during parsing.
_RANDOM_SENTINEL = f"_{secrets.token_hex(8)}_"
_STRING_MARKER = "'"

# Accept only standard JSON, with values of any length and depth. Passing options also stops Catalyst from pruning
# the schema, which would hide parse errors in the pruned fields.
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"(?=\s*+:))*+")({_STRING_BODY}")'

_PLAIN_CHARACTERS = r'[^"\\\x00-\x1f]*+'
_VALID_STRING_BODY = (
    rf'{_PLAIN_CHARACTERS}(?:\\(?:u\p{{XDigit}}{{4}}|["\\/bfnrt]){_PLAIN_CHARACTERS})*+'
)
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}\s])"
# A quote after a letter or digit must be a closing quote, so this matches at the end of a key.
_VALUE_AFTER_KEY = rf'":(?<=\w":) ?(?:("){_VALID_STRING_BODY}"|{_PLAIN_NUMBER})'

_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([\d-][-+.\deE]*+)'

# The parser rejects longer keys, and Spark has no option to change this limit.
_MAX_KEY_LENGTH = 50_000
_OVERLONG_KEY = (
    rf'"(?=(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH + 1}}}+){_VALID_STRING_BODY}"(?=\s*+:)'
)
_UP_TO_OVERLONG_KEY = (
    rf'\G((?:[^"]++|(?!{_OVERLONG_KEY})"{_STRING_BODY}")*+){_OVERLONG_KEY}'
)

_BASE64 = (
    r"\A(?:\s*+[A-Za-z0-9+/]{4})*+\s*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\s*+\z"
)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the JSON object at the start of ``text`` into a struct. Fields that don't match the schema are null."""
    return F.from_json(
        text, with_fields(schema, **{_CORRUPT_RECORD_FIELD: STRING}), _OPTIONS
    )


def parse_document(text: Column, schema: StructType) -> Column:
    """Like :func:`parse_object`, but reject trailing content. Use :func:`get_valid_document` to access the fields.

    The parser stops at the closing brace, so ``text`` is parsed as the first element of a two-element array.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_RANDOM_SENTINEL}":['),
        replace_overlong_keys(text),
        F.lit(f',{{"{_RANDOM_SENTINEL}":true}}]}}'),
    )
    return parse_object(
        wrapped,
        make_struct(
            **{
                _RANDOM_SENTINEL: ArrayType(
                    with_fields(schema, **{_RANDOM_SENTINEL: BOOLEAN})
                )
            }
        ),
    )


def get_valid_document(parsed: Column) -> Column:
    """Unwrap a :func:`parse_document` result. Return null unless the input was a single object matching the schema."""
    elements = parsed[_RANDOM_SENTINEL]
    return F.when(
        ~has_parse_error(parsed) & F.get(elements, 1)[_RANDOM_SENTINEL],
        F.get(elements, 0),
    )


def replace_overlong_keys(text: Column) -> Column:
    """Replace keys that exceed the parser's length limit with "...". JSON validity is unchanged."""
    shortened = F.regexp_replace(text, _UP_TO_OVERLONG_KEY, '$1"..."')
    return F.when(F.octet_length(text) > _MAX_KEY_LENGTH, shortened).otherwise(text)


def may_contain_float(*values: Column) -> Column:
    """Check whether any of these values, parsed as strings, may be or contain a number reformatted by the parser."""
    return F.concat_ws("\n", F.lit(""), *values, F.lit("")).rlike(
        r'\n(?:[\[{"]|-?\d++\.\d|0\n)'
    )


def parse_raw_strings(text: Column, schema: StructType) -> Column:
    """Like :func:`parse_object` for an all-string schema, but preserve the original formatting of numbers."""
    quoted = parse_object(
        F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_RANDOM_SENTINEL}$2"'), schema
    )
    unquoted = F.regexp_replace(
        F.to_json(quoted), rf'(?:\\")?{_RANDOM_SENTINEL}([-+.\deE]++)(?:\\")?', "$1"
    )
    return parse_object(unquoted, schema)


def has_parse_error(parsed: Column) -> Column:
    """Check whether :func:`parse_object` encountered malformed JSON or a type mismatch."""
    return parsed[_CORRUPT_RECORD_FIELD].isNotNull()


def is_valid_object(parsed: Column) -> Column:
    """Check whether :func:`parse_object` parsed a complete object matching the schema."""
    return parsed.isNotNull() & ~has_parse_error(parsed)


def drop_corrupt_record_field(parsed: Column) -> Column:
    """Drop the corrupt record field from a :func:`parse_object` result."""
    return parsed.dropFields(_CORRUPT_RECORD_FIELD)


def parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into ``key`` and ``value`` strings, preserving order and duplicate keys."""
    return F.map_entries(F.from_json(text, MapType(STRING, STRING), _OPTIONS))


def deduplicate_keys(entries: Column) -> Column:
    """Deduplicate ``entries`` by key, keeping the last occurrence."""

    def keep_last_per_key(parsed: Column) -> Column:
        keys = parsed["key"]
        deduplicated = F.filter(
            parsed,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry.key
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), parsed).otherwise(
            deduplicated
        )

    # Passing the entries through a lambda parses them once instead of once per key.
    return F.transform(F.array(entries), keep_last_per_key)[0]


def parse_array_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return F.from_json(text, ArrayType(STRING), _OPTIONS)


def normalize_literals(text: Column) -> Column:
    """Replace most string and number values in ``text`` with a placeholder of the same type.

    Keys, types and JSON validity are unchanged, so documents with the same structure can be counted
    together and parsed once.
    """
    return F.regexp_replace(text, _VALUE_AFTER_KEY, '":$1 0$1')


def mark_strings(text: Column) -> Column:
    """Prefix each string value in ``text`` with a marker. Keys and JSON validity are unchanged."""
    return F.regexp_replace(text, _UP_TO_STRING_VALUE, f"$1{_STRING_MARKER}$2")


def get_marked_type(value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def extract_marked_string(value: Column) -> Column:
    """Return a marked string without its marker, or null if the value is not a string."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def cast_marked_value(value: Column, data_type: DataType) -> Column:
    """Cast a marked value to a non-string type, returning null if it can't be converted.

    Numbers and booleans must be unquoted, timestamps must be ISO-8601 strings or integer epoch seconds,
    and binary values must be base64 strings.
    """
    match data_type:
        case IntegralType():
            return parse_integer(value, data_type)
        case FractionalType():
            # A number that overflows a double is parsed as "Infinity", including the quotes.
            return F.btrim(value, F.lit('"')).try_cast(data_type)
        case BooleanType():
            return F.when(value.isin("true", "false"), value == "true")
        case TimestampType():
            return F.coalesce(
                parse_iso_timestamp(extract_marked_string(value)),
                from_epoch_seconds(parse_integer(value, LONG)),
            )
        case BinaryType():
            return F.when(
                extract_marked_string(value).rlike(_BASE64),
                F.unbase64(extract_marked_string(value)),
            )
    raise TypeError(f"can't decode JSON values as {data_type.simpleString()}")

"""Schemas for each stage of the profile pipeline, from the API to the landed table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with existing fields retyped in their original position and new ones appended."""
    return make_struct(**{field.name: field.dataType for field in schema} | fields)


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


# Flattened profile, with types that preserve every value a message can contain.
LOSSLESS_SCHEMA = make_struct(
    full_name=STRING,
    gender=STRING,
    age=INT,
    address=STRING,
    city=STRING,
    email=STRING,
    phone=STRING,
    nation=STRING,
    username=STRING,
    registered_date=TIMESTAMP,
    zip=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    picture=STRING,
)

# Types declared by legacy tables. A 128-bit postcode hash overflows a long and a
# picture URL isn't base64, so those two columns are null in practice.
DECLARED_SCHEMA = with_fields(
    LOSSLESS_SCHEMA,
    age=STRING,
    zip=LONG,
    latitude=FloatType(),
    longitude=FloatType(),
    picture=BINARY,
)

PROFILE_FIELDS = tuple(LOSSLESS_SCHEMA.names)
STRING_FIELDS = tuple(
    field.name for field in LOSSLESS_SCHEMA if field.dataType == STRING
)

# One element of a response's "results" array. Fields that may be either strings or numbers are read as strings.
API_USER_SCHEMA = make_struct(
    name=make_struct(title=STRING, first=STRING, last=STRING),
    gender=STRING,
    dob=make_struct(age=INT),
    location=make_struct(
        street=make_struct(number=STRING, name=STRING),
        city=STRING,
        country=STRING,
        postcode=STRING,
        coordinates=make_struct(latitude=STRING, longitude=STRING),
    ),
    email=STRING,
    phone=STRING,
    login=make_struct(username=STRING),
    registered=make_struct(date=STRING),
    picture=make_struct(large=STRING),
)

REQUEST_SCHEMA = make_struct(
    request_id=LONG,
    run_id=LONG,
    attempt=INT,
    call_no=INT,
    url=STRING,
    requested_at=TIMESTAMP,
)

RESPONSE_SCHEMA = make_struct(
    request_id=LONG, url=STRING, status=INT, body=STRING, received_at=TIMESTAMP
)

ENVELOPE_SCHEMA = make_struct(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
    msg_time_type=INT,
)

# Message envelope plus the headers set by the producer.
ENVELOPE_WITH_HEADERS_SCHEMA = with_fields(
    ENVELOPE_SCHEMA, msg_headers=ArrayType(make_struct(key=STRING, value=BINARY))
)

# The columns that identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

POSITIONED_PROFILE_SCHEMA = StructType(
    [*select_fields(ENVELOPE_SCHEMA, POSITION_COLUMNS), *LOSSLESS_SCHEMA]
)

RECEIPT_SCHEMA = make_struct(
    send_id=LONG,
    producer=STRING,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    error_text=STRING,
    sent_at=TIMESTAMP,
    reported_at=TIMESTAMP,
)

LANDED_SCHEMA = StructType(
    [*make_struct(record_id=LONG), *LOSSLESS_SCHEMA, *make_struct(landed_at=TIMESTAMP)]
)

ERASURE_REQUEST_SCHEMA = make_struct(
    erasure_id=LONG, username=STRING, email=STRING, requested_at=TIMESTAMP
)

COUNTRY_SCHEMA = make_struct(
    nation=STRING, country_code=STRING, world_region=STRING, population=LONG
)

POSTAL_PLACE_SCHEMA = make_struct(
    place_id=LONG,
    nation=STRING,
    postcode=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

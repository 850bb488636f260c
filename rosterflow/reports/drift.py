"""Schema drift reports that compare observed JSON with the declared schemas.

Documents have few distinct layouts once their literals are normalized. They are counted by layout in
one pass, so only the distinct layouts need to be parsed key by key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import json_text
from rosterflow.operators.messages import decode
from rosterflow.operators.responses import is_ok, result_texts, deduplicate_responses
from rosterflow.schemas import (
    DECLARED_SCHEMA,
    LOSSLESS_SCHEMA,
    PROFILE_FIELDS,
    STRING,
    with_fields,
)
from rosterflow.storage import materialize

_OCCURRENCE_COLUMNS = ("documents", "first_seen", "last_seen")
_LEVELS_PER_PASS = 4


def summarize_message_keys(messages: DataFrame) -> DataFrame:
    """Count messages by topic, top-level key and JSON type, with first-seen and last-seen timestamps."""
    layout = json_text.normalize_literals(
        json_text.replace_overlong_keys(F.col("msg_value").cast("string"))
    ).alias("layout")
    layouts = messages.groupBy("topic", layout).agg(*_occurrence_aggregates("msg_time"))
    entries = layouts.select(
        "topic",
        *_OCCURRENCE_COLUMNS,
        F.inline(_deduplicated_entries(json_text.mark_strings(F.col("layout"))))
    )
    json_type = json_text.get_marked_type(F.col("value"))
    by_key = entries.groupBy(
        "topic", F.col("key").alias("field_name"), json_type.alias("json_type")
    )
    return by_key.agg(
        F.col("key").isin(*PROFILE_FIELDS).alias("declared"),
        *_merged_occurrence_aggregates("messages")
    )


def summarize_response_leaves(responses: DataFrame) -> DataFrame:
    """Count responses by leaf path and JSON type, with first-seen and last-seen timestamps.

    Covers leaves at any depth in the first result of each response.
    """
    layout = json_text.normalize_literals(F.col("body")).alias("layout")
    ok_responses = deduplicate_responses(
        responses.where(is_ok()).select("request_id", "received_at", "body")
    )
    layouts = ok_responses.groupBy(layout).agg(*_occurrence_aggregates("received_at"))
    first_result = F.get(result_texts(json_text.mark_strings(F.col("layout"))), 0)
    nodes = layouts.select(
        F.sha2("layout", 256).alias("layout_id"),
        *_OCCURRENCE_COLUMNS,
        F.lit(None).cast(STRING).alias("leaf_path"),
        first_result.alias("value")
    )

    is_object = json_text.get_marked_type(F.col("value")) == "object"
    pass_results = []
    while not pass_results or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = _flatten_one_level(nodes, is_object)
        pass_results.append(materialize(nodes, "json-leaves"))
        nodes = pass_results[-1].where(is_object)

    leaves = reduce(DataFrame.union, pass_results).where(
        ~is_object & F.col("leaf_path").isNotNull()
    )
    # Deduplicate, since a key containing a dot can collide with another leaf's path in the same response.
    typed_leaves = (
        leaves.withColumn("json_type", json_text.get_marked_type(F.col("value")))
        .drop("value")
        .distinct()
    )
    return typed_leaves.groupBy("leaf_path", "json_type").agg(
        *_merged_occurrence_aggregates("responses")
    )


def count_schema_losses(messages: DataFrame) -> DataFrame:
    """Count the values per field that were sent but decode to null under the declared and lossless schemas.

    String columns never lose values, so decoding once with each field's stricter type covers both schemas.
    """
    strictest_schema = with_fields(
        DECLARED_SCHEMA,
        **{
            field.name: field.dataType
            for field in LOSSLESS_SCHEMA
            if field.dataType != STRING
        }
    )
    decoded = decode(messages, strictest_schema, keep=(), diagnose=True)

    def count_field_losses(name: str) -> Column:
        was_sent = F.col("sent")[name]
        lost_count = F.count_if(was_sent & F.col(name).isNull())
        zero = F.lit(0).cast("bigint")
        lost_declared, lost_lossless = (
            zero if schema[name].dataType == STRING else lost_count
            for schema in (DECLARED_SCHEMA, LOSSLESS_SCHEMA)
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(was_sent).alias("sent"),
            lost_declared.alias("lost_declared"),
            lost_lossless.alias("lost_lossless"),
        )

    return decoded.select(
        F.array(*map(count_field_losses, PROFILE_FIELDS)).alias("fields")
    ).select(F.inline("fields"))


def _deduplicated_entries(marked_object: Column) -> Column:
    return json_text.deduplicate_keys(json_text.parse_object_entries(marked_object))


def _flatten_one_level(nodes: DataFrame, is_object: Column) -> DataFrame:
    """Explode each object into its direct members, passing leaves through unchanged."""
    leaf_entry = F.array(F.struct(F.lit(None).cast(STRING).alias("key"), "value"))
    members = F.when(is_object, _deduplicated_entries(F.col("value"))).otherwise(
        leaf_entry
    )
    exploded = nodes.select(
        "layout_id", *_OCCURRENCE_COLUMNS, "leaf_path", F.inline(members)
    )
    path = F.coalesce(F.concat("leaf_path", F.lit("."), "key"), "leaf_path", "key")
    return exploded.select(
        "layout_id", *_OCCURRENCE_COLUMNS, path.alias("leaf_path"), "value"
    )


def _occurrence_aggregates(time_column: str) -> list[Column]:
    return [
        F.count("*").alias("documents"),
        F.min(time_column).alias("first_seen"),
        F.max(time_column).alias("last_seen"),
    ]


def _merged_occurrence_aggregates(count_alias: str) -> list[Column]:
    return [
        F.sum("documents").alias(count_alias),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]

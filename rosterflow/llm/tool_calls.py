"""Link, order and validate tool calls, and serialize chat transcripts as canonical JSON. Uses only built-in expressions.

*Messages* have ``conv_id``, ``turn``, ``role`` and ``text``. A call has the role ``tool_call``, a ``call_id``, a
``tool``, its JSON arguments in ``text``, and the ids of its prerequisite calls in ``depends_on``. A result has the role
``tool`` and the ``call_id`` of its call. A table without the three tool columns is treated as plain chats.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.json_schema import parse_strict_json, find_violations
from rosterflow.llm.rows import text_or_empty
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.operators.ordered import OrderedGroups, running_sum
from rosterflow.storage import materialize

CALL, RESULT = "tool_call", "tool"

_TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
_CALL_JOIN_KEYS = ["conversation", "call_id"]
_MAX_TURN = 2**63 - 1
_COMPACT_JSON_OPTIONS = {"ignoreNullFields": "true"}


def format_chats(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    messages_per_part: int = 2000,
) -> DataFrame:
    """Serialize each conversation, validating call arguments against the JSON Schemas in ``tool_schemas``.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``n_faults`` and ``json``, which is compact with sorted
    keys. Each conversation is one row, or is split across rows if it has more than ``messages_per_part`` messages.

    Messages are ordered by turn, nulls last. Within a turn, plain messages come first, then calls in topological order,
    each followed by its result. Ties are broken by call id, then by message hash. No message is dropped: invalid
    messages list their errors in ``faults``, and calls in or downstream of a cycle come last in their turn. Null fields
    are omitted, and rows with a null ``conv_id`` form one conversation. Duplicate rows are kept as duplicate messages,
    and are flagged in ``faults`` if they are calls or results. Extra columns are ignored.
    """
    optional_cols = [
        (F.col(name) if name in messages.columns else F.lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in _TOOL_COLUMNS.items()
    ]
    normalized_df = messages.select(
        "conv_id",
        F.to_json(F.array("conv_id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        *(F.col(name).cast("string") for name in ("role", "text")),
        *optional_cols,
    )
    is_tool_message = text_or_empty("role").isin(CALL, RESULT)
    message = F.struct(F.col("text").alias("content"), "role")
    plain_entries = _serialize_messages(
        normalized_df.where(~is_tool_message), message, F.lit(-1), F.lit(""), F.lit(0)
    )
    tool_entries = materialize(
        _join_calls_and_results(
            materialize(normalized_df.where(is_tool_message), "tool-messages"),
            tool_schemas,
        ),
        "linked",
    )

    parts = _with_parts(
        plain_entries.union(tool_entries), normalized_df, messages_per_part
    ).groupBy("conv_id", "part")
    aggregated_df = parts.agg(
        F.count("*").alias("n_messages"),
        F.count_if("is_call").alias("n_calls"),
        F.sum("n_faults").alias("n_faults"),
        F.sort_array(F.collect_list(F.struct("place", "json"))).alias("entries"),
    )
    conv_id_json = F.regexp_extract(F.to_json(F.array("conv_id")), r"(?s)^\[(.*)\]$", 1)
    chat_json = F.concat(
        F.lit('{"conv_id":'),
        conv_id_json,
        F.lit(',"messages":['),
        F.array_join("entries.json", ","),
        F.lit("]}"),
    )
    return aggregated_df.withColumn("json", chat_json).drop("entries")


def _serialize_messages(
    df: DataFrame, message: Column, layer: Column, call_id: Column, error_count: Column
) -> DataFrame:
    """Serialize each message to ``json`` and add ``place``, its sort key within the conversation."""
    sort_key = F.struct(
        "turn",
        layer.cast("long").alias("layer"),
        call_id.alias("call_id"),
        (text_or_empty("role") == RESULT).alias("is_result"),
        F.xxhash64("json").alias("tie"),
    )
    is_call = (text_or_empty("role") == CALL).alias("is_call")
    serialized_df = df.withColumns(
        {"json": F.to_json(message, _COMPACT_JSON_OPTIONS), "n_faults": error_count}
    )
    return serialized_df.select(
        "conv_id", "conversation", sort_key.alias("place"), "json", is_call, "n_faults"
    )


def _join_calls_and_results(
    tool_messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link, validate and serialize calls and results. Aggregate by id first so duplicate ids can't cause join fan-out."""
    is_call = F.col("role") == CALL
    messages_with_id = tool_messages.where(F.isnotnull("call_id"))
    calls = (
        messages_with_id.where(is_call)
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.count("*").alias("calls"), F.min("turn").alias("call_turn"))
    )
    results = (
        messages_with_id.where(~is_call)
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.count("*").alias("results"))
    )
    call_stats = materialize(
        calls.join(results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "full"), "links"
    )
    resolved_calls = call_stats.join(
        _resolve_dependencies(messages_with_id.where(is_call), call_stats),
        _CALL_JOIN_KEYS,
        "left",
    )

    joined_df = salted_join(tool_messages, resolved_calls, _CALL_JOIN_KEYS).withColumn(
        "arguments", F.when(is_call, parse_strict_json(F.col("text")))
    )
    error_conditions = {
        "missing_id": F.isnull("call_id"),
        "repeated_id": F.when(is_call, F.col("calls")).otherwise(F.col("results")) > 1,
        "no_result": is_call & F.isnull("results"),
        "no_call": ~is_call & F.isnull("calls"),
        "unmet_dependency": is_call & F.col("is_unmet"),
        "cyclic_dependency": is_call & F.col("is_cyclic"),
        "unknown_tool": is_call & ~text_or_empty("tool").isin(list(tool_schemas)),
        "malformed_arguments": is_call & F.isnull("arguments"),
    }
    schema_checks = [
        F.when(F.col("tool") == name, find_violations(F.col("arguments"), schema))
        for name, schema in tool_schemas.items()
    ]
    errors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        )
    )
    validated_df = joined_df.withColumns(
        {
            "faults": F.concat(errors, F.coalesce(*schema_checks, F.array())),
            "turn": F.coalesce("call_turn", "turn"),
        }
    )

    def null_if_empty(values: Column) -> Column:
        return F.when(F.size(values) > 0, values)

    message = F.struct(
        "arguments",
        F.when(F.isnull("arguments"), F.col("text")).alias("content"),
        null_if_empty(
            F.sort_array(F.array_distinct(F.array_compact("depends_on")))
        ).alias("depends_on"),
        null_if_empty(F.col("faults")).alias("faults"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        "role",
    )
    return _serialize_messages(
        validated_df,
        message,
        F.coalesce("layer", F.lit(0)),
        text_or_empty("call_id"),
        F.size("faults"),
    )


def _resolve_dependencies(calls: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Compute the ``layer`` within the turn and the ``is_unmet`` and ``is_cyclic`` flags for calls with dependencies.

    A dependency on an earlier turn is met; one on a later turn or a missing call is unmet. Within turns, Kahn's algorithm
    removes one layer per iteration across all conversations. A call's layer is the number of iterations it was blocked.
    """
    call_turns = call_stats.select(*_CALL_JOIN_KEYS, "call_turn")
    dependencies = (
        calls.select(
            *_CALL_JOIN_KEYS, F.explode(F.array_compact("depends_on")).alias("needed")
        )
        .distinct()
        .join(call_turns, _CALL_JOIN_KEYS)
    )
    dependency_keys = ["conversation", "needed"]
    edges = materialize(
        dependencies.join(
            call_turns.toDF(*dependency_keys, "needed_turn"), dependency_keys, "left"
        ),
        "dependencies",
    )

    def build_status_df(
        df: DataFrame, layer: int = 0, is_unmet: bool = False, is_cyclic: bool = False
    ) -> DataFrame:
        status_cols = {
            "waits": F.lit(layer),
            "is_unmet": F.lit(is_unmet),
            "is_cyclic": F.lit(is_cyclic),
        }
        return df.select(*_CALL_JOIN_KEYS).withColumns(status_cols)

    status_dfs = [
        build_status_df(
            edges.where(
                F.isnull("needed_turn") | (F.col("needed_turn") > F.col("call_turn"))
            ),
            is_unmet=True,
        )
    ]
    pending_edges = edges.where(F.col("needed_turn") == F.col("call_turn"))
    previous_count = None
    pending_count = pending_edges.count()
    while pending_count not in (0, previous_count):
        status_dfs.append(build_status_df(pending_edges, layer=len(status_dfs)))
        pending_edges = materialize(
            pending_edges.join(
                pending_edges.select(*_CALL_JOIN_KEYS).toDF(*dependency_keys),
                dependency_keys,
                "left_semi",
            ),
            "pending",
        )
        previous_count = pending_count
        pending_count = pending_edges.count()
    status_dfs.append(build_status_df(pending_edges, is_cyclic=True))
    aggregations = (
        F.max("waits").alias("layer"),
        F.max("is_unmet").alias("is_unmet"),
        F.max("is_cyclic").alias("is_cyclic"),
    )
    return (
        reduce(DataFrame.union, status_dfs).groupBy(*_CALL_JOIN_KEYS).agg(*aggregations)
    )


def _with_parts(
    entries: DataFrame, messages: DataFrame, messages_per_part: int
) -> DataFrame:
    """Add each entry's ``part`` number. Only conversations longer than ``messages_per_part`` need to be ranked."""
    message_counts = messages.groupBy("conversation").count()
    long_conversations = materialize(
        message_counts.where(F.col("count") > messages_per_part).select("conversation"),
        "long-chats",
    )
    first_part = F.lit(0).cast("long")
    if long_conversations.isEmpty():
        return entries.withColumn("part", first_part)
    lookup = LookupTable(long_conversations, ["conversation"])
    ordered_groups = OrderedGroups.of(
        materialize(lookup.join(entries, "left_semi"), "entries"),
        ["conversation"],
        ["place"],
    )
    ranked_df = ordered_groups.add(rank=running_sum(F.lit(1))).rows()
    multipart_df = ranked_df.withColumn(
        "part", F.floor((F.col("rank") - 1) / messages_per_part)
    ).drop("rank")
    return (
        lookup.join(entries, "left_anti")
        .withColumn("part", first_part)
        .unionByName(multipart_df)
    )

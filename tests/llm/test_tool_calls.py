"""Tests for tool-call linking. All chat turns, calls and results are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.json_schema import parse_strict_json, find_violations
from rosterflow.llm.tool_calls import format_chats
from tests.llm.corpus import has_no_python_udfs, with_conflicting_columns
from tests.support import column, collect_dicts, make_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, None]},
        "a.b": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"type": "object", "required": ["x"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "any": {}}


def make_message(conv_id, turn, role, text):
    return {"conv_id": conv_id, "turn": turn, "role": role, "text": text}


def make_tool_call(conv_id, turn, call_id, *dependencies, text="{}", tool="any"):
    return make_message(conv_id, turn, "tool_call", text) | {
        "call_id": call_id,
        "tool": tool,
        "depends_on": list(dependencies),
    }


def result(conv_id, turn, call_id):
    return make_message(conv_id, turn, "tool", f"about {call_id}") | {
        "call_id": call_id
    }


def collect_transcripts(formatted_df):
    transcripts = {}
    for row in collect_dicts(formatted_df, "conv_id", "part"):
        parsed = json.loads(row["json"])
        assert row["json"] == json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert (parsed["conv_id"], len(parsed["messages"])) == (
            row["conv_id"],
            row["n_messages"],
        )
        assert row["n_faults"] == sum(
            len(message.get("faults", ())) for message in parsed["messages"]
        )
        transcripts.setdefault(row["conv_id"], []).extend(parsed["messages"])
    return transcripts


def test_validates_arguments_against_json_schema(spark):
    cases = {
        '{"city": "Ulm", "days": 7.0, "unit": null, "a.b": [{"x": null}]}': [],
        '{"city": "Ulm", "unit": 1, "a.b": null}': [],
        "[]": ["$: type"],
        '{"town": "Ulm"}': ["$: required city", "$: additionalProperties"],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "u", "days": 0.5}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: type",
            "$.days: minimum",
        ],
        '{"city": "Ulm", "days": 8, "unit": "1"}': ["$.days: maximum", "$.unit: enum"],
        '{"city": "Ulm", "a.b": [1, {}, {}]}': [
            "$.a.b: maxItems",
            "$.a.b[]: type",
            "$.a.b[]: required x",
        ],
    }
    texts_df = make_df(
        spark,
        [{"id": i, "text": text} for i, text in enumerate(cases)],
        "id int, text string",
    )
    parsed_df = texts_df.withColumn("value", parse_strict_json(F.col("text")))
    assert column(
        parsed_df.select(
            "id", find_violations(F.col("value"), WEATHER_TOOL_SCHEMA).alias("x")
        ),
        "x",
        "id",
    ) == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("value"), {"oneOf": []})


def test_parse_strict_json_returns_null_for_invalid_input(spark):
    texts = [None, "", "{", "{} x", "{},{}", "{}]", '{"a":1,"a":2}', "{'a':1}", "NaN"]
    texts_df = make_df(spark, [{"text": text} for text in texts], "text string")
    assert texts_df.where(parse_strict_json(F.col("text")).isNotNull()).isEmpty()


def test_serializes_conversation_as_canonical_json(spark):
    rows = [
        result(1, 3, "a"),
        make_message(1, 4, "assistant", 'It is "mild".\n'),
        make_tool_call(1, 1, "a", "b", text='{ "days": 2,\n"city": "\\u00c4lm" }'),
        result(1, 2, "b"),
        make_tool_call(1, 1, "b", text='{"z": {"y": [1, 2.5], "x": null}}'),
        make_message(1, 1, "assistant", "One moment."),
        make_message(1, 0, "user", "Weather?"),
    ]
    formatted_df = format_chats(make_df(spark, rows, MESSAGE_SCHEMA), TOOLS)
    assert collect_transcripts(formatted_df)[1] == [
        {"content": "Weather?", "role": "user"},
        {"content": "One moment.", "role": "assistant"},
        {
            "arguments": {"z": {"x": None, "y": [1, 2.5]}},
            "id": "b",
            "name": "any",
            "role": "tool_call",
        },
        {"content": "about b", "id": "b", "role": "tool"},
        {
            "arguments": {"city": "Älm", "days": 2},
            "depends_on": ["b"],
            "id": "a",
            "name": "any",
            "role": "tool_call",
        },
        {"content": "about a", "id": "a", "role": "tool"},
        {"content": 'It is "mild".\n', "role": "assistant"},
    ]
    assert has_no_python_udfs(formatted_df)


def test_reports_every_fault_type(spark):
    answered_calls = [
        make_tool_call(1, 0, "a", tool="nope"),
        make_tool_call(2, 0, "a", text='{"cut'),
        make_tool_call(3, 0, "a", tool="weather"),
        make_tool_call(4, 0, "a", "gone"),
        *(
            make_tool_call(5, 0, "a", "b"),
            make_tool_call(5, 1, "b"),
            make_tool_call(5, 2, "c", "a"),
        ),
        *(
            make_tool_call(6, 0, "a", "b"),
            make_tool_call(6, 0, "b", "a"),
            make_tool_call(6, 0, "c", "a"),
            make_tool_call(6, 0, "d", "e"),
            make_tool_call(6, 0, "e"),
        ),
        *(make_tool_call(7, 0, "a"), make_tool_call(7, 0, "a")),
        make_tool_call(8, 0, None),
    ]
    rows = answered_calls + [
        result(row["conv_id"], 9, row["call_id"]) for row in answered_calls
    ]
    rows += [make_tool_call(9, 0, "a"), result(9, 1, "b")]
    transcripts = collect_transcripts(
        format_chats(make_df(spark, rows, MESSAGE_SCHEMA), TOOLS)
    )
    assert {
        conv_id: [(m.get("id"), *m["faults"]) for m in messages if "faults" in m]
        for conv_id, messages in transcripts.items()
    } == {
        1: [("a", "unknown_tool")],
        2: [("a", "malformed_arguments")],
        3: [("a", "$: required city")],
        4: [("a", "unmet_dependency")],
        5: [("a", "unmet_dependency")],
        6: [(call_id, "cyclic_dependency") for call_id in "abc"],
        7: [("a", "repeated_id")] * 4,
        8: [(None, "missing_id", "no_result"), (None, "missing_id", "no_call")],
        9: [("a", "no_result"), ("b", "no_call")],
    }
    assert [message["id"] for message in transcripts[6][::2]] == list("edabc")
    assert transcripts[2][0]["content"] == '{"cut'


def test_random_dependencies_are_ordered_by_depth_across_parts(spark, as_if_large):
    rng, rows, expected = random.Random(1), [], []
    for turn in range(30):
        depths = {}
        for call_id in rng.sample([f"{turn}{letter}" for letter in "abcde"], 5):
            dependencies = [other_id for other_id in depths if rng.random() < 0.4]
            depths[call_id] = max(
                (depths[other_id] + 1 for other_id in dependencies), default=0
            )
            rows += [
                make_tool_call(1, turn, call_id, *dependencies),
                result(1, rng.randrange(99), call_id),
            ]
        expected += [
            call_id
            for call_id in sorted(
                depths, key=lambda call_id: (depths[call_id], call_id)
            )
            for _ in range(2)
        ]
    messages_df = make_df(
        spark, [*rows, make_message(2, 0, "user", "hi")], MESSAGE_SCHEMA
    )
    formatted_df = format_chats(messages_df, TOOLS, messages_per_part=70).cache()
    assert [
        message["id"] for message in collect_transcripts(formatted_df)[1]
    ] == expected
    assert [
        row["n_messages"] for row in collect_dicts(formatted_df, "conv_id", "part")
    ] == [70, 70, 70, 70, 20, 1]


def test_handles_edge_case_rows_without_tool_columns(spark):
    long_text = "word " * 200_000
    rows = [
        {},
        make_message(None, 0, "user", ""),
        make_message(1, None, "user", "z"),
        make_message(1, 0, None, long_text),
    ]
    rows += [make_message(1, 1, "user", None)] * 2
    messages_df = with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )
    assert collect_transcripts(
        format_chats(messages_df.withColumn("json", F.lit(1)), {})
    ) == {
        None: [{"content": "", "role": "user"}, {}],
        1: [
            {"content": long_text},
            {"role": "user"},
            {"role": "user"},
            {"content": "z", "role": "user"},
        ],
    }


def test_empty_input(spark):
    assert format_chats(make_df(spark, [], MESSAGE_SCHEMA), TOOLS).count() == 0

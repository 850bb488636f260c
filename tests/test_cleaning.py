"""Tests for message cleaning, validation and recovery. The corrupted values are synthetic."""

import json
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from rosterflow.operators.cleaning import clean_profiles, judge, recover_records
from rosterflow.operators.messages import decode
from rosterflow.reports import drift
from rosterflow.schemas import PROFILE_FIELDS, RESPONSE_SCHEMA
from tests import by_hand
from tests.damage import make_corrupted_body, make_corrupted_message
from tests.support import (
    LOSSLESS_PROFILE,
    PROFILE,
    collect_dicts,
    make_df,
    make_messages_df,
    make_profile_bytes,
    make_response,
    collect_row_counts,
)


def make_corrupted_messages(seed: int) -> list[bytes | None]:
    rng = Random(seed)
    return [make_corrupted_message(rng) for _ in range(3000)]


def test_cleaning_nulls_invalid_values_and_drops_empty_rows(spark):
    values = [
        make_profile_bytes(
            gender=" FEMALE", email="Zoe@Example.com\t", full_name="Dr.\xa0Zoë  Example"
        ),
        make_profile_bytes(
            age=121, latitude=90.5, registered_date="2030-01-01T00:00:00Z", city=" "
        ),
        make_profile_bytes(age=120, latitude=-90, longitude=180),
        '{"age": -1, "city": "", "latitude": 3}',
        "garbage",
    ]
    cleaned_df = clean_profiles(
        decode(make_messages_df(spark, values), keep=["msg_time"])
    ).drop("msg_time")
    assert collect_dicts(cleaned_df) == [
        LOSSLESS_PROFILE,
        LOSSLESS_PROFILE
        | dict.fromkeys(["age", "latitude", "longitude", "registered_date", "city"]),
        LOSSLESS_PROFILE | {"age": 120, "latitude": -90, "longitude": 180},
    ]


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_profiles(
        decode(
            make_messages_df(spark, make_corrupted_messages(4)),
            keep=["msg_offset", "msg_time"],
        )
    )
    assert collect_row_counts(clean_profiles(cleaned_df)) == collect_row_counts(
        cleaned_df
    )


def test_validation_results_match_reference(spark):
    values = make_corrupted_messages(5)
    for value, row in zip(
        values,
        collect_dicts(judge(make_messages_df(spark, values)), "msg_offset"),
        strict=True,
    ):
        null_fields = ",".join(
            sorted(
                name
                for name, field in by_hand.decode_lossless(value).items()
                if field is None
            )
        )
        if by_hand.parse_leading_json_object(value) is None:
            expected = ("malformed" if (value or b"").strip() else "empty", None)
        else:
            expected = ("incomplete", null_fields) if null_fields else ("landed", None)
        assert (row["verdict"], row["bad_fields"]) == expected, value


def test_recovery_accepts_quoted_numbers_case_insensitive_keys_and_arrays(spark):
    uppercase_key_profile = {key.upper(): value for key, value in PROFILE.items()}
    values = [
        make_profile_bytes(age="42", latitude="-12.3456"),
        json.dumps({"age": 7} | uppercase_key_profile),
        json.dumps(
            [None, PROFILE, json.dumps(PROFILE), {"age": 1}, uppercase_key_profile]
        ),
        make_profile_bytes(age="42.0"),
        make_profile_bytes(latitude="1e1"),
        make_profile_bytes(AGE=None),
        make_profile_bytes(age="42")[:-1],
        json.dumps([PROFILE, PROFILE])[:-9],
        None,
    ]
    recovered = collect_dicts(
        recover_records(make_messages_df(spark, values)).drop("msg_partition"),
        "msg_offset",
        "element_no",
    )
    expected_positions = [(0, 0), (1, 0), (2, 1), (2, 4)]
    assert recovered == [
        {"msg_offset": offset, "element_no": index, **LOSSLESS_PROFILE}
        for offset, index in expected_positions
    ]


def test_recovered_records_match_reference(spark):
    malformed_tail_payload = make_profile_bytes()[:-1] + b', "note": "a\n}"}'
    values = [
        *make_corrupted_messages(7),
        *make_corrupted_messages(9),
        malformed_tail_payload,
        b"[" + make_profile_bytes() + b', "\n]"]',
    ]
    expected = [
        {"msg_offset": offset, **row}
        for offset, value in enumerate(values)
        for row in by_hand.recover_complete_records(value)
    ]
    assert (
        collect_dicts(
            recover_records(make_messages_df(spark, values)).drop("msg_partition"),
            "msg_offset",
            "element_no",
        )
        == expected
    )


def test_large_message_is_fully_parsed(spark):
    address = '"\\\n😀' * 50_000
    extra_fields = {f"key{index}": [f"{index}"] for index in range(20_000)}
    messages_df = make_messages_df(
        spark,
        [
            json.dumps(
                extra_fields | PROFILE | {"address": address, "longitude": "-179.9999"}
            )
        ],
    )
    assert collect_dicts(decode(messages_df, keep=())) == [
        LOSSLESS_PROFILE | {"address": address, "longitude": None}
    ]
    assert collect_dicts(recover_records(messages_df).select(*PROFILE_FIELDS)) == [
        LOSSLESS_PROFILE | {"address": address}
    ]
    assert drift.summarize_message_keys(messages_df).count() == len(extra_fields) + len(
        PROFILE
    )


def test_json_keys_and_types_match_reference(spark):
    values = make_corrupted_messages(6)
    members = (
        member
        for value in values
        for member in (by_hand.parse_leading_json_object(value) or {}).items()
    )
    expected = Counter(
        (key, by_hand.json_type(value), key in PROFILE_FIELDS) for key, value in members
    )
    actual = drift.summarize_message_keys(make_messages_df(spark, values)).collect()
    assert {
        (row.field_name, row.json_type, row.declared): row.messages for row in actual
    } == expected


def test_schema_loss_counts_match_reference(spark):
    values = make_corrupted_messages(7)
    expected = {name: [0, 0, 0] for name in PROFILE_FIELDS}
    for value in values:
        declared = by_hand.decode_declared(value)
        lossless = by_hand.decode_lossless(value)
        for name, raw_value in (by_hand.parse_leading_json_object(value) or {}).items():
            if name in expected and raw_value is not None:
                flags = (True, declared[name] is None, lossless[name] is None)
                expected[name] = [
                    count + flag for count, flag in zip(expected[name], flags)
                ]
    assert {
        name: counts
        for name, *counts in drift.count_schema_losses(
            make_messages_df(spark, values)
        ).collect()
    } == expected


def test_response_leaves_are_found_at_any_depth(spark):
    def iter_leaves(value, path: tuple = ()):
        if not isinstance(value, dict):
            yield ".".join(path), by_hand.json_type(value)
        else:
            for key, member in value.items():
                yield from iter_leaves(member, (*path, key))

    rng = Random(8)
    rows = [
        make_response(request_id, body=make_corrupted_body(rng))
        for request_id in range(1000)
    ]
    rows.append(
        make_response(
            -1,
            json.loads('{"a":' * 11 + "1" + "}" * 11)
            | {"b.c": 1, "b": {"c": 2}, "": {"": 0}},
        )
    )
    parsed = (by_hand.parse_response_results(200, row["body"]) for row in rows)
    expected = Counter(
        leaf
        for results, reason in parsed
        if not reason
        for leaf in set(iter_leaves(results[0]))
    )

    actual_df = drift.summarize_response_leaves(
        make_df(spark, rows + rows[:20], RESPONSE_SCHEMA)
    )
    assert (
        dict(
            actual_df.select(F.struct("leaf_path", "json_type"), "responses").collect()
        )
        == expected
    )

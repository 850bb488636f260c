"""Tests for parsing API responses into flattened profiles. The corrupted bodies are synthetic."""

import json
from random import Random

import pytest

from rosterflow.operators import responses
from rosterflow.schemas import RESPONSE_SCHEMA
from tests import by_hand
from tests.damage import make_corrupted_body
from tests.support import PROFILE, USER, column, collect_dicts, make_df, make_response


@pytest.fixture(scope="module")
def damaged() -> list[dict]:
    rng = Random(3)
    statuses = [200] * 17 + [None, 201, 503]
    return [
        make_response(
            request_id, status=rng.choice(statuses), body=make_corrupted_body(rng)
        )
        for request_id in range(5000)
    ]


def has_all_leaf_fields(value, template) -> bool:
    if not isinstance(template, dict):
        return True
    return isinstance(value, dict) and all(
        key in value and has_all_leaf_fields(value[key], template[key])
        for key in template
    )


def test_flattens_first_user_into_profile(spark):
    profiles_df = responses.extract_first_profiles(
        make_df(
            spark, [make_response(1, USER, USER | {"gender": "x"})], RESPONSE_SCHEMA
        ),
        keep=(),
    )
    assert collect_dicts(profiles_df) == [PROFILE | {"zip": str(PROFILE["zip"])}]


def test_reports_first_matching_rejection_reason(spark):
    valid_body = json.dumps({"results": [USER]})
    cases = [
        (None, valid_body, "no_reply"),
        (201, valid_body, "bad_status"),
        (500, None, "bad_status"),
        *(
            (200, body, "bad_body")
            for body in (
                None,
                "",
                "<html>",
                valid_body[:-1],
                f"[{valid_body}]",
                "null",
                valid_body + " and more",
            )
        ),
        *(
            (200, f'{{"results": {value}}}', "no_result")
            for value in ("null", "[]", "{}", '"x"', "[null, {}]", "[5]")
        ),
        (200, valid_body.replace('1.jpg"', "1.jpg\n"), "bad_body"),
        (200, valid_body[:-2] + ', "\n]}', "bad_body"),
        (200, '{"results": "\n}', "bad_body"),
        *(
            (200, body, "bad_body")
            for body in (
                valid_body + ',"x":1',
                '1,"document":' + valid_body,
                f"{valid_body},{valid_body}",
            )
        ),
        *(
            (200, valid_body + suffix, "bad_body")
            for suffix in ("]}", '],"x":[1', ",{}]}", ',"_end_of_document":true}')
        ),
        (200, f'{{"{"k" * 60_000}": {"[" * 1200}{"]" * 1200}, {valid_body[1:]}', None),
        (200, valid_body.replace("results", "Results"), "no_result"),
        (200, '{"results": ["{}"]}', "no_result"),
        (200, '{"results": [{}, 5]}', None),
    ]
    rows = [
        make_response(request_id, status=status, body=body)
        for request_id, (status, body, _) in enumerate(cases)
    ]
    assert column(
        responses.parse(make_df(spark, rows, RESPONSE_SCHEMA)), "reason", "request_id"
    ) == [case[2] for case in cases]


def test_rejected_responses_are_deduplicated(spark):
    rows = [
        make_response(1, status=503),
        make_response(1, status=503),
        make_response(2, USER),
    ]
    assert collect_dicts(responses.rejects(make_df(spark, rows, RESPONSE_SCHEMA))) == [
        rows[0] | {"reason": "bad_status"}
    ]


def test_messages_and_rejection_reasons_match_reference_parser(spark, damaged):
    outcomes = collect_dicts(
        responses.to_outcomes(make_df(spark, damaged, RESPONSE_SCHEMA)), "request_id"
    )
    for row, outcome in zip(damaged, outcomes, strict=True):
        results, reason = by_hand.parse_response_results(row["status"], row["body"])
        assert outcome["reason"] == reason, row["body"]
        if reason:
            assert (outcome["body"], outcome["msg_value"]) == (row["body"], None)
        else:
            payload = json.loads(outcome["msg_value"])
            assert payload | {
                "zip": by_hand.as_text(payload["zip"])
            } == by_hand.flatten(results[0]), row["body"]


def test_backfill_extracts_each_result_object_once_per_request(spark, damaged):
    expected = [
        {
            "request_id": row["request_id"],
            "result_no": result_no,
            **by_hand.flatten(user),
        }
        for row in damaged
        for result_no, user in enumerate(
            by_hand.parse_response_results(row["status"], row["body"])[0]
        )
        if isinstance(user, dict)
    ]
    profiles = collect_dicts(
        responses.extract_all_profiles(
            make_df(spark, damaged + damaged[:50], RESPONSE_SCHEMA)
        ),
        "request_id",
        "result_no",
    )
    for row, expected_row in zip(profiles, expected, strict=True):
        assert row == expected_row | {
            "registered_date": by_hand.as_timestamp(expected_row["registered_date"])
        }


def test_complete_profiles_require_all_leaf_keys_and_non_null_coordinates(
    spark, damaged
):
    complete_request_ids = set(
        column(
            responses.extract_complete_profiles(
                make_df(spark, damaged, RESPONSE_SCHEMA)
            ),
            "request_id",
            "request_id",
        )
    )
    for row in damaged:
        results, reason = by_hand.parse_response_results(row["status"], row["body"])
        profile = by_hand.flatten({} if reason else results[0])
        has_coordinates = (
            profile["latitude"] is not None and profile["longitude"] is not None
        )
        assert (row["request_id"] in complete_request_ids) == (
            has_coordinates and has_all_leaf_fields(results[0], USER)
        ), row["body"]

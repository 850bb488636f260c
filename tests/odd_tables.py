"""Small synthetic versions of all source tables, with frequent ties, nulls and boundary values."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.sources.brokers import DEFAULT_TOPIC
from rosterflow.sources.tables import SCHEMAS
from tests.by_hand import hash_postcode
from tests.support import (
    USER,
    make_arrow_table,
    timestamp_at,
    make_message,
    make_profile_bytes,
    make_response,
)

_NATIONS = ["Nowhere", "nowhere", "Côte d'Or / North, Isle of", "Unlisted", "", None]
_USERNAMES = [None, "", " ", "hot", "hot", "hot", "Hot", "hot ", "\uffff", "😀"]
_EMAILS = [
    None,
    "",
    "  ",
    "@",
    "a@",
    "a@@b",
    "a b@c",
    " Shared@Example.com",
    "shared@example.com",
    "é@ö.example",
]

_FIELD_VALUES = {
    "full_name": [
        None,
        "",
        "Mr. Al Example",
        "MR. AL EXAMPLE",
        "Mr. Ali Example",
        "Ms. Ali Exemple",
        "😀",
        "a\nb",
    ],
    "gender": [None, "female", "Female", "male", " "],
    "age": [None, -(2**31), -1, 0, 9, 10, 18, 120, 121, 2**31 - 1],
    "address": [None, "", "1, Tower", "1, Tower", "1, tower"],
    "city": [None, "", "a", "B", "é", "\uffff", "😀", "Testville"],
    "phone": [None, "", "000-000", "(0) 1", "01", "n/a"],
    "nation": _NATIONS,
    "registered_date": [
        None,
        timestamp_at(days=-36500),
        timestamp_at(days=-800),
        timestamp_at(days=-435),
        timestamp_at(microseconds=-1),
        timestamp_at(days=900),
    ],
    "zip": [
        None,
        "",
        "007",
        hash_postcode("12345"),
        hash_postcode("12345"),
        hash_postcode("Å 1"),
    ],
    "latitude": [
        None,
        math.nan,
        math.inf,
        -90.0,
        90.0,
        90.0001,
        -0.0,
        0.0,
        -1e-9,
        0.125,
        10.1,
        10.1,
    ],
    "longitude": [
        None,
        math.nan,
        -180.0,
        180.0,
        179.9,
        179.9,
        -180.0001,
        -0.0,
        0.0,
        0.2,
    ],
    "picture": [None, "", "https://example.com/1.jpg", "\\N"],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each source table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = _make_requests(rng)
    messages = _make_messages(rng)
    erasure_subjects = [
        (None, None),
        (" ", "  "),
        ("user3", None),
        ("user3", "user3@example.com"),
        (None, " USER5@example.com"),
    ]
    countries = zip(_NATIONS[:3] + ["Empty"], (1000, None, 0, 2**40))
    centroids = [
        (10.0, 180.0),
        (10.0, 180.0),
        (90.0, 3.0),
        (0.1, 0.1),
        (None, 0.0),
        (math.nan, 0.0),
        (-50.0, 7.0),
    ]
    return {
        "fetch_requests": requests,
        "api_responses": _make_responses(rng, requests),
        "topic_messages": messages,
        "delivery_receipts": _make_receipts(rng, messages),
        "landed_profiles": _make_landed_rows(rng),
        "legacy_profiles": _make_legacy_rows(rng),
        "erasure_requests": [
            {
                "erasure_id": erasure_id,
                "username": username,
                "email": email,
                "requested_at": timestamp_at(),
            }
            for erasure_id, (username, email) in enumerate(erasure_subjects * 2)
        ],
        "countries": [
            {"nation": nation, "country_code": "XX", "population": population}
            for nation, population in countries
        ],
        "postal_places": [
            {
                "place_id": -index,
                "nation": nation,
                "postcode": postcode,
                "city": f"town {index}",
            }
            | dict(zip(("latitude", "longitude"), centroids[index % len(centroids)]))
            for index, (nation, postcode) in enumerate(
                zip(_NATIONS[:3] * 4, ["12345", "Å 1"] * 6)
            )
        ],
    }


def _random_boundary_timestamp(
    rng: Random, start: datetime, step: timedelta, num_steps: int
) -> datetime:
    return (
        start
        + step * rng.randrange(num_steps)
        + timedelta(microseconds=rng.choice((-1, 0, 0, 1)))
    )


def _make_person(rng: Random, num_accounts: int) -> dict:
    username = f"user{rng.randrange(num_accounts)}"
    return {
        "username": rng.choice(_USERNAMES) if rng.random() < 0.5 else username,
        "email": (
            rng.choice(_EMAILS) if rng.random() < 0.3 else f"{username}@example.com"
        ),
    }


def _make_profile(rng: Random) -> dict:
    return {
        name: rng.choice(values) for name, values in _FIELD_VALUES.items()
    } | _make_person(rng, 200)


def _make_landed_rows(rng: Random) -> list[dict]:
    start = datetime(2025, 2, 25, tzinfo=timezone.utc)
    profiles = [_make_profile(rng) for _ in range(600)] + [
        dict.fromkeys(PROFILE_FIELDS)
    ] * 5
    rows = [
        profile
        | {"landed_at": _random_boundary_timestamp(rng, start, timedelta(days=1), 64)}
        for profile in profiles
    ]
    rows += rows[-40:] + [
        row | {"latitude": -row["latitude"]}
        for row in rows[:100]
        if row["latitude"] == 0
    ]
    record_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [row | {"record_id": record_id} for row, record_id in zip(rows, record_ids)]


def _make_legacy_rows(rng: Random) -> list[dict]:
    legacy_values = {
        "age": [
            None,
            "",
            " 41",
            "029",
            "37.0",
            "-5",
            "+5",
            "2147483648",
            "unknown",
            "4\t",
        ],
        "zip": [None, None, -(2**63), 7],
        "latitude": [
            None,
            math.nan,
            -math.inf,
            -179.9999,
            0.03125,
            -0.03125,
            1e-30,
            1e10,
        ],
        "picture": [None, None, b"", bytes(range(200))],
    }
    rows = [
        _make_profile(rng)
        | {name: rng.choice(values) for name, values in legacy_values.items()}
        for _ in range(150)
    ]
    return rows + rows[:10] + [{}] * 3


def _make_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "run_id": rng.choice((0, rng.randrange(60), rng.randrange(60))),
            "attempt": rng.choice((-1, 1, 2, 7)),
            "call_no": rng.randrange(3),
            "url": rng.choice(("https://api.example", "https://API.example", "")),
            "requested_at": _random_boundary_timestamp(
                rng, timestamp_at(hours=23), timedelta(minutes=5), 50
            ),
        }
        for request_id in range(-60, 240)
    ]


def _make_responses(rng: Random, requests: list[dict]) -> list[dict]:
    string_age_user = USER | {"dob": {"age": "9"}}
    results = [
        [USER],
        [USER],
        [USER | {"email": None}],
        [string_age_user, None, {}],
        [None, USER],
        [],
        [{}],
    ]
    bodies = [json.dumps({"results": users}) for users in results] * 2 + [
        None,
        "",
        "<html>",
        '{"results": [',
    ]
    latencies = [
        timedelta(seconds=seconds, microseconds=jitter)
        for seconds in (0, 120, 9)
        for jitter in (-1, 0, 1)
    ]
    rows = [
        make_response(
            request["request_id"],
            status=rng.choice([200] * 7 + [None, 204, 404, 429, 503]),
            body=rng.choice(bodies),
            received_at=request["requested_at"] + rng.choice(latencies),
        )
        for request in requests[20:]
    ]
    return rows + rows[:30] + [make_response(9999, USER)]


def _make_messages(rng: Random) -> list[dict]:
    invalid_payloads = [
        None,
        b"",
        b" \n",
        b"null",
        b"{}",
        b"\xfe\xff",
        make_profile_bytes()[:50],
        b"[" + make_profile_bytes() + b"]",
    ]
    events = []
    for _ in range(500):
        overrides = {
            name: rng.choice(_FIELD_VALUES[name])
            for name in ("gender", "age", "phone", "nation")
        }
        is_invalid = rng.random() < 0.12
        value = (
            rng.choice(invalid_payloads)
            if is_invalid
            else make_profile_bytes(**overrides, **_make_person(rng, 300))
        )
        events.append(
            (
                value,
                _random_boundary_timestamp(
                    rng,
                    timestamp_at(days=rng.choice((0, 0, 1, 2))),
                    timedelta(minutes=30),
                    8,
                ),
            )
        )
    events += rng.choices(events, k=60)

    next_offsets = {
        (DEFAULT_TOPIC, 0): 0,
        (DEFAULT_TOPIC, 599): 2**40,
        ("partner-topic", 0): 5,
        ("", 0): 0,
    }
    rows = []
    for value, timestamp in events:
        (topic_partition,) = rng.choices(list(next_offsets), weights=(12, 5, 2, 1))
        rows.append(
            make_message(
                next_offsets[topic_partition],
                value,
                timestamp,
                topic=topic_partition[0],
                partition=topic_partition[1],
            )
        )
        next_offsets[topic_partition] += rng.choice([1] * 20 + [2, 2**33])
    return rows


def _make_receipts(rng: Random, messages: list[dict]) -> list[dict]:
    rows = [
        {
            "send_id": -index,
            "producer": rng.choice(("one", "One", "")),
            "topic": message["topic"],
            "msg_partition": rng.choice([message["msg_partition"]] * 9 + [None]),
            "msg_offset": rng.choice([message["msg_offset"]] * 8 + [None, -1]),
            "error_text": rng.choice([None] * 8 + ["", "timed out"]),
            "sent_at": message["msg_time"],
            "reported_at": message["msg_time"]
            + timedelta(microseconds=rng.choice((-1, 0, 999, 10**11))),
        }
        for index, message in enumerate(rng.choices(messages, k=700))
    ]
    return rows + rows[:50]

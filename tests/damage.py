"""Generators of randomly corrupted synthetic messages and responses for fuzz testing."""

import copy
import json
from random import Random

from tests.support import PROFILE, USER

EDGE_CASE_VALUES = (
    *(
        None,
        True,
        False,
        0,
        -7,
        41,
        2**31 - 1,
        2**31,
        1_700_000_000,
        2**63,
        10**38,
        2.5,
        -0.125,
    ),
    *(
        "",
        " ",
        "41",
        "-12.5",
        "NaN",
        "Infinity",
        "null",
        "None",
        "\\N",
        "aGk=",
        "aGk",
        "a:b",
        "12:30",
    ),
    *(
        "2010-03-04",
        "2010-03-04T05:06:07",
        "2010-03-04T05:06:07+02:00",
        "2010-03-04T05:06:07.123456Z",
    ),
    *(
        "2010-02-30T00:00:00Z",
        "now",
        'say "hi": ',
        "back\\slash\\",
        "it's",
        "line\nbreak\t",
        "ÅΩ中😀e\u0301",
    ),
    *('{"age": 1}', "[1]", {}, {"age": 5, "deep": {"x": ["}", None]}}, [], [1, "two"]),
)

_INVALID_JSON_OBJECTS = (
    "",
    " \r\n",
    "null",
    "42",
    '"text"',
    "[]",
    "<html>",
    "{",
    "{}}",
    "{'age': 1}",
    '{"age": NaN}',
)


def make_corrupted_message(rng: Random) -> bytes | None:
    members = list(PROFILE.items())
    for _ in range(rng.choice((0, 1, 1, 2, 5))):
        index = rng.randrange(len(members))
        key, value = members[index]
        members[index : index + 1] = rng.choice(
            (
                [],
                [(key.upper(), value)],
                [(key, rng.choice(EDGE_CASE_VALUES))],
                [(key, rng.choice(EDGE_CASE_VALUES))],
                [(key, value), (key, rng.choice(EDGE_CASE_VALUES))],
                [(key, rng.choice(EDGE_CASE_VALUES)), (key, value)],
                [(key, value), ("unknown", rng.choice(EDGE_CASE_VALUES))],
            )
        )
    if rng.random() < 0.2:
        rng.shuffle(members)
    separator = rng.choice((":", ": ", " :\n"))
    ensure_ascii = rng.random() < 0.5
    text = ", ".join(
        f'"{key}"{separator}{json.dumps(value, ensure_ascii=ensure_ascii)}'
        for key, value in members
    )
    text = _corrupt_text(rng, f"{{{text}}}")
    if text is None:
        return None
    return (
        text.encode().replace(b"Test", b"T\xfe\xff")
        if rng.random() < 0.05
        else text.encode()
    )


def make_corrupted_body(rng: Random) -> str | None:
    results = [
        (
            _make_corrupted_user(rng)
            if rng.random() < 0.85
            else rng.choice(EDGE_CASE_VALUES)
        )
        for _ in range(rng.choice((0, 1, 1, 1, 1, 3)))
    ]
    key = "Results" if rng.random() < 0.02 else "results"
    document = {
        key: results if rng.random() < 0.93 else rng.choice(EDGE_CASE_VALUES),
        "meta": {"results": 1},
    }
    return _corrupt_text(rng, json.dumps(document, indent=rng.choice((None, None, 1))))


def _make_corrupted_user(rng: Random) -> dict:
    user = copy.deepcopy(USER)
    for _ in range(rng.choice((0, 1, 1, 2, 4))):
        parent, key = user, rng.choice(list(user))
        while isinstance(parent[key], dict) and parent[key] and rng.random() < 0.85:
            parent, key = parent[key], rng.choice(list(parent[key]))
        if rng.random() < 0.2:
            del parent[key]
        else:
            parent[key] = copy.deepcopy(rng.choice(EDGE_CASE_VALUES))
    return user


def _corrupt_text(rng: Random, text: str) -> str | None:
    if rng.random() < 0.7:
        return text
    index = rng.randrange(len(text))
    return rng.choice(
        (
            None,
            rng.choice(_INVALID_JSON_OBJECTS),
            text[:index],
            text[:index] + rng.choice('"\\\n,}{x') + text[index:],
            text[:index] + text[index + 1 :],
            f"[{text}]",
            f" \n\t{text}\r\n",
            text + rng.choice((" trailing", "}", text, ' "open')),
        )
    )

"""Plain Python reference implementations of the feed's rules and metrics, used to verify the Spark code."""

import base64
import binascii
import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np

from rosterflow.schemas import PROFILE_FIELDS


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _JsonObject(dict):
    """A JSON object that preserves its original key-value pairs in ``members``, including duplicate keys."""

    def __init__(self, members: list[tuple]):
        super().__init__(members)
        self.members = members


class _JsonFloat(float):
    """A JSON number with a fraction or an exponent that preserves its source text in ``token``."""

    def __init__(self, token: str):
        self.token = token


class _JsonNegativeZero(int):
    """Negative zero, the only JSON integer that does not round-trip through a Python int."""

    token = "-0"


_JSON_DECODER = json.JSONDecoder(
    parse_constant=_reject_json_constant,
    parse_float=_JsonFloat,
    parse_int=lambda token: (
        _JsonNegativeZero() if token == _JsonNegativeZero.token else int(token)
    ),
    object_pairs_hook=_JsonObject,
)
_INTEGER_TYPES = (int, _JsonNegativeZero)


def hash_postcode(postcode: str) -> str:
    return str(int.from_bytes(hashlib.md5(postcode.encode()).digest(), "big"))


def _parse_leading_json_value(value: bytes | None):
    try:
        return _JSON_DECODER.raw_decode(
            (value or b"").decode(errors="replace").lstrip(" \t\r\n")
        )[0]
    except ValueError:
        return None


def parse_leading_json_object(value: bytes | None) -> dict | None:
    parsed = _parse_leading_json_value(value)
    return parsed if isinstance(parsed, dict) else None


def json_type(value) -> str:
    type_names = {str: "string", bool: "boolean", list: "array", _JsonObject: "object"}
    return "null" if value is None else type_names.get(type(value), "number")


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else _serialize_json(value)


def _serialize_json(value) -> str:
    if isinstance(value, _JsonObject):
        return (
            "{"
            + ",".join(
                f"{_serialize_json(key)}:{_serialize_json(member)}"
                for key, member in value.members
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return (
        value.token
        if isinstance(value, _JsonFloat | _JsonNegativeZero)
        else json.dumps(value, ensure_ascii=False)
    )


def as_integer(value, bits: int) -> int | None:
    return (
        value
        if type(value) in _INTEGER_TYPES
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_double(value) -> float | None:
    return float(value) if type(value) in (*_INTEGER_TYPES, _JsonFloat) else None


def as_timestamp(value) -> datetime | None:
    try:
        if type(value) in _INTEGER_TYPES:
            return datetime.fromtimestamp(value, timezone.utc)
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError, OverflowError, OSError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def as_bytes(value) -> bytes | None:
    try:
        return (
            base64.b64decode(value.strip(), validate=True)
            if isinstance(value, str)
            else None
        )
    except (binascii.Error, ValueError):
        return None


def decode_lossless(value: bytes | None) -> dict:
    payload = parse_leading_json_object(value) or {}
    return {name: as_text(payload.get(name)) for name in PROFILE_FIELDS} | {
        "age": as_integer(payload.get("age"), 32),
        "registered_date": as_timestamp(payload.get("registered_date")),
        "latitude": as_double(payload.get("latitude")),
        "longitude": as_double(payload.get("longitude")),
    }


def decode_declared(value: bytes | None) -> dict:
    payload = parse_leading_json_object(value) or {}
    row = decode_lossless(value)
    float32_fields = {
        name: float(np.float32(row[name]))
        for name in ("latitude", "longitude")
        if row[name] is not None
    }
    cast_fields = {
        "age": as_text(payload.get("age")),
        "zip": as_integer(payload.get("zip"), 64),
        "picture": as_bytes(payload.get("picture")),
    }
    return row | float32_fields | cast_fields


def recover_complete_records(value: bytes | None) -> list[dict]:
    """Decode a message leniently and return its complete records, each with its ``element_no``."""
    parsed = _parse_leading_json_value(value)
    records = []
    for element_no, element in enumerate(
        parsed if isinstance(parsed, list) else [parsed]
    ):
        payload = {
            key.lower(): member
            for key, member in getattr(element, "members", ())
            if key.isascii()
        }
        for name, target_type in {
            "age": int,
            "latitude": float,
            "longitude": float,
        }.items():
            pattern = r"-?[0-9]+" if target_type is int else r"-?[0-9]+(\.[0-9]+)?"
            if isinstance(payload.get(name), str) and re.fullmatch(
                pattern, payload[name]
            ):
                payload[name] = target_type(payload[name])
        records.append(
            {"element_no": element_no, **decode_lossless(json.dumps(payload).encode())}
        )
    return [record for record in records if None not in record.values()]


def parse_response_results(
    status: int | None, body: str | None
) -> tuple[list, str | None]:
    """Return a response's results and its rejection reason, which is None for a valid response."""
    if status != 200:
        return [], "no_reply" if status is None else "bad_status"
    try:
        document = _JSON_DECODER.decode(body or "")
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return [], "bad_body"
    results = (
        document.get("results") if isinstance(document.get("results"), list) else []
    )
    return results, None if results and isinstance(results[0], dict) else "no_result"


def flatten(user: dict) -> dict:
    def get_field(path: str):
        value = user
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def format_fields(template: str, *paths: str) -> str | None:
        parts = [as_text(get_field(path)) for path in paths]
        return None if None in parts else template.format(*parts)

    def parse_coordinate(path: str) -> float | None:
        try:
            coordinate = float(as_text(get_field(path)))
        except (TypeError, ValueError):
            return None
        return coordinate if math.isfinite(coordinate) else None

    source_paths = {
        "gender": "gender",
        "city": "location.city",
        "email": "email",
        "phone": "phone",
        "nation": "location.country",
        "username": "login.username",
        "registered_date": "registered.date",
        "picture": "picture.large",
    }
    postcode = as_text(get_field("location.postcode"))
    return {name: as_text(get_field(path)) for name, path in source_paths.items()} | {
        "full_name": format_fields(
            "{}. {} {}", "name.title", "name.first", "name.last"
        ),
        "age": as_integer(get_field("dob.age"), 32),
        "address": format_fields(
            "{}, {}", "location.street.number", "location.street.name"
        ),
        "zip": None if postcode is None else hash_postcode(postcode),
        "latitude": parse_coordinate("location.coordinates.latitude"),
        "longitude": parse_coordinate("location.coordinates.longitude"),
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def unit_vector(latitude: float, longitude: float) -> np.ndarray:
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return np.array(
        [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]
    )


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    return (
        2
        * 6371
        * math.asin(min(1.0, np.linalg.norm(unit_vector(*a) - unit_vector(*b)) / 2))
    )


def assert_low_cluster_inertia(rows: list[dict]) -> None:
    points = np.array([unit_vector(row["latitude"], row["longitude"]) for row in rows])
    assigned_centroids = np.array(
        [unit_vector(row["centre_latitude"], row["centre_longitude"]) for row in rows]
    )
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) <= set(range(20))

    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    for cluster_id in set(labels):
        centroid = assigned_centroids[labels == cluster_id][0]
        mean = points[labels == cluster_id].mean(axis=0)
        assert (distances <= np.linalg.norm(points - centroid, axis=1) + 1e-6).all()
        assert np.linalg.norm(centroid - mean / np.linalg.norm(mean)) <= 0.02
    single_cluster_inertia = 2 * (len(points) - np.linalg.norm(points.sum(axis=0)))
    assert (distances**2).sum() <= single_cluster_inertia / 10 + 1e-6


def sum_squared_errors(rows: list[dict], forecast_col: str) -> float:
    return sum((row[forecast_col] - row["actual_rows"]) ** 2 for row in rows)


def grid_baseline_accuracy(train_rows: list[dict], test_rows: list[dict]) -> float:
    """Return the accuracy of predicting the most frequent training nation per ten-degree cell (overall if empty)."""
    cells = defaultdict(Counter)
    overall = Counter(row["nation"] for row in train_rows)
    for row in train_rows:
        cells[row["latitude"] // 10, row["longitude"] // 10][row["nation"]] += 1
    predictions = (
        (cells[row["latitude"] // 10, row["longitude"] // 10] or overall).most_common(1)
        for row in test_rows
    )
    return np.mean(
        [
            prediction[0][0] == row["nation"]
            for prediction, row in zip(predictions, test_rows)
        ]
    )


def assert_quantiles_within_tolerance(row: dict, sorted_values: list[int]) -> None:
    """Assert that the count and maximum are exact and each quantile has a rank error of at most 0.2%."""
    assert (row["sends"], row["max_ms"]) == (len(sorted_values), sorted_values[-1])
    for quantile, name in {0.5: "p50_ms", 0.95: "p95_ms", 0.99: "p99_ms"}.items():
        min_rank = math.floor((quantile - 0.002) * row["sends"])
        max_rank = math.ceil((quantile + 0.002) * row["sends"])
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= row[name]
            <= sorted_values[max_rank - 1]
        )

"""Tests for the column functions."""

import hashlib
import hmac
from collections.abc import Callable
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions import geo, hashing, instants, numbers, profile
from rosterflow.schemas import INT
from tests import by_hand
from tests.support import collect_dicts, make_df


def assert_function_outputs(
    spark, function: Callable[[Column], Column], cases: dict, data_type: str = "string"
) -> None:
    """Assert that ``function`` maps each key of ``cases`` to its value."""
    df = make_df(spark, ({"value": value} for value in cases), f"value {data_type}")
    results = collect_dicts(df.select(function(F.col("value")).alias("result")))
    assert {value: row["result"] for value, row in zip(cases, results)} == cases


def test_postcode_hash_preserves_all_128_bits(spark):
    postcodes = ["", "01234", "1234", "EC1A 1BB", "Å12", *map(str, range(5000))]
    assert_function_outputs(
        spark,
        hashing.postcode_hash,
        {code: by_hand.hash_postcode(code) for code in postcodes},
    )
    assert_function_outputs(
        spark,
        hashing.postcode_hash,
        {"12345": "173447602773428053556316684567667297915", None: None},
    )


def test_hex_to_decimal_carries_across_word_and_digit_group_boundaries(spark):
    boundaries = [
        *(2**power for power in range(128)),
        *(10**power for power in range(39)),
    ]
    values = [0, 2**128 - 1, *boundaries, *(boundary - 1 for boundary in boundaries)]
    assert_function_outputs(
        spark, hashing.hex_to_decimal, {f"{value:032x}": str(value) for value in values}
    )


@pytest.mark.parametrize("key_bytes", [16, 64, 65])
def test_hmac_matches_standard_library(spark, key_bytes):
    key = Random(key_bytes).randbytes(key_bytes)
    expected = {
        text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest()
        for text in ("", "ann", "Zoë")
    }
    pads = [F.lit(pad) for pad in hashing.hmac_pads(key)]
    assert_function_outputs(
        spark, lambda text: hashing.hmac_sha256(text, *pads), expected | {None: None}
    )


def test_hash_text_columns_distinguishes_values_with_same_concatenation(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,", "b"),
        ("a", ",b"),
        (None, None),
        ("", ""),
    ]
    df = make_df(spark, ({"x": x, "y": y} for x, y in pairs * 2), "x string, y string")
    assert df.select(hashing.hash_text_columns(["x", "y"])).distinct().count() == len(
        pairs
    )


def test_floor_div_rounds_down_without_precision_loss(spark):
    values = [-2001, -2000, -1, 0, 999, 1000, 2**62 + 1]
    assert_function_outputs(
        spark,
        lambda number: numbers.floor_div(number, 1000),
        {value: value // 1000 for value in values},
        "bigint",
    )


def test_numeric_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys(["", "37.0", "+1", "4\n", "٤", "2147483648", None])
    integer_cases = {"029": 29, "-0": 0, "-2147483648": -(2**31)}
    assert_function_outputs(
        spark,
        lambda text: numbers.parse_integer(text, INT),
        integer_cases | invalid_cases,
    )
    invalid_cases = dict.fromkeys(
        ["", "NaN", "inf", "1e999", "1.5d", "0x1p3", "1,5", None]
    )
    assert_function_outputs(
        spark,
        numbers.finite_number,
        {"-12.5": -12.5, " 7 ": 7.0, "1e2": 100.0, ".5": 0.5} | invalid_cases,
    )


def test_utc_date_and_month_ignore_session_time_zone(spark, as_if_large):
    end_of_month = datetime(2025, 4, 30, 23, 59, 59, 999999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    dates = {end_of_month: date(2025, 4, 30), before_epoch: date(1969, 12, 31)}
    assert_function_outputs(spark, instants.utc_date, dates, "timestamp")
    assert_function_outputs(
        spark,
        instants.utc_month,
        {timestamp: day.replace(day=1) for timestamp, day in dates.items()},
        "timestamp",
    )


def test_tidy_trims_and_collapses_whitespace(spark):
    cases = {
        " a \t\r\n b\xa0": "a b",
        "a  b": "a b",
        "None": "None",
        "a\u2003b": "a\u2003b",
        " \xa0\n": "",
        None: None,
    }
    assert_function_outputs(
        spark,
        profile.tidy,
        cases | {f"a{whitespace}b": "a b" for whitespace in " \t\r\n\xa0"},
    )


def test_email_and_phone_keys_are_normalized(spark):
    assert_function_outputs(
        spark,
        profile.email_key,
        {" Ann@Example.COM ": "ann@example.com", "\ta": "\ta", "  ": None},
    )
    assert_function_outputs(
        spark,
        profile.phone_key,
        {"(012) 555-0100": "0125550100", "000-000": None, "٤٥": None},
    )


@pytest.mark.parametrize(
    ("a", "b", "km"),
    [
        ((0, 179.5), (0, -179.5), 111.1949),
        ((90, 0), (90, 120), 0),
        ((10, 20), (-10, -160), 20015.0868),
    ],
)
def test_great_circle_km_handles_antimeridian_pole_and_antipodes(spark, a, b, km):
    vectors = (
        [F.lit(float(component)) for component in by_hand.unit_vector(*point)]
        for point in (a, b)
    )
    assert spark.range(1).select(geo.great_circle_km(*vectors)).first()[
        0
    ] == pytest.approx(km, abs=1e-4)

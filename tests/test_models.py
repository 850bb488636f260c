"""Tests for the ML models, using synthetic data with known ground truth."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rosterflow.errors import ConvergenceError
from rosterflow.models import anomalies, matching, nations, segments, volume
from rosterflow.models.segments import Segments
from rosterflow.schemas import COUNTRY_SCHEMA
from rosterflow.sinks.commits import read_table
from tests.by_hand import (
    grid_baseline_accuracy,
    assert_low_cluster_inertia,
    sum_squared_errors,
)
from tests.support import (
    LOSSLESS_PROFILE,
    timestamp_at,
    collect_dicts,
    make_df,
    make_landed_df,
)


def make_points_df(spark, points):
    rows = (
        {"latitude": float(latitude), "longitude": float(longitude)}
        for latitude, longitude in points
    )
    return make_df(spark, rows, "latitude double, longitude double")


@pytest.mark.parametrize(
    "shape", ["whole globe", "one town at the date line", "three spots"]
)
def test_segments_have_low_inertia_and_assign_nearest_centroid(spark, shape):
    rng = Random(1)
    sample_point = {
        "whole globe": lambda: (
            math.degrees(math.asin(rng.uniform(-1, 1))),
            rng.uniform(-180, 180),
        ),
        "one town at the date line": lambda: (
            rng.uniform(10, 10.2),
            rng.uniform(-0.1, 0.1) % 360 - 180,
        ),
        "three spots": lambda: rng.choice(
            [(90, rng.uniform(-180, 180)), (0, 0), (0, 180), (0, -180)]
        ),
    }[shape]
    points_df = make_points_df(spark, [sample_point() for _ in range(1500)])
    assert_low_cluster_inertia(collect_dicts(Segments.fit(points_df).assign(points_df)))


def test_saved_segments_are_independent_of_input_order(spark, tmp_path):
    rng = Random(2)
    points = [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(400)]
    Segments.fit(make_points_df(spark, points), count=5).save(spark, str(tmp_path))
    refitted_model = Segments.fit(
        make_points_df(spark, reversed(points)).repartition(3), count=5
    )
    assert np.array_equal(
        Segments.load(spark, str(tmp_path)).centres, refitted_model.centres
    )


def test_nation_predictions_beat_grid_baseline_without_label_leakage(
    spark, either_size, tmp_path
):
    rng = Random(3)

    def make_account(account_id: int, days: int, nation: str | None = "true") -> dict:
        latitude = rng.uniform(0, 20)
        longitude = rng.uniform(0, 20)
        if nation == "true":
            true_nation = "North" if latitude > longitude else "South"
            nation = (
                rng.choice(["North", "South"]) if rng.random() < 0.05 else true_nation
            )
        coordinates = {"latitude": latitude, "longitude": longitude}
        return {
            "username": f"user{account_id}",
            "nation": nation,
            "landed_at": timestamp_at(days=days),
            **coordinates,
        }

    training = [make_account(i, -1) for i in range(4000)]
    held_out = [make_account(i, 0) for i in range(4000, 5000)] + [
        make_account(-1, 0, "Newland")
    ]
    unlabelled = [
        make_account(-2, -1, None),
        make_account(-3, -1, "Unlisted") | {"latitude": -90.0, "longitude": 180.0},
    ]
    landed_df = make_landed_df(
        spark,
        [
            *training,
            *held_out,
            *unlabelled,
            make_account(-4, 0) | {"latitude": math.nan},
        ],
    )
    countries_df = make_df(
        spark,
        ({"nation": nation} for nation in ("North", "South", "Newland")),
        COUNTRY_SCHEMA,
    )
    predictions_df = nations.predict_nations(
        landed_df, countries_df, timestamp_at(), str(tmp_path)
    )

    rows = collect_dicts(predictions_df)
    assert Counter(row["held_out"] for row in rows) == {
        True: len(held_out),
        False: len(unlabelled),
    }
    assert {row["predicted_nation"] for row in rows} == {"North", "South"}
    accuracy = sum(row["predicted_nation"] == row["nation"] for row in rows) / len(
        held_out
    )
    assert accuracy > grid_baseline_accuracy(training, held_out) + 0.1
    assert read_table(spark, f"{tmp_path}/accuracy").collect() == [
        (len(held_out), pytest.approx(accuracy))
    ]


def test_forecast_learns_seasonality_despite_outages_without_lookahead(spark):
    rng = np.random.default_rng(4)
    hours = np.arange(-6 * 168, 168)
    counts = rng.poisson(
        (12 + 10 * np.sin(hours * 2 * np.pi / 24))
        * np.where(hours // 24 % 7 < 2, 0.4, 1)
    )
    outage = slice(-200, -190)
    counts[outage.stop] += counts[outage].sum()
    counts[outage] = 0
    rows = [
        {"landed_at": timestamp_at(hours=int(hour))}
        for hour in np.repeat(hours, counts)
    ]

    forecast = collect_dicts(
        volume.forecast_week(make_landed_df(spark, rows), timestamp_at()), "hour_start"
    )
    assert [row["hour_start"] for row in forecast] == [
        timestamp_at(hours=hour) for hour in range(168)
    ]
    assert [row["week_before_rows"] for row in forecast] == list(counts[-336:-168])
    assert [row["actual_rows"] for row in forecast] == list(counts[-168:])
    assert sum_squared_errors(forecast, "forecast_rows") < 0.5 * sum_squared_errors(
        forecast, "week_before_rows"
    )

    history_df = make_landed_df(
        spark, (row for row in rows if row["landed_at"] < timestamp_at())
    )
    history_only_forecast = collect_dicts(
        volume.forecast_week(history_df, timestamp_at()), "hour_start"
    )
    assert [row["forecast_rows"] for row in history_only_forecast] == pytest.approx(
        [row["forecast_rows"] for row in forecast]
    )


def test_duplicate_accounts_score_high_and_address_only_matches_score_low(spark):
    rng = Random(5)

    def make_profile(account_id: int) -> dict:
        return {
            "username": f"user{account_id}",
            "full_name": "Mx. " + "".join(rng.choices("abcdefghijklmnop", k=12)),
            "address": (
                "1, Tower" if account_id % 3 == 0 else f"{account_id // 2}, Side Street"
            ),
            "zip": "1",
            "email": f"user{account_id}@example.com",
            "phone": "000-000" if account_id % 10 == 0 else f"555-{account_id}",
            "age": rng.randrange(18, 80),
        }

    def make_duplicate(original: dict) -> dict:
        null_field = rng.choice(["email", "phone", "address"])
        misspelt_name = original["full_name"][:-1].upper()
        return original | {
            "username": f"{original['username']}b",
            "full_name": misspelt_name,
            null_field: None,
        }

    profiles = [make_profile(i) for i in range(900)]
    duplicates = [make_duplicate(original) for original in profiles[:80]]
    pairs = collect_dicts(
        matching.find_probable_matches(
            make_landed_df(
                spark, [*profiles, *duplicates, {"username": "x"}, {"username": "y"}]
            )
        )
    )

    likely_matches = [
        (row["username_a"], row["username_b"])
        for row in pairs
        if row["match_probability"] > 0.5
    ]
    assert sorted(likely_matches) == sorted(
        (row["username"][:-1], row["username"]) for row in duplicates
    )
    assert len(pairs) < 2 * len(profiles)


def test_four_identical_accounts_produce_six_pairs(spark):
    landed_df = make_landed_df(
        spark, [LOSSLESS_PROFILE | {"username": name} for name in "abcd"]
    )
    pairs = collect_dicts(matching.find_probable_matches(landed_df))
    assert sorted((row["username_a"], row["username_b"]) for row in pairs) == list(
        combinations("abcd", 2)
    )


def test_pattern_counts_and_pairs_match_brute_force(spark, as_if_large):
    rng = Random(7)
    # The edit distance between these names equals their difference in length.
    choices = {
        "full_name": [None, *("n" * length for length in (3, 4, 6, 12))],
        "address": [None, "1, a", "2, b", "3, c"],
        "email": [None, *(f"{letter}@example.com" for letter in "abcde")],
        "phone": [None, *(f"555-010{digit}" for digit in range(30))],
        "age": [None, 30, 31],
    }
    profiles = [
        {"username": f"u{i:02d}", "zip": "1"}
        | {name: rng.choice(values) for name, values in choices.items()}
        for i in range(70)
    ]

    def get_agreement_pattern(a: dict, b: dict) -> frozenset[str]:
        names_similar = (
            a["full_name"]
            and b["full_name"]
            and abs(len(a["full_name"]) - len(b["full_name"])) <= 2
        )
        equal_fields = [
            name for name in matching.FIELDS[1:] if a[name] and a[name] == b[name]
        ]
        return frozenset(equal_fields + ["name"] * bool(names_similar))

    patterns = {
        (a["username"], b["username"]): get_agreement_pattern(a, b)
        for a, b in combinations(profiles, 2)
    }
    agreements = matching.Agreements.of(make_landed_df(spark, profiles))
    assert agreements.pattern_counts() == Counter(
        p for p in patterns.values() if p & set(matching.IDENTIFIERS)
    )

    target_patterns = [
        frozenset(names.split())
        for names in ("name address", "name address age", "email age", "phone")
    ]
    rows = collect_dicts(agreements.pairs(target_patterns), "username_a", "username_b")
    assert [
        (
            (r["username_a"], r["username_b"]),
            {n for n in matching.FIELDS if r[f"{n}_agrees"]},
        )
        for r in rows
    ] == [
        (pair, pattern)
        for pair, pattern in patterns.items()
        if any(pattern >= target for target in target_patterns)
    ]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(matching, "_MOST_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        matching.MatchModel.fit(
            {frozenset(["email"]): 50, frozenset(matching.FIELDS): 5},
            1000,
            np.full(5, 0.05),
        )
    monkeypatch.setattr(segments, "_MOST_REFINEMENTS", 1)
    monkeypatch.setattr(
        segments, "_rough_centres", lambda *_: np.array([[0.0, 0.0, 1.0]])
    )
    with pytest.raises(ConvergenceError):
        Segments.fit(make_points_df(spark, [(0, 0), (1, 1)]))


def test_anomaly_scores_match_exact_frequency_calculation(spark, data_root):
    landed_df = spark.read.parquet(str(data_root / "sf0.1" / "landed_profiles.parquet"))
    feature_values = collect_dicts(anomalies.extract_feature_values(landed_df))
    counts = Counter((row["trait"], row["value"]) for row in feature_values)
    expected_scores = Counter()
    frequency_histogram = Counter(
        (row["trait"], counts[row["trait"], row["value"]]) for row in feature_values
    )
    cumulative_counts = {
        (f, c): sum(
            n
            for (feature, count), n in frequency_histogram.items()
            if feature == f and count <= c
        )
        for f, c in frequency_histogram
    }
    account_count = len({row["username"] for row in feature_values})
    for row in feature_values:
        expected_scores[row["username"]] += math.log2(
            account_count
            / cumulative_counts[row["trait"], counts[row["trait"], row["value"]]]
        )
    assert {
        row["username"]: row["score"]
        for row in collect_dicts(anomalies.score_account_anomalies(landed_df))
    } == pytest.approx(expected_scores)


def test_corrupted_accounts_rank_first_and_report_anomalous_feature(spark, either_size):
    rng = Random(6)

    def make_valid_profile(username: str) -> dict:
        features = {
            "age": rng.randrange(20, 70),
            "gender": rng.choice(["female", "male"]),
        }
        return LOSSLESS_PROFILE | features | {"username": username}

    corruptions = {
        "age": {"age": 999},
        "email": {"email": "no at sign"},
        "location": {"latitude": 0.0, "longitude": 0.0},
        "registered_date": {"registered_date": timestamp_at(days=1)},
        "full_name": {"full_name": None},
    }
    rows = [make_valid_profile(f"user{i}") for i in range(500)]
    rows += [
        make_valid_profile(name) | corruption
        for name, corruption in corruptions.items()
    ]
    ranked = collect_dicts(
        anomalies.score_account_anomalies(make_landed_df(spark, rows)), "rank"
    )
    assert [row["rank"] for row in ranked] == list(range(1, len(rows) + 1))
    assert [row["score"] for row in ranked] == sorted(
        (row["score"] for row in ranked), reverse=True
    )
    assert {
        row["username"]: row["most_unusual"] for row in ranked[: len(corruptions)]
    } == {name: name for name in corruptions}

"""Tests for plans with no SQL equivalent, using exact reference results and round-trip checks."""

import json
import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from rosterflow.plans import analytics, build_catalog, sql
from rosterflow.schemas import PROFILE_FIELDS
from tests import by_hand
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import collect_dicts, run_sql

STATEMENTS = sql.load_statements()


class QueryRunner:
    """Run plans and reference SQL queries against a directory of tables."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder

    def plan(self, name: str) -> list[dict]:
        return collect_dicts(build_catalog()[name](self.spark, str(self.folder)))

    def exact(self, statement: str) -> list[dict]:
        return run_sql(STATEMENTS.get(statement, statement), self.folder).to_pylist()

    def accounts(self, statement: str) -> set[str]:
        return {row["username"] for row in self.exact(statement) if row["username"]}

    def located_accounts(self) -> dict[str, dict]:
        rows = (
            row
            for row in self.exact("current_profiles")
            if None not in (row["latitude"], row["longitude"])
        )
        return {
            row["username"]: row
            for row in rows
            if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
        }


@pytest.fixture(
    scope="module", params=["sample", pytest.param("odd", marks=pytest.mark.exhaustive)]
)
def data(request, spark, data_root, tmp_path_factory) -> QueryRunner:
    if request.param == "sample":
        return QueryRunner(spark, data_root / "sf0.1")
    return QueryRunner(
        spark, write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
    )


def parse_message_values(text: str) -> tuple:
    message = json.loads(text)
    assert tuple(message) == PROFILE_FIELDS
    return tuple((message | {"zip": by_hand.as_text(message["zip"])}).values())


def test_encoded_messages_match_flattened_profiles(data):
    actual = Counter(
        (row["request_id"], *parse_message_values(row["msg_text"]))
        for row in data.plan("encode_messages")
    )
    assert actual == Counter(tuple(row.values()) for row in data.exact("flatten_users"))


def test_republished_messages_match_landed_rows(data):
    landed = data.exact("""
        SELECT * EXCLUDE (record_id, landed_at) REPLACE (
            strftime(registered_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS registered_date,
            CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
            CASE WHEN isfinite(longitude) THEN longitude END AS longitude
        )
        FROM landed_profiles
    """)
    published = data.plan("republish_landed_profiles")
    payloads = [parse_message_values(row["msg_text"]) for row in published]
    assert payloads == [
        tuple(row[name] for name in PROFILE_FIELDS) for row in published
    ]
    assert Counter(payloads) == Counter(tuple(row.values()) for row in landed)
    assert {row["msg_partition"] for row in published} == set(range(6))


def test_pseudonyms_map_one_to_one_to_usernames(data):
    usernames = {
        row["record_id"]: row["username"] for row in data.exact("FROM landed_profiles")
    }
    pairs = {
        (usernames.pop(row["record_id"]), row["pseudonym"])
        for row in data.plan("masked_export")
    }
    assert not usernames and (None, None) in pairs
    assert (
        len(pairs)
        == len({username for username, _ in pairs})
        == len({pseudonym for _, pseudonym in pairs})
    )


def test_active_account_estimates_are_within_five_percent(data):
    exact = data.exact("""
        WITH visits AS (SELECT DISTINCT landed_at::DATE AS day, username FROM landed_profiles WHERE username <> '')
        SELECT landed_date, count(DISTINCT username) FILTER (landed_date - day < 1) AS accounts_1d,
            count(DISTINCT username) FILTER (landed_date - day < 7) AS accounts_7d,
            count(DISTINCT username) AS accounts_30d
        FROM (SELECT DISTINCT day AS landed_date FROM visits) JOIN visits ON landed_date - day BETWEEN 0 AND 29
        GROUP BY landed_date
    """)
    estimates = {
        row.pop("landed_date"): row for row in data.plan("approx_active_accounts")
    }
    assert estimates == {
        row.pop("landed_date"): pytest.approx(row, rel=0.05, abs=2) for row in exact
    }


def test_latency_quantiles_are_within_rank_tolerance(data):
    exact = data.exact("""
        SELECT topic, producer, list_sort(list((epoch_us(reported_at) - epoch_us(sent_at)) // 1000)) AS latencies
        FROM (SELECT DISTINCT * FROM delivery_receipts WHERE error_text IS NULL AND reported_at >= sent_at)
        GROUP BY ALL
    """)
    latencies = {(row["topic"], row["producer"]): row["latencies"] for row in exact}
    for row in data.plan("approx_delivery_latency"):
        by_hand.assert_quantiles_within_tolerance(
            row, latencies.pop((row["topic"], row["producer"]))
        )
    assert not latencies


def test_reports_frequent_values_and_excludes_rare_values(data):
    landed = data.exact("FROM landed_profiles")
    reported = data.plan("approx_frequent_values")
    for name in ("username", "email", "phone"):
        exact_counts = Counter(row[name] for row in landed if row[name] is not None)
        non_null_count, estimates = exact_counts.total(), {
            row["field_value"]: row for row in reported if row["field_name"] == name
        }
        assert set(estimates) >= {
            value
            for value, count in exact_counts.items()
            if count >= 0.01 * non_null_count
        }
        for value, row in estimates.items():
            assert (
                exact_counts[value] >= 0.005 * non_null_count
                and row["filled_rows"] == non_null_count
            )
            assert (
                abs(row["estimated_rows"] - exact_counts[value])
                <= 0.002 * non_null_count
            )


def test_known_account_tagging_has_no_false_negatives_and_few_false_positives(data):
    known_accounts = data.accounts("FROM landed_profiles")
    tagged = data.plan("approx_known_accounts")
    assert len(tagged) == sum(
        bool(row["username"]) for row in data.exact("decode_messages")
    )
    assert all(
        row["maybe_known"] for row in tagged if row["username"] in known_accounts
    )
    unknown_account_flags = {
        row["username"]: row["maybe_known"]
        for row in tagged
        if row["username"] not in known_accounts
    }
    assert sum(unknown_account_flags.values()) <= max(
        3, 0.02 * len(unknown_account_flags)
    )


def test_source_overlap_is_within_three_percent(data):
    statements = {
        "landed": "FROM landed_profiles",
        "legacy": "FROM legacy_profiles",
        "topic": "decode_messages",
    }
    accounts = {
        source: data.accounts(statement) for source, statement in statements.items()
    }
    for row in data.plan("approx_source_overlap"):
        a = accounts[row["source_a"]]
        b = accounts[row["source_b"]]
        cardinalities = [row["accounts_a"], row["accounts_b"], row["in_either"]]
        assert cardinalities == pytest.approx([len(a), len(b), len(a | b)], rel=0.03)
        assert row["in_both"] == pytest.approx(len(a & b), abs=0.03 * len(a | b))


def test_clusters_cover_all_geolocated_accounts_with_low_inertia(data):
    accounts = data.located_accounts()
    by_hand.assert_low_cluster_inertia(
        [accounts.pop(row["username"]) | row for row in data.plan("location_clusters")]
    )
    assert not accounts


def test_nation_prediction_accuracy_meets_grid_baseline(data):
    valid_nations = {row["nation"] for row in data.exact("FROM countries")}
    accounts = data.located_accounts()
    labelled = [row for row in accounts.values() if row["nation"] in valid_nations]
    training = [
        row for row in labelled if row["landed_at"] < analytics.NATION_TRAINING_END
    ]

    predictions = [
        accounts[row["username"]] | row for row in data.plan("predict_missing_nation")
    ]
    held_out = [row for row in predictions if row["held_out"]]
    assert (len(predictions), len(held_out)) == (
        len(accounts) - len(training),
        len(labelled) - len(training),
    )
    assert {row["predicted_nation"] for row in predictions} <= {
        row["nation"] for row in training
    }
    if len(held_out) >= 500:
        accuracy = sum(
            row["predicted_nation"] == row["nation"] for row in held_out
        ) / len(held_out)
        assert accuracy >= by_hand.grid_baseline_accuracy(training, held_out) - 0.01


def test_forecast_covers_one_week_and_includes_actual_counts(data):
    landed = data.exact(
        "SELECT date_trunc('hour', landed_at) AS hour FROM landed_profiles"
    )
    hourly_counts = Counter(row["hour"] for row in landed)
    forecast = data.plan("forecast_hourly_volume")
    assert len(forecast) == 168
    for row in forecast:
        assert (
            row["actual_rows"] == hourly_counts[row["hour_start"]]
            and 0 <= row["forecast_rows"] < math.inf
        )
        assert (
            row["week_before_rows"]
            == hourly_counts[row["hour_start"] - timedelta(weeks=1)]
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_previous_week_baseline(spark, data_root, scale):
    # The edge-case tables are unsuitable here: they cover only two hours of a day and end before the forecast week does.
    forecast = QueryRunner(spark, data_root / scale).plan("forecast_hourly_volume")
    assert by_hand.sum_squared_errors(
        forecast, "forecast_rows"
    ) <= by_hand.sum_squared_errors(forecast, "week_before_rows")


def test_matching_scores_all_accounts_with_similar_names_at_same_address(data):
    pairs = data.plan("learned_person_matching")
    assert all(
        row["username_a"] < row["username_b"] and 0 <= row["match_probability"] <= 1
        for row in pairs
    )
    matched_pairs = [
        row for row in pairs if row["name_agrees"] and row["address_agrees"]
    ]
    eligible_accounts = {
        row["username"]
        for row in data.exact("current_profiles")
        if row["full_name"] and row["address"]
    }
    expected_pairs = [
        row
        for row in data.exact("duplicate_person_pairs")
        if {row["username_a"], row["username_b"]} <= eligible_accounts
    ]
    scored_accounts, expected_accounts = (
        {row[f"username_{side}"] for row in rows for side in "ab"}
        for rows in (matched_pairs, expected_pairs)
    )
    assert scored_accounts >= expected_accounts != set()


def test_every_account_is_ranked_once_by_score(data):
    ranked = sorted(
        data.plan("unusual_profile_scores"),
        key=lambda row: (-row["score"], row["username"]),
    )
    assert [row["rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert Counter(row["username"] for row in ranked) == Counter(
        data.accounts("current_profiles")
    )

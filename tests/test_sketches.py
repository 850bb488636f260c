"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.bloom import BloomFilter
from rosterflow.reports import delivery, sketches
from rosterflow.schemas import RECEIPT_SCHEMA
from rosterflow.streaming.screening import KnownAccountTagger
from tests.by_hand import assert_quantiles_within_tolerance
from tests.support import (
    timestamp_at,
    column,
    collect_dicts,
    make_df,
    make_landed_df,
    make_message,
    make_profile_bytes,
)


def accounts(spark, user_ids: range) -> DataFrame:
    return spark.range(user_ids.start, user_ids.stop).select(
        F.concat(F.lit("user"), "id").alias("username")
    )


def test_estimates_active_accounts_with_date_gaps_and_duplicates(spark):
    rng = Random(1)
    ids_by_day = {
        day: rng.choices(range(60_000), k=rng.choice((1, 300, 12_000)))
        for day in (0, 1, 6, 7, 29, 30, 70)
    }
    rows = [
        {"username": f"user{n}", "landed_at": timestamp_at(days=day)}
        for day, user_ids in ids_by_day.items()
        for n in user_ids
    ]
    rows += [
        {"username": blank, "landed_at": timestamp_at(days=day)}
        for blank in ("", None)
        for day in (0, 3)
    ]

    daily_sketches_df = sketches.build_daily_account_sketches(
        make_landed_df(spark, rows)
    )
    assert daily_sketches_df.select(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = {
        day: counts
        for day, *counts in sketches.estimate_active_accounts(
            daily_sketches_df
        ).collect()
    }
    assert set(estimates) == {timestamp_at(days=day).date() for day in ids_by_day}
    for day in ids_by_day:
        exact_counts = [
            len(
                {
                    n
                    for other_day in ids_by_day
                    if 0 <= day - other_day < window_days
                    for n in ids_by_day[other_day]
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert estimates[timestamp_at(days=day).date()] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_finds_frequent_values_in_skewed_data(spark):
    usernames = (
        ["hot"] * 15_000
        + [""] * 500
        + ["edge"] * 500
        + ["rare"] * 249
        + [f"user{n}" for n in range(33_751)]
    )
    exact_counts = Counter(usernames)
    usernames += [None] * 20_000
    Random(1).shuffle(usernames)

    frequent_values = sketches.find_frequent_values(
        make_landed_df(spark, ({"username": name} for name in usernames))
    ).collect()
    assert {(row.field_name, row.field_value) for row in frequent_values} == {
        ("username", name) for name in ("hot", "", "edge")
    }
    for row in frequent_values:
        assert row.filled_rows == 50_000
        assert (
            abs(row.estimated_rows - exact_counts[row.field_value])
            <= 0.002 * row.filled_rows
        )


def test_estimates_overlap_of_large_small_and_disjoint_sources(spark):
    ids_by_source = {
        "a": range(300_000),
        "b": range(200_000, 450_000),
        "c": range(-3, 0),
    }
    blanks_df = make_df(spark, [{"username": ""}, {}], "username string")
    sources = {
        name: accounts(spark, user_ids)
        .union(accounts(spark, user_ids))
        .union(blanks_df)
        for name, user_ids in ids_by_source.items()
    }
    estimates = {
        (a, b): counts
        for a, b, *counts in sketches.estimate_account_overlap(sources).collect()
    }
    assert list(estimates) == list(combinations("abc", 2))
    for (a, b), (*cardinalities, intersection_size) in estimates.items():
        ids_a = set(ids_by_source[a])
        ids_b = set(ids_by_source[b])
        assert cardinalities == pytest.approx(
            [len(ids_a), len(ids_b), len(ids_a | ids_b)], rel=0.03
        )
        assert intersection_size == pytest.approx(
            len(ids_a & ids_b), abs=0.03 * len(ids_a | ids_b)
        )


def test_latency_quantiles_are_within_rank_tolerance(spark):
    rng = Random(1)
    latencies = {
        "busy": sorted(int(rng.paretovariate(0.7)) for _ in range(60_000)),
        "idle": [7],
        "two": [0, 10**9],
    }
    sends = [
        (producer, ms * 1000 + 999, None)
        for producer, values in latencies.items()
        for ms in values
    ]
    sends += [("idle", -1, None), ("idle", 10**9, "timed out"), ("failing", 5, "")]
    rng.shuffle(sends)
    receipts = [
        {"send_id": send_id, "producer": producer, "topic": "a", "error_text": error}
        | {
            "sent_at": timestamp_at(),
            "reported_at": timestamp_at() + timedelta(microseconds=micros),
        }
        for send_id, (producer, micros, error) in enumerate(sends)
    ]

    for row in collect_dicts(
        delivery.estimate_latency_quantiles(
            make_df(spark, receipts + receipts[:5000], RECEIPT_SCHEMA)
        )
    ):
        assert_quantiles_within_tolerance(row, latencies.pop(row["producer"]))
    assert not latencies


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, either_size, tmp_path
):
    BloomFilter.build(accounts(spark, range(20_000)), "username", str(tmp_path))
    bloom_filter = BloomFilter(spark, str(tmp_path))
    assert (
        bloom_filter.tag(accounts(spark, range(20_000)), "username", "known")
        .where("known")
        .count()
        == 20_000
    )
    assert (
        bloom_filter.tag(accounts(spark, range(-20_000, 0)), "username", "known")
        .where("known")
        .count()
        < 100
    )

    stored_bytes = b"".join(file.read_bytes() for file in tmp_path.rglob("*.parquet"))
    assert len(stored_bytes) < 6 * 20_000 and b"user" not in stored_bytes


def test_streamed_accounts_are_not_added_to_bloom_filter(spark, tmp_path, topic):
    bloom_filter = BloomFilter.build(
        accounts(spark, range(3)), "username", str(tmp_path / "known")
    )
    for start_offset in (0, 10):
        usernames = ["user1", "stranger", "", None]
        topic.deliver(
            *(
                make_message(offset, make_profile_bytes(username=name))
                for offset, name in enumerate(usernames, start_offset)
            )
        )
        tagged_df = KnownAccountTagger(
            spark, str(tmp_path / "tagged"), bloom_filter
        ).catch_up(topic.stream())
    assert column(tagged_df, "maybe_known") == [True, False, True, False]

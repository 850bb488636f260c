"""Tests that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from rosterflow.operators import responses
from rosterflow.operators.cleaning import clean_profiles, judge
from rosterflow.operators.messages import decode
from rosterflow.plans import build_catalog
from rosterflow.schemas import DECLARED_SCHEMA
from rosterflow.sources.files import repartition_small_file
from rosterflow.sources.tables import TableReader
from rosterflow.storage import Location
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(
            build_catalog()[name](spark, str(data_root / "sf0.001"))
        )


def test_profile_round_trip_runs_in_one_stage_without_python_udfs(plan_of):
    plan = plan_of("profile_round_trip")
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_ingest_does_not_shuffle(spark, data_root):
    responses_df = TableReader(spark, str(data_root / "sf0.001"))["api_responses"]
    assert "Exchange" not in physical_plan(responses.to_outcomes(responses_df))


def test_deduplication_shuffles_only_duplicate_response_bodies(spark, data_root):
    responses_df = TableReader(spark, str(data_root / "sf0.01"))["api_responses"]
    unique_branch, _, duplicate_branch = physical_plan(
        responses.deduplicate_responses(responses_df)
    ).rpartition("\n   +- ")
    assert "LeftAnti" in unique_branch and "Exchange hash" not in unique_branch
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", duplicate_branch) == [
        "request_id"
    ]
    assert "LeftSemi" in duplicate_branch.partition("hashpartitioning")[2]


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns_read"),
    [
        (
            "flatten_users",
            "EqualTo(status,200)",
            "request_id:bigint,status:int,body:string",
        ),
        (
            "decode_messages",
            "EqualTo(topic,streaming-topic)",
            "topic:string,msg_partition:int,msg_offset:bigint,msg_value:binary",
        ),
        (
            "weekly_return_cohorts",
            "IsNotNull(username)",
            "username:string,landed_at:timestamp",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed_filter, columns_read
):
    plan = plan_of(name)
    assert pushed_filter in plan and f"ReadSchema: struct<{columns_read}>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "current_profiles",
        "best_known_profiles",
        "profile_change_feed",
        "delivery_reconciliation",
    ],
)
def test_partial_aggregation_precedes_single_shuffle(plan_of, name):
    _, before_shuffle = plan_of(name).split("Exchange")
    assert "partial_" in before_shuffle


@pytest.mark.parametrize(
    "transform",
    [
        decode,
        judge,
        lambda df: decode(df, DECLARED_SCHEMA),
        lambda df: clean_profiles(decode(df, keep=["msg_offset", "msg_time"])),
    ],
    ids=["lossless", "judged", "declared", "cleaned"],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_root, capsys, transform):
    transform(
        TableReader(spark, str(data_root / "sf0.001")).profile_messages()
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    ("megabytes", "is_spread"), [(0.1, False), (3, True), (100_000, False)]
)
def test_repartitions_only_single_medium_sized_file(
    spark, tmp_path, monkeypatch, megabytes, is_spread
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(Location, "size", lambda location: int(megabytes * 2**20))
    (tmp_path / "file").touch()
    df = spark.range(10)
    assert (repartition_small_file(df, str(tmp_path / "file")) is not df) == is_spread
    assert repartition_small_file(df, str(tmp_path)) is df

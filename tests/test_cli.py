"""Tests for the CLI commands, invoked as a scheduler would invoke them. The masking key and hosts are fake."""

import json
from pathlib import Path

import pytest

from rosterflow.cli import main
from rosterflow.errors import FeedError
from rosterflow.maintenance.compaction import Compactor
from rosterflow.maintenance.privacy import MASKING_KEY_ENV_VAR
from rosterflow.maintenance.repair import daily_messages_table
from rosterflow.plans import build_catalog
from rosterflow.schemas import (
    DECLARED_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    LANDED_SCHEMA,
    LOSSLESS_SCHEMA,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
)
from rosterflow.sinks.commits import read_table
from tests.support import (
    USER,
    ParquetSourceDir,
    timestamp_at,
    column,
    landed_rows,
    make_message,
    make_profile_bytes,
    make_response,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a command, expanding ``@`` to the test's temp directory, and returns its stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name))


def test_list_describes_every_plan(run):
    assert [line.partition(": ")[0] for line in run("list").splitlines()] == list(
        build_catalog()
    )


def test_responses_are_fetched_ingested_landed_and_migrated(tmp_path, run, read):
    ParquetSourceDir(tmp_path / "responses", RESPONSE_SCHEMA).deliver(
        make_response(1, USER, USER)
    )
    run("fetch --url unknown://api.example --calls 2 --responses @responses")
    counts = run(
        "ingest --responses @responses --state @ingest --broker-folder @broker --topic people"
    )
    assert json.loads(counts) == {"responses_read": 3, "published": 1, "rejected": 2}

    landing_args = "--broker-folder @broker --topic people --output @landed --checkpoint @progress --types declared"
    run(f"land {landing_args} --once")
    run(f"feed --responses @responses --state @ingest {landing_args}")
    run("migrate --table @landed --output @migrated")
    run("backfill --responses @responses --output @backfilled")
    assert (read("landed").schema, read("migrated").schema) == (
        DECLARED_SCHEMA,
        LOSSLESS_SCHEMA,
    )
    assert (read("migrated").count(), read("backfilled").count()) == (1, 2)
    assert json.loads(
        run("republish --table @backfilled --broker-folder @second --partitions 1")
    ) == {"0": 2}


def test_topic_is_archived_filtered_relanded_and_audited(
    spark, tmp_path, topic, run, read
):
    topic.deliver(
        make_message(0, make_profile_bytes(age=17)),
        make_message(2, make_profile_bytes()),
    )
    run(
        "archive --broker-folder @topic --output @archive --checkpoint @archived --once"
    )
    run(
        "land --broker-folder @archive --output @adults --checkpoint @progress --where age>=18 --layout dated --once"
    )
    run("reland --broker-folder @archive --table @daily --day 2025-05-01")
    assert column(read("adults"), "msg_offset") == [2]
    assert column(
        daily_messages_table(spark, str(tmp_path / "daily")).read(), "age"
    ) == [17, 42]

    with pytest.raises(FeedError, match="audit"):
        run(
            "land --broker-folder @topic --output @strict --checkpoint @strictly --fail-on-data-loss --once"
        )
    with pytest.raises(Exception, match="expired unread"):
        run("audit --broker-folder @topic --state @audited --fail-on-data-loss --once")


def test_each_delivery_run_logs_only_its_own_request_outcomes(run, read):
    for num_calls in (2, 1):
        run(
            f"deliver --url unknown://api.example --calls {num_calls} --state @job --broker-folder @broker --output @log"
        )
    assert column(read("log"), "outcome", "request_id") == ["no_reply"] * 3


def test_stamped_layout_is_valid_report_input(topic, run, read):
    topic.deliver(
        make_message(0, make_profile_bytes(city="old")),
        make_message(1, make_profile_bytes()),
        make_message(1, None, partition=1),
    )
    run(
        "land --broker-folder @topic --output @data/landed_profiles.parquet --checkpoint @done --layout stamped --once"
    )
    landed_df = read("data/landed_profiles.parquet")
    assert landed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LANDED_SCHEMA
    ]
    assert landed_df.select("record_id").distinct().count() == 3
    run("run current_profiles --data @data --output @current")
    assert read("current").select("city", "row_count").collect() == [("Testville", 2)]


def test_strict_ingest_reports_per_run_and_rejects_reruns(tmp_path, run, read):
    ParquetSourceDir(tmp_path / "requests", REQUEST_SCHEMA).deliver(
        {"request_id": 1, "run_id": 7, "attempt": 1, "call_no": 1}
    )
    ParquetSourceDir(tmp_path / "responses", RESPONSE_SCHEMA).deliver(
        make_response(1, USER)
    )
    command = "ingest-strictly --requests @requests --responses @responses --broker-folder @broker --output @outcomes"
    run(command)
    assert read("outcomes").collect() == [(7, 1, 1, True, None)]
    with pytest.raises(FeedError, match="published already"):
        run(command)


def test_streaming_results_can_be_exported(tmp_path, topic, run, read):
    topic.deliver(
        make_message(0, make_profile_bytes(age="42")),
        make_message(1, make_profile_bytes(username="new")),
    )
    ParquetSourceDir(tmp_path / "landed", LANDED_SCHEMA).deliver(
        *landed_rows([{"username": "user1"}])
    )
    run(
        "follow new-accounts --broker-folder @topic --state @newcomers --table @landed --once"
    )
    run("export new-accounts --state @newcomers --output @new")
    assert column(read("new"), "username", "username") == ["new"]

    run("follow quarantined-landing --broker-folder @topic --state @guarded --once")
    assert "user1" not in run("export quarantined-landing --state @guarded")
    run("replay --state @guarded")
    assert "user1" in run("export quarantined-landing --state @guarded")


def test_landed_table_is_compacted_erased_expired_and_masked(
    spark, tmp_path, monkeypatch, run, read
):
    rows = [
        {"username": "ann"},
        {"username": "bob"},
        {"username": "bob", "landed_at": timestamp_at(days=1)},
    ]
    ParquetSourceDir(tmp_path / "landed", LANDED_SCHEMA).deliver(*landed_rows(rows))
    ParquetSourceDir(tmp_path / "requests", ERASURE_REQUEST_SCHEMA).deliver(
        {"username": "ann"}
    )
    run("compact --table @landed --output @compacted")
    assert (
        len(
            Compactor(spark, f"{tmp_path}/landed", f"{tmp_path}/compacted")
            .read()
            .inputFiles()
        )
        == 2
    )

    run("erase --table @compacted --requests @requests --output @kept")
    run("expire --table @kept --before 2025-05-02 --output @kept")
    monkeypatch.delenv(MASKING_KEY_ENV_VAR, raising=False)
    with pytest.raises(FeedError, match=MASKING_KEY_ENV_VAR):
        run("mask --table @kept --output @masked")
    monkeypatch.setenv(MASKING_KEY_ENV_VAR, "a made-up key for the tests")
    run("mask --table @kept --output @masked")
    assert column(read("masked"), "record_id", "record_id") == [2]


def test_plan_writes_result_and_cleans_up_scratch_tables(spark, data_root, run, read):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    run(f"run profile_history --data {data_root}/sf0.001 --output @history")
    assert read("history").count() > 0
    assert set(checkpoint_dir.iterdir()) == paths_before

"""Tests for the ingest job and the end-to-end feed, including reruns and crash recovery."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from rosterflow.errors import CountMismatchError
from rosterflow.maintenance.publishing import (
    reconcile_deliveries,
    ingest_fail_fast,
    republish,
)
from rosterflow.operators.messages import decode
from rosterflow.schemas import (
    LOSSLESS_SCHEMA,
    PROFILE_FIELDS,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
)
from rosterflow.sinks.files import FileTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, FolderBroker
from rosterflow.sources.files import stream_files
from rosterflow.streaming.feed import Feed, fetch_and_ingest
from rosterflow.streaming.ingest import Ingest, IngestCounts
from tests.support import (
    LOSSLESS_PROFILE,
    PROFILE,
    USER,
    ParquetSourceDir,
    simulate_crash_before_last_commit,
    collect_dicts,
    make_df,
    make_landed_df,
    make_messages_df,
    make_response,
    collect_row_counts,
)


class UnreachableBroker(FolderBroker):
    def publish(self, messages, topic, publication_id):
        raise ConnectionError("no broker answers")


@pytest.fixture
def inbox(tmp_path) -> ParquetSourceDir:
    return ParquetSourceDir(tmp_path / "responses", RESPONSE_SCHEMA)


@pytest.fixture
def broker(spark, tmp_path) -> FolderBroker:
    return FolderBroker(str(tmp_path / "broker")).create(spark)


@pytest.fixture
def ingest(spark, tmp_path, broker) -> Ingest:
    return Ingest(spark, str(tmp_path / "ingest"), broker)


def rerun_ingest(
    ingest: Ingest, source_dir: ParquetSourceDir, broker: FolderBroker | None = None
) -> IngestCounts:
    """Run a new job instance against the directory of ``ingest``, as a scheduler would."""
    job = Ingest(ingest.spark, ingest.folder, broker or ingest.broker)
    return job.run(stream_files(ingest.spark, source_dir.path, RESPONSE_SCHEMA))


def make_user(username: str) -> dict:
    return USER | {"login": {"username": username}}


def published(spark, broker: FolderBroker) -> list[dict]:
    return [
        json.loads(row.msg_value)
        for row in broker.read(spark, [DEFAULT_TOPIC]).collect()
    ]


def test_each_run_processes_only_new_responses(spark, inbox, broker, ingest):
    inbox.deliver(
        make_response(1, USER), make_response(1, USER), make_response(2, status=503)
    )
    assert rerun_ingest(ingest, inbox) == IngestCounts(
        responses_read=3, published=2, rejected=1
    )
    assert rerun_ingest(ingest, inbox) == IngestCounts()
    inbox.deliver(make_response(3, body="<html>"))
    assert rerun_ingest(ingest, inbox) == IngestCounts(
        responses_read=1, published=0, rejected=1
    )

    assert published(spark, broker) == [PROFILE, PROFILE]
    assert ingest.totals() == IngestCounts(responses_read=4, published=2, rejected=2)
    assert collect_row_counts(
        ingest.rejects.read().select("body", "reason")
    ) == Counter([('{"results": []}', "bad_status"), ("<html>", "bad_body")])


def test_publish_failure_fails_the_run_and_retries_are_idempotent(
    spark, inbox, broker, ingest
):
    inbox.deliver(make_response(1, USER), make_response(2))
    with pytest.raises(StreamingQueryException, match="no broker answers"):
        rerun_ingest(ingest, inbox, UnreachableBroker(broker.path))
    assert ingest.totals() == IngestCounts()

    rerun_ingest(ingest, inbox)
    simulate_crash_before_last_commit(ingest.checkpoint.folder.path)
    assert rerun_ingest(ingest, inbox, UnreachableBroker(broker.path)) == IngestCounts()
    assert published(spark, broker) == [PROFILE]
    assert ingest.totals() == IngestCounts(responses_read=2, published=1, rejected=1)
    assert ingest.rejects.read().count() == 1


def test_feed_lands_published_messages_and_detects_count_mismatch(
    spark, tmp_path, inbox, broker, ingest
):
    feed = Feed(
        inbox.path,
        ingest.folder,
        broker,
        FileTable.under(str(tmp_path / "landing")),
        LOSSLESS_SCHEMA,
    )
    inbox.deliver(make_response(1, USER), make_response(2, status=None))
    rerun_ingest(ingest, inbox)
    inbox.deliver(make_response(3, USER))
    assert (
        collect_dicts(feed.run(spark).select(*PROFILE_FIELDS)) == [LOSSLESS_PROFILE] * 2
    )

    broker.publish(
        make_messages_df(spark, ["from another producer"]), DEFAULT_TOPIC, "stranger"
    )
    with pytest.raises(
        CountMismatchError, match="2 messages were published but 3 rows landed"
    ):
        feed.run(spark)


def test_delivery_outcome_is_reported_for_every_request(spark, broker, ingest):
    def fake_endpoint(request_id: int, url: str, timeout: float) -> tuple[int, str]:
        if request_id == 0:
            raise TimeoutError()
        return (
            (500, "")
            if request_id == 1
            else (200, f'{{"results": [{{"login": {{"username": "{request_id}"}}}}]}}')
        )

    requests_df = make_df(
        spark,
        (
            {"request_id": request_id, "url": "https://api.example"}
            for request_id in range(10)
        ),
        REQUEST_SCHEMA,
    )
    outcomes = collect_dicts(
        fetch_and_ingest(requests_df, ingest, fake_endpoint), "request_id"
    )
    assert [row["outcome"] for row in outcomes] == [
        "no_reply",
        "bad_status",
        *["delivered"] * 8,
    ]
    request_ids_by_offset = {
        (row.msg_partition, row.msg_offset): int(row.username)
        for row in decode(ingest.read()).collect()
    }
    assert {
        (row["msg_partition"], row["msg_offset"]): row["request_id"]
        for row in outcomes[2:]
    } == request_ids_by_offset

    unpublished_df = make_df(spark, [make_response(11, USER)], RESPONSE_SCHEMA)
    assert (
        reconcile_deliveries(unpublished_df, ingest.read()).first().outcome == "missing"
    )


def test_identical_message_from_another_request_does_not_count_as_delivered(
    spark, inbox, broker, ingest
):
    inbox.deliver(make_response(2, USER))
    rerun_ingest(ingest, inbox)
    identical_responses_df = make_df(
        spark,
        [make_response(request_id, USER) for request_id in (1, 2, 3)],
        RESPONSE_SCHEMA,
    )
    outcomes_df = reconcile_deliveries(identical_responses_df, ingest.read()).select(
        "request_id", "outcome", "msg_offset"
    )
    assert collect_row_counts(outcomes_df) == Counter(
        [(1, "missing", None), (2, "delivered", 0), (3, "missing", None)]
    )


def test_fail_fast_ingest_stops_at_first_failure_and_retries_once(
    spark, broker, either_size
):
    # Each attempt has one character per request: g = valid response, b = missing leaf field, u = no response.
    runs = {1: ["gg", "g"], 2: ["gbg", "gg"], 3: ["ug", "gb", "g"], 4: ["b"]}
    requests, responses = [], []
    for run_id, attempts in runs.items():
        for attempt, outcomes in enumerate(attempts, start=1):
            for call_no, outcome in enumerate(outcomes, start=1):
                request_id = 100 * run_id + 10 * attempt + call_no
                requests.append(
                    {
                        "request_id": request_id,
                        "run_id": run_id,
                        "attempt": attempt,
                        "call_no": call_no,
                    }
                )
                user = make_user(str(request_id)) | (
                    {"picture": {}} if outcome == "b" else {"email": None}
                )
                responses += (
                    [] if outcome == "u" else [make_response(request_id, user)] * 2
                )

    report_df = ingest_fail_fast(
        make_df(spark, requests, REQUEST_SCHEMA),
        make_df(spark, responses, RESPONSE_SCHEMA),
        broker,
    )
    assert sorted(report_df.collect()) == [
        (1, 1, 2, True, None),
        (2, 2, 3, True, 212),
        (3, 2, 1, False, 311),
        (4, 1, 0, False, 411),
    ]
    assert sorted(int(message["username"]) for message in published(spark, broker)) == [
        111,
        112,
        211,
        221,
        222,
        321,
    ]


def test_republished_table_round_trips(spark, broker):
    edge_case_profile = LOSSLESS_PROFILE | {
        "full_name": 'a "b"\\\r\n😀',
        "zip": "007",
        "city": "",
        "latitude": 1e-300,
    }
    landed_df = make_landed_df(spark, [LOSSLESS_PROFILE] * 5 + [edge_case_profile, {}])
    assert republish(landed_df, replace(broker, partitions=3)) == {0: 3, 1: 2, 2: 2}
    assert collect_row_counts(
        decode(broker.read(spark, [DEFAULT_TOPIC]), keep=())
    ) == collect_row_counts(landed_df.select(*PROFILE_FIELDS))

"""Tests that incremental streaming results are independent of arrival order, batch boundaries and crashes."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path
from random import Random

import pytest

from rosterflow.plans import sql
from rosterflow.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA
from rosterflow.sources.files import stream_files
from rosterflow.sources.tables import TableReader
from rosterflow.streaming.accounts import (
    AccountBursts,
    ContactChanges,
    CurrentProfiles,
    NewAccounts,
)
from rosterflow.streaming.curation import CuratedLanding
from rosterflow.streaming.replies import (
    RequestTimeoutDetector,
    union_requests_and_responses,
)
from rosterflow.streaming.totals import (
    FinalizedWindowCounts,
    NationTotals,
    MalformedMessageAlerts,
    WindowCounts,
)
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    ParquetSourceDir,
    assert_matches_sql,
    timestamp_at,
    simulate_crash_before_last_commit,
    make_message,
    make_profile_bytes,
    collect_row_counts,
)

STATEMENTS = sql.load_statements()
TABLES = make_edge_case_tables(seed=2)

JOBS = {
    "upsert_current_profiles": CurrentProfiles,
    "stream_new_accounts": NewAccounts,
    "stream_account_bursts": AccountBursts,
    "stream_contact_changes": ContactChanges,
    "stream_nation_totals": NationTotals,
    "stream_unreadable_alerts": MalformedMessageAlerts,
    "stream_window_counts": WindowCounts,
    "curate_topic_in_layers": CuratedLanding,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), TABLES)


def split_into_random_thirds(rows: list[dict]) -> list[list[dict]]:
    shuffled = Random(len(rows)).sample(rows, len(rows))
    return [shuffled[i::3] for i in range(3)]


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_match_batch_sql_after_crash_recovery(
    spark, tmp_path, topic, data_dir, name
):
    landed_df = TableReader(spark, str(data_dir))["landed_profiles"]
    make_job = partial(JOBS[name], spark, str(tmp_path / "job"), fold_every=2)
    if JOBS[name] is NewAccounts:
        make_job = partial(make_job, load_landed=lambda: landed_df)
    if JOBS[name] is CuratedLanding:
        make_job = partial(make_job, tables=TableReader(spark, str(data_dir)))
    if JOBS[name] is CurrentProfiles:
        make_job().create_from(landed_df)

    for batch_index, batch in enumerate(
        split_into_random_thirds(TABLES["topic_messages"])
    ):
        topic.deliver(*batch)
        result_df = make_job().catch_up(topic.stream())
        if batch_index < 2:
            simulate_crash_before_last_commit(make_job().checkpoint.folder.path)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)


def test_timeout_detection_handles_out_of_order_and_late_responses(
    spark, tmp_path, data_dir
):
    request_source = ParquetSourceDir(tmp_path / "calls", REQUEST_SCHEMA)
    response_source = ParquetSourceDir(tmp_path / "replies", RESPONSE_SCHEMA)
    events_df = union_requests_and_responses(
        stream_files(spark, request_source.path, REQUEST_SCHEMA),
        stream_files(spark, response_source.path, RESPONSE_SCHEMA),
    )
    for requests, responses in zip(
        *(
            split_into_random_thirds(TABLES[name])
            for name in ("fetch_requests", "api_responses")
        )
    ):
        request_source.deliver(*requests)
        response_source.deliver(*responses)
        result_df = RequestTimeoutDetector(
            spark, str(tmp_path / "job"), fold_every=2
        ).catch_up(events_df)
    assert_matches_sql(result_df, STATEMENTS["stream_overdue_requests"], data_dir)


def test_finalized_windows_are_immutable_and_late_messages_are_retained(
    spark, tmp_path, topic
):
    job = FinalizedWindowCounts(spark, str(tmp_path / "job"), delay="1 hour")

    def process_batch(*minutes: int) -> Counter:
        topic.deliver(
            *(
                make_message(minute, make_profile_bytes(), timestamp_at(minutes=minute))
                for minute in minutes
            )
        )
        return collect_row_counts(job.catch_up(topic.stream()).drop("nation"))

    assert process_batch(0, 59, 60, 120) == Counter([(timestamp_at(), 2)])
    simulate_crash_before_last_commit(job.checkpoint.folder.path)
    assert process_batch(58, 61, -600, 300) == Counter(
        [(timestamp_at(), 2), (timestamp_at(hours=1), 2), (timestamp_at(hours=2), 1)]
    )

    late_df = job.late_messages().select("msg_offset", "msg_value")
    assert collect_row_counts(late_df) == Counter(
        [(58, make_profile_bytes()), (-600, make_profile_bytes())]
    )
    assert collect_row_counts(job.with_late_counts().drop("nation")) == Counter(
        [
            (timestamp_at(hours=-10), 0, 1),
            (timestamp_at(), 2, 1),
            (timestamp_at(hours=1), 2, 0),
            (timestamp_at(hours=2), 1, 0),
        ]
    )


def test_far_future_message_is_quarantined_without_affecting_window_finalization(
    spark, tmp_path, topic
):
    job = FinalizedWindowCounts(spark, str(tmp_path / "job"), delay="1 hour")
    future_timestamp = datetime.now(timezone.utc) + timedelta(days=3653)
    topic.deliver(
        make_message(0, make_profile_bytes(), timestamp_at()),
        make_message(1, b"x", future_timestamp),
    )
    job.catch_up(topic.stream())
    topic.deliver(
        *(
            make_message(2 + hour, make_profile_bytes(), timestamp_at(hours=hour))
            for hour in range(10)
        )
    )
    counts_df = job.catch_up(topic.stream()).drop("nation")
    assert collect_row_counts(counts_df) == Counter(
        (timestamp_at(hours=hour), 1 if hour else 2) for hour in range(8)
    )
    assert collect_row_counts(
        job.set_aside().select("msg_offset", "msg_value", "reason")
    ) == Counter([(1, b"x", "future")])

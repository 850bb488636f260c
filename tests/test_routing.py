"""Tests for jobs that route each stream message to one of several destinations. All personal data is synthetic."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.errors import CountMismatchError, FeedError
from rosterflow.maintenance.publishing import publish_with_outcomes
from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sources.brokers import FolderBroker
from rosterflow.sources.tables import TableReader
from rosterflow.streaming.curation import CuratedLanding
from rosterflow.streaming.rekeying import RekeyingJob
from tests.odd_tables import write_tables
from tests.support import (
    USER,
    timestamp_at,
    simulate_crash_before_last_commit,
    collect_dicts,
    make_df,
    make_message,
    make_profile_bytes,
    make_response,
    collect_row_counts,
)


def test_rekeying_keeps_each_account_ordered_in_one_partition_after_crash(
    spark, tmp_path, topic, as_if_large
):
    job = RekeyingJob(
        spark,
        str(tmp_path / "job"),
        FolderBroker(str(tmp_path / "keyed"), partitions=4),
    )
    valid_messages = [
        make_message(
            n // 2,
            make_profile_bytes(username=f"ü{n % 3 and n}"),
            timestamp_at(seconds=-n),
            n % 2,
        )
        for n in range(120)
    ]
    invalid_messages = [
        make_message(100, b"\xff"),
        make_message(101, make_profile_bytes(username="")),
        make_message(102, None),
    ]
    topic.deliver(*valid_messages[59::-1])
    job.catch_up(topic.stream())
    simulate_crash_before_last_commit(job.checkpoint.folder.path)
    next(Path(job.folder, "set-aside").glob("*/*/_COMMITTED")).unlink()
    topic.deliver(*valid_messages[60:], *invalid_messages)

    offsets_by_partition = defaultdict(list)
    partitions_by_account = defaultdict(set)
    source_offsets = defaultdict(list)
    rows = collect_dicts(job.catch_up(topic.stream()), "msg_offset")
    for row in rows:
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
        partitions_by_account[row["username"]].add(row["msg_partition"])
        source_offsets[row["username"], row["source_partition"]].append(
            row["source_offset"]
        )
    assert sorted(offsets_by_partition) == [0, 1, 2, 3] and all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1 for partitions in partitions_by_account.values()
    ) and all(offsets == sorted(offsets) for offsets in source_offsets.values())
    reconstructed_messages = [
        make_message(
            r["source_offset"], r["msg_value"], r["msg_time"], r["source_partition"]
        )
        for r in rows
    ]
    assert (
        sorted(
            reconstructed_messages,
            key=lambda message: message["msg_time"],
            reverse=True,
        )
        == valid_messages
    )
    assert collect_row_counts(
        job.set_aside.read().select("msg_offset", "msg_value")
    ) == Counter(
        (message["msg_offset"], message["msg_value"]) for message in invalid_messages
    )
    with pytest.raises(FeedError, match="keyed messages"):
        job.broker.publish(job.set_aside.read(), job.topic, "unkeyed")


def test_identical_payloads_get_separate_outcomes_and_failures_are_isolated(
    spark, tmp_path
):
    class FlakyBroker(FolderBroker):
        def offer(self, messages, topic, publication_id):
            min_request_id = (
                messages.where("request_id != 2").select(F.min("request_id")).first()[0]
            )
            self.publish(
                messages.where(F.col("request_id") == min_request_id),
                topic,
                publication_id,
            )
            return messages.withColumn("error_text", F.lit("timed out"))

    responses_df = make_df(
        spark,
        [
            *(make_response(request_id, USER) for request_id in (1, 1, 2, 3)),
            make_response(4, status=500),
        ],
        RESPONSE_SCHEMA,
    )
    broker = FlakyBroker(str(tmp_path / "broker"), partitions=1)
    assert collect_row_counts(
        publish_with_outcomes(
            responses_df, broker, "a", str(tmp_path / "outcomes")
        ).drop("email")
    ) == Counter(
        [
            (1, True, None, 0, 0, "user1"),
            (2, False, "timed out", None, None, None),
            (3, True, None, 0, 1, "user1"),
        ]
    )


def test_curation_does_not_persist_blocked_messages_and_detects_count_mismatch(
    spark, tmp_path, topic
):
    erasure_request = {
        "erasure_id": 1,
        "email": "GONE@example.com",
        "requested_at": timestamp_at(),
    }
    (tmp_path / "tables").mkdir()
    tables = TableReader(
        spark,
        str(write_tables(tmp_path / "tables", {"erasure_requests": [erasure_request]})),
    )
    job = CuratedLanding(spark, str(tmp_path / "job"), tables)
    payloads = [
        make_profile_bytes(email="gone@example.com"),
        make_profile_bytes(city=" Two  Words "),
        b"{",
        None,
    ]
    topic.deliver(
        *(make_message(offset, payload) for offset, payload in enumerate(payloads * 2))
    )

    assert sorted(
        job.catch_up(topic.stream())
        .select("fate", "messages", "accounts", "with_town")
        .collect()
    ) == [
        ("blocked", 2, None, None),
        ("curated", 1, 1, 0),
        ("quarantined", 2, None, None),
        ("redelivered", 3, None, None),
    ]
    assert collect_row_counts(job.curated().select("msg_offset", "city")) == Counter(
        [(1, "Two Words")]
    )
    assert collect_row_counts(
        job.quarantine().select("msg_value", "verdict")
    ) == Counter([(b"{", "malformed"), (None, "empty")])
    stored_rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(job.folder).rglob("*.parquet")
    ]
    assert "gone@" not in repr(stored_rows)

    job.verify()
    job.result.merge_in(job.read(), 1)
    with pytest.raises(CountMismatchError):
        job.verify()

"""Tests for landing jobs: file formats, restarts, schema evolution and data loss. Edge-case values are synthetic."""

import time
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rosterflow.errors import CheckpointMismatchError
from rosterflow.operators.enrichment import enrich_profiles
from rosterflow.operators.messages import decode
from rosterflow.schemas import (
    BOOLEAN,
    COUNTRY_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    LOSSLESS_SCHEMA,
    POSTAL_PLACE_SCHEMA,
    with_fields,
)
from rosterflow.sinks.files import FORMATS, FileTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, FolderBroker
from rosterflow.sources.files import BATCH_BYTES_SETTING
from rosterflow.streaming.audited import AuditedLanding
from rosterflow.streaming.landing import (
    DATED_PARTITION_COLUMNS,
    LIVE_TRIGGER_INTERVAL,
    dated_rows,
    landed_rows,
)
from rosterflow.streaming.quarantine import QuarantineRoutingLanding
from rosterflow.streaming.screening import DeduplicatedLanding, ErasureFilteredLanding
from tests.support import (
    ParquetSourceDir,
    timestamp_at,
    column,
    simulate_crash_before_last_commit,
    make_df,
    get_input_paths,
    make_message,
    make_profile_bytes,
    settings,
    collect_row_counts,
)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " outer ",
        "NULL",
        "null",
        "\\N",
        '""',
        '"',
        "\\",
        'a\\"b',
        "a,b",
        "#comment",
        "\tx\t",
    ),
    *(
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "\0",
        "\ufeffx",
        "x ",
        "ÅΩ中😀",
        "long " * 50_000,
    ),
]


@pytest.fixture
def table(tmp_path) -> FileTable:
    return FileTable.under(str(tmp_path / "landing"))


def make_profile_messages(*offsets: int, **envelope) -> list[dict]:
    return [
        make_message(offset, make_profile_bytes(), **envelope) for offset in offsets
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_file_format_round_trips_losslessly(
    spark, as_if_large, topic, table, file_format
):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T01:02:03.000001Z",
        "1899-12-31T23:59:59.999999Z",
        253402300799,
    ]
    payloads = [
        *(
            make_profile_bytes(full_name=text, picture=text)
            for text in EDGE_CASE_STRINGS
        ),
        *(make_profile_bytes(registered_date=timestamp) for timestamp in timestamps),
        *(
            make_profile_bytes(latitude=number)
            for number in (5e-324, 0.1 + 0.2, 1.7976931348623157e308)
        ),
        None,
    ]
    topic.deliver(
        *(make_message(offset, payload) for offset, payload in enumerate(payloads))
    )
    landed_df = replace(table, file_format=file_format).catch_up(
        landed_rows(topic.stream())
    )
    assert collect_row_counts(landed_df) == collect_row_counts(
        decode(topic.broker.read(spark, None))
    )


def test_messages_land_exactly_once_across_restarts_and_crashes(topic, table):
    stream_df = landed_rows(topic.stream())
    topic.deliver(
        *make_profile_messages(0, 1), *make_profile_messages(9, topic="another")
    )
    for _ in range(2):
        assert column(table.catch_up(stream_df), "msg_offset") == [0, 1]

    topic.deliver(*make_profile_messages(2, 3))
    topic.deliver(*make_profile_messages(4))
    with pytest.raises(StreamingQueryException, match="lost executor"):
        table.catch_up(
            stream_df.where(
                F.assert_true(F.col("msg_offset") != 4, "lost executor").isNull()
            )
        )
    assert column(table.read(topic.spark), "msg_offset") == [0, 1]

    table.catch_up(stream_df)
    simulate_crash_before_last_commit(table.checkpoint)
    assert column(table.catch_up(stream_df), "msg_offset") == [0, 1, 2, 3, 4]


def test_mismatched_checkpoint_and_output_path_are_rejected(tmp_path, topic, table):
    topic.deliver(*make_profile_messages(0))
    table.catch_up(landed_rows(topic.stream()))
    for field_name in ("checkpoint", "path"):
        with pytest.raises(CheckpointMismatchError):
            replace(table, **{field_name: str(tmp_path / "new")}).start(
                landed_rows(topic.stream())
            )


def test_live_landing_processes_new_messages_until_stopped(spark, topic, table):
    query = table.start(landed_rows(topic.stream()), LIVE_TRIGGER_INTERVAL)
    try:
        for offset in range(2):
            topic.deliver(*make_profile_messages(offset))
            deadline = time.monotonic() + 60
            while (
                sum(progress.numInputRows for progress in query.recentProgress)
                <= offset
            ):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
            assert table.read(spark).count() == offset + 1
    finally:
        query.stop()


def test_backlog_exceeding_batch_size_lands_fully_in_multiple_batches(
    spark, topic, table
):
    file_sizes = [
        topic.deliver(*make_profile_messages(offset)).stat().st_size
        for offset in range(3)
    ]
    with settings(spark, {BATCH_BYTES_SETTING: str(2 * max(file_sizes))}):
        query = table.start(landed_rows(topic.stream()))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]
    assert column(table.read(spark), "msg_offset") == [0, 1, 2]


def test_added_field_is_null_for_existing_rows_without_rewriting_files(
    spark, topic, table
):
    topic.deliver(make_message(0, make_profile_bytes(verified=True)))
    original_contents = {
        file: file.read_bytes()
        for file in get_input_paths(table.catch_up(landed_rows(topic.stream())))
    }
    topic.deliver(make_message(1, make_profile_bytes(verified=True)))
    table.catch_up(
        landed_rows(topic.stream(), with_fields(LOSSLESS_SCHEMA, verified=BOOLEAN))
    )
    assert column(table.read(spark), "verified") == [None, True]
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_late_message_lands_in_its_message_date_partition(spark, topic, table):
    table = replace(table, partition_by=DATED_PARTITION_COLUMNS)
    for batch in (
        make_profile_messages(0) + make_profile_messages(1, time=timestamp_at(days=3)),
        make_profile_messages(2, time=timestamp_at(hours=23)),
    ):
        topic.deliver(*batch)
        landed_df = table.catch_up(dated_rows(topic.stream()))
    assert column(landed_df, "msg_date") == [
        date(2025, 5, 1),
        date(2025, 5, 4),
        date(2025, 5, 1),
    ]
    partition_df = spark.read.parquet(
        f"{table.path}/topic={DEFAULT_TOPIC}/msg_date=2025-05-01"
    )
    assert column(partition_df, "msg_offset") == [0, 2]


def test_archive_can_be_replayed_in_place_of_broker(spark, tmp_path, topic, table):
    topic.deliver(
        *make_profile_messages(0),
        make_message(1, b"\xfe\xff", msg_key=b"key"),
        make_message(2, None, topic="another"),
    )
    archive = FileTable.under(str(tmp_path / "archive"))
    assert collect_row_counts(
        archive.catch_up(topic.broker.subscribe(spark, None))
    ) == collect_row_counts(topic.broker.read(spark, None))
    restored_df = table.catch_up(
        landed_rows(FolderBroker(archive.path).subscribe(spark, [DEFAULT_TOPIC]))
    )
    assert column(restored_df, "username") == ["user1", None]


def test_enrichment_does_not_drop_or_duplicate_messages(
    spark, either_size, topic, table
):
    countries_df = make_df(
        spark, [{"nation": "Nowhere", "country_code": "NW"}], COUNTRY_SCHEMA
    )
    towns = [
        (2, "Nowhere", "second"),
        (1, "Nowhere", "first"),
        (0, "Unlisted", "abroad"),
    ]
    places = (
        dict(zip(("place_id", "nation", "city"), town), postcode="12345")
        for town in towns
    )
    overrides = [{}, {"zip": 1}, {"nation": "Unlisted"}, {"nation": "nowhere"}]
    payloads = [*(make_profile_bytes(**override) for override in overrides), None]
    topic.deliver(
        *(make_message(offset, payload) for offset, payload in enumerate(payloads))
    )
    landed_df = table.catch_up(
        enrich_profiles(
            landed_rows(topic.stream()),
            countries_df,
            make_df(spark, places, POSTAL_PLACE_SCHEMA),
        )
    )
    assert column(landed_df, "country_code") == ["NW", "NW", None, None, None]
    assert column(landed_df, "postal_city") == ["first", None, "abroad", None, None]


def test_offset_gaps_within_and_between_batches_are_logged_as_data_loss(
    spark, tmp_path, topic
):
    landing = AuditedLanding(
        spark, str(tmp_path / "landing"), replace(topic.broker, max_files_per_batch=1)
    )
    topic.deliver(
        *make_profile_messages(10, 11, 14), *make_profile_messages(2**40, partition=1)
    )
    topic.deliver(*make_profile_messages(20, 21))
    landing.follow().awaitTermination()
    simulate_crash_before_last_commit(landing.checkpoint.folder.path)
    landing.follow().awaitTermination()

    assert sorted(landing.losses().collect()) == [
        (0, 10, 21, 5, 7),
        (1, 2**40, 2**40, 1, 0),
    ]
    progress_df = landing.progress().orderBy("batch_id", "msg_partition")
    assert progress_df.select(
        "first_offset", "last_offset", "landed_rows", "lost_offsets", "offset_lag"
    ).collect() == [
        (10, 14, 3, 2, 7),
        (2**40, 2**40, 1, 0, 0),
        (20, 21, 2, 5, 0),
        (None, 2**40, 0, 0, 0),
    ]
    assert (
        progress_df.where(
            "duration_ms > 0 AND (time_lag_ms > 0 OR landed_rows = 0)"
        ).count()
        == 4
    )


def test_fail_on_data_loss_stops_job_before_committing_batch_with_offset_gap(
    spark, tmp_path, topic
):
    landing = AuditedLanding(
        spark, str(tmp_path / "landing"), topic.broker, fail_on_data_loss=True
    )
    topic.deliver(*make_profile_messages(5, 6))
    landing.follow().awaitTermination()
    topic.deliver(*make_profile_messages(8))
    with pytest.raises(StreamingQueryException, match="expired unread"):
        landing.follow().awaitTermination()
    assert column(landing.read(), "msg_offset") == [5, 6]

    AuditedLanding(spark, landing.folder, topic.broker).follow().awaitTermination()
    assert column(landing.read(), "msg_offset") == [5, 6, 8]


def test_missing_source_file_fails_job_only_with_fail_on_data_loss(
    spark, tmp_path, topic
):
    tolerant_landing = AuditedLanding(spark, str(tmp_path / "landing"), topic.broker)
    topic.deliver(*make_profile_messages(0))
    tolerant_landing.follow().awaitTermination()

    expiring_file = topic.deliver(*make_profile_messages(1))
    topic.deliver(*make_profile_messages(2))
    with pytest.raises(StreamingQueryException, match="outage"):
        tolerant_landing.catch_up(
            topic.stream().where(F.raise_error("outage").isNull())
        )
    expiring_file.unlink()

    with pytest.raises(StreamingQueryException, match="expired unread"):
        AuditedLanding(
            spark, tolerant_landing.folder, topic.broker, fail_on_data_loss=True
        ).follow().awaitTermination()
    tolerant_landing.follow().awaitTermination()
    assert column(tolerant_landing.read(), "msg_offset") == [0, 2]


def test_each_message_is_landed_or_quarantined_and_replay_is_idempotent(
    spark, tmp_path, topic
):
    landing = QuarantineRoutingLanding(spark, str(tmp_path / "landing"))
    payloads = [
        make_profile_bytes(),
        make_profile_bytes(age="42"),
        b"\xfe cut",
        make_profile_bytes(zip=None, city=None),
        None,
    ]
    topic.deliver(
        *(make_message(offset, payload) for offset, payload in enumerate(payloads))
    )
    landing.start(topic.stream()).awaitTermination()
    simulate_crash_before_last_commit(landing.sink.checkpoint)
    landing.start(topic.stream()).awaitTermination()
    assert column(landing.read(), "msg_offset") == [0]
    assert column(landing.quarantine(), "msg_value") == payloads[1:]

    for _ in range(2):
        assert column(landing.replay(), "msg_offset") == [1]
    assert column(landing.read(), "age") == [42, 42]
    assert collect_row_counts(
        landing.quarantine().select("msg_offset", "verdict", "bad_fields")
    ) == Counter(
        [(2, "malformed", None), (3, "incomplete", "city,zip"), (4, "empty", None)]
    )


def test_messages_are_deduplicated_across_runs(spark, tmp_path, topic):
    originals = [
        (timestamp_at(), make_profile_bytes()),
        (timestamp_at(), None),
        (timestamp_at(days=-400), make_profile_bytes()),
    ]
    near_duplicates = [
        (timestamp_at(), b""),
        (timestamp_at(), make_profile_bytes() + b" "),
        (timestamp_at(microseconds=1), make_profile_bytes()),
    ]
    for partition, batch in enumerate(
        [originals + originals, originals + near_duplicates, near_duplicates]
    ):
        topic.deliver(
            *(
                make_message(offset, payload, timestamp, partition)
                for offset, (timestamp, payload) in enumerate(batch)
            )
        )
        landed_df = DeduplicatedLanding(spark, str(tmp_path / "landing")).catch_up(
            topic.stream()
        )
    expected = Counter(
        (timestamp, "user1" if payload else None)
        for timestamp, payload in originals + near_duplicates
    )
    assert collect_row_counts(landed_df.select("msg_time", "username")) == expected


def test_erasure_request_filters_subsequent_batches(spark, tmp_path, topic):
    requests_dir = ParquetSourceDir(tmp_path / "requests", ERASURE_REQUEST_SCHEMA)
    requests_dir.deliver({"username": " ", "email": ""})
    landing = ErasureFilteredLanding(
        spark, str(tmp_path / "landing"), lambda: spark.read.parquet(requests_dir.path)
    )
    topic.deliver(
        *make_profile_messages(0),
        make_message(1, make_profile_bytes(username=" ", email="")),
    )
    landing.catch_up(topic.stream())

    requests_dir.deliver({"email": " ZOE@example.com"})
    topic.deliver(
        *make_profile_messages(2),
        make_message(3, make_profile_bytes(email="other@example.com")),
    )
    assert column(landing.catch_up(topic.stream()), "msg_offset") == [0, 1, 3]

"""Tests for compaction, repair, erasure, retention and the masked export."""

import hashlib
import hmac
from datetime import date
from random import Random

import pytest

from rosterflow.errors import CountMismatchError, IncompleteErasureError
from rosterflow.maintenance import privacy, repair
from rosterflow.maintenance.compaction import Compactor
from rosterflow.operators.erasure import ErasureList
from rosterflow.schemas import ENVELOPE_SCHEMA, ERASURE_REQUEST_SCHEMA, LANDED_SCHEMA
from tests.support import (
    LOSSLESS_PROFILE,
    ParquetSourceDir,
    timestamp_at,
    column,
    make_df,
    make_landed_df,
    get_input_paths,
    make_message,
    make_profile_bytes,
    collect_row_counts,
)

# Dummy secret, used only in tests.
TEST_SECRET_KEY = b"a made-up key for the tests"


@pytest.fixture
def small_files(tmp_path) -> ParquetSourceDir:
    """Write 20 small files with 90% of the rows on the first day and the rest on the second."""
    source_dir = ParquetSourceDir(tmp_path / "small", LANDED_SCHEMA)
    rng = Random(1)
    for file_index in range(20):
        rows = (
            {
                "record_id": 100 * file_index + row_index,
                "landed_at": timestamp_at(days=row_index // 90),
                "address": rng.randbytes(50).hex(),
            }
            for row_index in range(100)
        )
        source_dir.deliver(*rows)
    return source_dir


def make_compaction(spark, small_files: ParquetSourceDir) -> Compactor:
    return Compactor(spark, small_files.path, f"{small_files.path}-compacted")


def test_compaction_writes_one_file_per_small_partition_and_skips_unchanged_partitions(
    spark, small_files
):
    original_counts = collect_row_counts(make_compaction(spark, small_files).read())
    compacted_df = make_compaction(spark, small_files).run()
    first_day_file, second_day_file = sorted(get_input_paths(compacted_df))
    assert collect_row_counts(compacted_df) == original_counts
    assert sorted(get_input_paths(make_compaction(spark, small_files).run())) == [
        first_day_file,
        second_day_file,
    ]

    small_files.deliver({"record_id": -1, "landed_at": timestamp_at(days=1)})
    recompacted_df = make_compaction(spark, small_files).run()
    assert set(get_input_paths(recompacted_df)) & {first_day_file, second_day_file} == {
        first_day_file
    }
    assert recompacted_df.count() == original_counts.total() + 1


def test_compaction_splits_large_partition_into_files_near_target_size(
    spark, small_files
):
    files = get_input_paths(make_compaction(spark, small_files).run(file_bytes=50_000))
    first_day_file_sizes = [
        file.stat().st_size
        for file in files
        if file.parent.name == "landed_date=2025-05-01"
    ]
    assert len(first_day_file_sizes) == len(files) - 1 >= 3
    assert all(30_000 < size < 65_000 for size in first_day_file_sizes)


def test_readers_use_source_files_after_compaction_count_mismatch(
    spark, small_files, monkeypatch
):
    monkeypatch.setattr(
        Compactor,
        "_dealt_to_files",
        lambda compactor, *sizes: compactor.rows.where("record_id != 7"),
    )
    with pytest.raises(CountMismatchError):
        make_compaction(spark, small_files).run()
    assert len(make_compaction(spark, small_files).read().inputFiles()) == 20


def test_compaction_fails_when_source_has_lost_rows(spark, small_files):
    extra_file = small_files.deliver({"record_id": -1, "landed_at": timestamp_at()})
    make_compaction(spark, small_files).run()
    extra_file.unlink()
    with pytest.raises(CountMismatchError, match="2025-05-01"):
        make_compaction(spark, small_files).run()


def test_reprocess_day_overwrites_one_partition_by_message_time(
    spark, as_if_large, tmp_path
):
    timestamps = [
        timestamp_at(days=1, microseconds=-1),
        timestamp_at(days=1),
        timestamp_at(days=2, microseconds=-1),
        timestamp_at(days=2),
    ]

    def make_log_df(city: str):
        return make_df(
            spark,
            (
                make_message(offset, make_profile_bytes(city=city), timestamp)
                for offset, timestamp in enumerate(timestamps)
            ),
            ENVELOPE_SCHEMA,
        )

    table = repair.daily_messages_table(spark, str(tmp_path))
    table.replace_days(repair.decode_by_day(make_log_df("damaged")))
    for day in (date(2025, 5, 2), date(2025, 5, 2), date(2025, 5, 20)):
        repair.reprocess_day(make_log_df("whole"), table, day)
    assert column(table.read(), "city") == ["damaged", "whole", "whole", "damaged"]


def test_erasure_removes_entire_accounts_without_cascading(
    spark, either_size, tmp_path
):
    identities = [
        ("ann", " Asked@example.com"),
        ("ann", "shared@example.com"),
        ("bob", "shared@example.com"),
        (" ", "asked@example.com"),
        (" ", None),
        ("cy", None),
        ("Cy", ""),
        (None, None),
    ]
    landed_df = make_landed_df(
        spark,
        ({"username": username, "email": email} for username, email in identities),
    )
    erasure_requests = [
        {"email": "asked@EXAMPLE.com "},
        {"username": "cy"},
        {"username": " ", "email": ""},
        {},
    ]
    for _ in range(2):
        landed_df = privacy.erase(
            landed_df,
            make_df(spark, erasure_requests, ERASURE_REQUEST_SCHEMA),
            str(tmp_path),
        )
        assert column(landed_df, "record_id", "record_id") == [2, 4, 6, 7]


def test_incomplete_erasure_raises_and_leaves_no_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ErasureList, "remove_from", lambda erasures, profiles: profiles)
    rows = [{"username": "ann"}]
    with pytest.raises(IncompleteErasureError):
        privacy.erase(
            make_landed_df(spark, rows),
            make_df(spark, rows, ERASURE_REQUEST_SCHEMA),
            str(tmp_path),
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_retention_keeps_recent_rows_and_every_current_profile(spark, tmp_path):
    user_day_offsets = [
        ("idle", -9),
        ("idle", -5),
        ("idle", -5),
        ("active", -1),
        ("active", 0),
        ("active", 0),
        ("", -1),
        (None, 0),
    ]
    landed_df = make_landed_df(
        spark,
        (
            {"username": username, "landed_at": timestamp_at(days=days)}
            for username, days in user_day_offsets
        ),
    )
    for _ in range(2):
        landed_df = privacy.expire(landed_df, timestamp_at(), str(tmp_path))
        assert column(landed_df, "record_id", "record_id") == [2, 4, 5, 7]


def test_masked_export_contains_only_pseudonyms_and_generalized_values(spark):
    landed_df = make_landed_df(
        spark, [LOSSLESS_PROFILE, {"username": "", "age": -1, "latitude": 1.0}, {}]
    )
    user1_pseudonym, empty_name_pseudonym = (
        hmac.new(TEST_SECRET_KEY, name, hashlib.sha256).hexdigest()
        for name in (b"user1", b"")
    )
    assert privacy.mask(landed_df, TEST_SECRET_KEY).collect() == [
        (0, user1_pseudonym, "female", "Nowhere", 40, date(2010, 3, 1), -13, -180),
        (1, empty_name_pseudonym, *[None] * 6),
        (2, *[None] * 7),
    ]


def test_mask_hides_key_from_query_plans_and_rejects_short_keys(spark):
    landed_df = make_landed_df(spark, [LOSSLESS_PROFILE])
    masked_df = privacy.mask(landed_df, TEST_SECRET_KEY)
    masked_df.collect()
    plans = masked_df._jdf.queryExecution().toString().lower()
    assert not any(
        bytes(byte ^ pad for byte in TEST_SECRET_KEY).hex() in plans
        for pad in (0, 0x36, 0x5C)
    )
    with pytest.raises(ValueError, match="at least 16 bytes"):
        privacy.mask(landed_df, b"short")

"""Tests that history lookups match a batch's keys against all earlier batches while reading only a few files."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from rosterflow.schemas import ENVELOPE_SCHEMA, TIMESTAMP, LONG, STRING, make_struct
from rosterflow.sinks import history
from rosterflow.sinks.commits import AppendTable
from rosterflow.sinks.history import HistoryIndex, IndexKey, SortedRuns
from rosterflow.storage import Location
from rosterflow.streaming.accounts import ContactChanges, NewAccounts
from rosterflow.streaming.screening import DeduplicatedLanding
from rosterflow.streaming.totals import WindowCounts
from tests.support import (
    timestamp_at,
    make_df,
    make_landed_df,
    make_message,
    make_profile_bytes,
    collect_row_counts,
)

ROW_SCHEMA = make_struct(name=STRING, seen=TIMESTAMP, batch=LONG)


@pytest.mark.parametrize(
    "key",
    [IndexKey("name"), IndexKey("seen", is_instant=True)],
    ids=["by hash", "by time"],
)
def test_lookup_returns_exactly_the_matching_rows_from_earlier_batches(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(history, "RUN_LENGTH", 2)
    monkeypatch.setattr(history, "_MOST_LISTED_PLACES", 2)
    table = AppendTable(spark, str(tmp_path / "table"), ROW_SCHEMA)
    index, stored_rows = (
        HistoryIndex(table, str(tmp_path / "index"), ROW_SCHEMA.names, key),
        [],
    )
    for batch_id, days in enumerate(
        [[-30_000, 0, 1], [], [1, 2], [-30_000, 2, 3], [3], [0, 1, 3, 4]]
    ):
        rows = [
            {"name": f"n{day}", "seen": timestamp_at(days=day), "batch": batch_id}
            for day in days
        ]
        batch_df = make_df(spark, rows, ROW_SCHEMA).coalesce(1)
        table.append(batch_df, batch_id)
        expected = Counter(
            tuple(row.values()) for row in stored_rows if int(row["name"][1:]) in days
        )
        assert collect_row_counts(index.matching(batch_df, batch_id)) == expected
        stored_rows += rows
    assert len(list((tmp_path / "index").glob("*/*/_COMMITTED"))) == 1
    assert (
        collect_row_counts(
            HistoryIndex(
                table, str(tmp_path / "rebuilt"), ROW_SCHEMA.names, key
            ).matching(batch_df, batch_id)
        )
        == expected
    )


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the input files of each ``SortedRuns.matching`` lookup."""
    files, original_matching = [], SortedRuns.matching

    def matching_spy(*args):
        matched_df = original_matching(*args)
        files.extend(matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(SortedRuns, "matching", matching_spy)
    return files


def absorb(job, batch_id: int, username: str, days: int) -> None:
    message = make_message(
        batch_id, make_profile_bytes(username=username), timestamp_at(days=days)
    )
    job.absorb(
        job.prepare(make_df(job.spark, [message], ENVELOPE_SCHEMA).coalesce(1)),
        batch_id,
    )


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (DeduplicatedLanding, "table"),
        (WindowCounts, "members"),
        (ContactChanges, "sightings"),
    ],
)
def test_batch_does_not_list_or_read_full_commit_history(
    spark, tmp_path, monkeypatch, opened, kind, table
):
    job = kind(spark, str(tmp_path))
    absorb(job, 0, "early", days=0)
    for batch_id in range(1, 72):
        shutil.copytree(
            tmp_path / table / "append_no=0", tmp_path / table / f"append_no={batch_id}"
        )
    absorb(job, 72, "late", days=9)

    listed_paths, original_glob = [], Location.glob
    monkeypatch.setattr(
        Location,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    opened.clear()
    absorb(job, 73, "late", days=9)
    assert ["append_no=72" in file for file in opened] == [True]
    assert len(listed_paths) < 10


def test_new_accounts_reads_one_partition_of_known_usernames(spark, tmp_path, opened):
    landed_df = make_landed_df(spark, [{"username": f"user{i}"} for i in range(300)])
    job = NewAccounts(spark, str(tmp_path), lambda: landed_df)
    absorb(job, 0, "user7", days=0)
    absorb(job, 1, "stranger", days=0)
    assert [row.username for row in job.read().collect()] == ["stranger"]
    assert len(opened) <= 2 < len(list(Path(tmp_path, "known").rglob("*.parquet")))

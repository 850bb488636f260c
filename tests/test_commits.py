"""Tests for atomic table commits and the shared scratch directory."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.errors import FeedError
from rosterflow.schemas import DATE, LONG, STRING, make_struct
from rosterflow.sinks.commits import (
    AppendTable,
    DailyTable,
    MergedTable,
    SnapshotTable,
    read_table,
)
from rosterflow.storage import discarding_scratch, materialize, get_shared_folder
from tests.support import (
    column,
    make_df,
    get_input_paths,
    physical_plan,
    collect_row_counts,
)

COUNTS_SCHEMA = make_struct(name=STRING, amount=LONG)


def make_counts_df(spark, **amounts: int) -> DataFrame:
    return make_df(
        spark,
        ({"name": name, "amount": amount} for name, amount in amounts.items()),
        COUNTS_SCHEMA,
    ).coalesce(1)


def add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("name").agg(F.sum("amount").alias("amount"))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd [name]"), COUNTS_SCHEMA)
    assert table.read().count() == 0
    assert table.append(make_counts_df(spark, a=1), 0) and table.append(
        make_counts_df(spark, b=2), 1
    )
    assert not table.append(make_counts_df(spark, c=3), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
    assert dict(table.read_batches([0, 7]).collect()) == {"a": 1}
    assert dict(table.read_batch(1).collect()) == {"b": 2}


@pytest.mark.parametrize("interruption", [FeedError, KeyboardInterrupt])
def test_uncommitted_writes_are_invisible_to_readers(spark, tmp_path, interruption):
    table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.replace(make_counts_df(spark, old=1))

    def interrupt_commit(staged_df: DataFrame) -> None:
        assert dict(staged_df.collect()) == {"new": 2}
        assert dict(table.read().collect()) == {"old": 1}
        raise interruption()

    with pytest.raises(interruption):
        table.replace(make_counts_df(spark, new=2), check=interrupt_commit)
    assert dict(table.read().collect()) == {"old": 1}
    assert dict(table.replace(make_counts_df(spark, newer=3)).collect()) == {"newer": 3}
    assert len(table.superseded()) == 1


def test_read_table_detects_table_type(spark, tmp_path):
    plain_path, snapshot_path, append_path, merged_path = (
        str(tmp_path / name) for name in ("plain", "snapshot", "append", "merged")
    )
    make_counts_df(spark, a=0).write.parquet(plain_path)
    for amount in (1, 2):
        SnapshotTable(spark, snapshot_path, COUNTS_SCHEMA).replace(
            make_counts_df(spark, a=amount)
        )
        AppendTable(spark, append_path, COUNTS_SCHEMA).append(
            make_counts_df(spark, a=amount)
        )
    amounts = [
        column(read_table(spark, path), "amount", "amount")
        for path in (plain_path, snapshot_path, append_path)
    ]
    assert amounts == [[0], [2], [1, 2]]

    MergedTable(spark, merged_path, COUNTS_SCHEMA, add_up).merge_in(
        make_counts_df(spark, a=1), 0
    )
    with pytest.raises(FeedError, match="partial results"):
        read_table(spark, merged_path)
    for path in (plain_path, append_path):
        with pytest.raises(FeedError, match="another kind"):
            SnapshotTable(spark, path, COUNTS_SCHEMA).replace(
                make_counts_df(spark, a=3)
            )


def test_overwriting_date_partition_preserves_other_partition_files(spark, tmp_path):
    schema = make_struct(amount=LONG, day=DATE)
    first_day = date(2025, 5, 1)
    second_day = date(2025, 5, 2)
    table = DailyTable(spark, str(tmp_path), schema, "day")
    table.replace_days(
        make_df(
            spark,
            [{"amount": 1, "day": first_day}, {"amount": 2, "day": second_day}],
            schema,
        )
    )
    files_before = set(table.read().inputFiles())

    table.replace_days(make_df(spark, [{"amount": 3, "day": second_day}], schema))
    table.replace_days(make_df(spark, [], schema))
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(read_table(spark, str(tmp_path)))
        == Counter([(1, first_day), (3, second_day)])
    )
    assert [
        f"day={first_day}" in file
        for file in files_before & set(table.read().inputFiles())
    ] == [True]
    assert [directory.rpartition("/")[2] for directory in table.superseded()] == [
        f"day={second_day}"
    ]


def test_compaction_preserves_results_and_ignores_replayed_batches(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fold_every=2)
    for _ in range(2):
        table.start_with(make_counts_df(spark, a=100))
    assert not table.has_batches()

    for batch_id in range(5):
        assert table.merge_in(make_counts_df(spark, a=1), batch_id)
        assert not table.merge_in(make_counts_df(spark, a=1), batch_id)
        assert table.read().collect() == [("a", 101 + batch_id)]
    assert len(table.read().inputFiles()) == 2

    reopened_table = MergedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, add_up, fold_every=2
    )
    reopened_table.start_with(make_counts_df(spark, a=100))
    assert not reopened_table.merge_in(make_counts_df(spark, a=1), 0)
    superseded_before = reopened_table.superseded()
    reopened_table.merge_in(make_counts_df(spark, a=1), 5)
    assert reopened_table.read().collect() == [("a", 106)]
    assert set(superseded_before) < set(reopened_table.superseded())


def test_large_table_is_not_rewritten_for_small_batches(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fold_every=1)
    table.start_with(
        spark.range(20_000).select(
            F.md5(F.bin("id")).alias("name"), F.col("id").alias("amount")
        )
    )
    table.merge_in(make_counts_df(spark, a=1), 0)
    assert table.superseded() == []
    assert table.read().count() == 20_001


def test_compacted_rows_without_updates_are_not_shuffled(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, keys=["name"])
    table.start_with(
        make_counts_df(spark, a=1, b=2).union(
            make_df(spark, [{"amount": 3}], COUNTS_SCHEMA)
        )
    )
    table.merge_in(
        make_counts_df(spark, b=10, c=20).union(
            make_df(spark, [{"amount": 30}], COUNTS_SCHEMA)
        ),
        0,
    )
    assert collect_row_counts(table.read()) == Counter(
        [("a", 1), ("b", 12), ("c", 20), (None, 33)]
    )

    anti_join_plan = (
        physical_plan(table.read())
        .rpartition("\n   +- ")[2]
        .partition("BroadcastExchange")[0]
    )
    assert "LeftAnti" in anti_join_plan and "fold_no" in anti_join_plan
    assert not any(
        operator in anti_join_plan for operator in ("Exchange", "Sort", "Aggregate")
    )


def test_scratch_tables_use_shared_dir_and_cleanup_is_scoped_to_context(spark):
    (outer_file,) = get_input_paths(materialize(make_counts_df(spark, a=1), "earlier"))
    with discarding_scratch():
        (inner_file,) = get_input_paths(
            materialize(make_counts_df(spark, a=1), "inside")
        )
        assert inner_file.exists() and inner_file.is_relative_to(
            Path(spark.conf.get("spark.checkpoint.dir"))
        )
    assert outer_file.exists() and not inner_file.parent.exists()


def test_missing_shared_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FeedError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

"""Tests that windows computed over range-partitioned groups match native Spark windows."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.ordered import (
    OrderedGroups,
    lead_row,
    preceding_max,
    lag_row,
    count_following_rows,
    running_sum,
)
from tests.support import timestamp_at, collect_dicts, make_df, largest_task_share

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame with one hot key and many timestamps at most a microsecond apart."""
    rng = Random(1)
    records = (
        {
            "key": rng.choice(["hot"] * 7 + ["warm", f"cold {i % 40}"]),
            "time": timestamp_at(
                microseconds=rng.choice([0, 0, 1, rng.randrange(-(10**16), 10**16)])
            ),
            "id": i,
            "amount": rng.randrange(-5, 50),
            "note": rng.choice([None, None, i]),
        }
        for i in range(900)
    )
    return make_df(
        spark, records, "key string, time timestamp, id bigint, amount int, note int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_native_window_functions(either_size, rows, keys):
    # The filter empties some range buckets, so lookups across bucket boundaries must skip them.
    filter_condition = F.col("amount") > 45
    groups = OrderedGroups.of(rows, keys, ORDER_COLUMNS).add(
        before=lag_row("note"),
        most=preceding_max(F.col("note")),
        total=running_sum(F.col("amount")),
    )
    actual_df = (
        groups.where(filter_condition)
        .add(after=lead_row("note"), remaining=count_following_rows())
        .rows()
    )

    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    pre_filter_columns = {
        "before": F.lag(F.struct("note")).over(window),
        "most": F.max("note").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "total": F.sum("amount").over(window),
    }
    post_filter_columns = {
        "after": F.lead(F.struct("note")).over(window),
        "remaining": F.count("*").over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert collect_dicts(actual_df, "id") == collect_dicts(
        rows.withColumns(pre_filter_columns)
        .where(filter_condition)
        .withColumns(post_filter_columns),
        "id",
    )


def test_hot_key_is_distributed_across_tasks(as_if_large, rows):
    ranked_df = (
        OrderedGroups.of(rows, ["key"], ORDER_COLUMNS)
        .add(rank=running_sum(F.lit(1)))
        .rows()
    )
    assert largest_task_share(ranked_df) < 0.35


def test_small_groups_are_not_split(rows):
    assert not OrderedGroups.of(rows, ["key"], ORDER_COLUMNS).has_cuts

"""Tests that skew-aware joins distribute hot keys and return the same results as plain joins."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import (
    BROADCAST_BYTES_SETTING,
    LookupTable,
    many_to_many_join,
    salted_join,
)
from rosterflow.storage import materialize
from tests.support import (
    make_df,
    largest_task_share,
    physical_plan,
    settings,
    collect_row_counts,
)


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where half of the rows have key 7 and a quarter have a null key."""
    row_id = F.col("id")
    join_key = F.when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id)
    return spark.range(4000, numPartitions=32).withColumn("key", join_key)


@pytest.fixture
def table(spark) -> DataFrame:
    return make_df(
        spark,
        ({"key": key, "label": f"key {key}"} for key in (None, 5, 7, 9, -1)),
        "key int, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, rows, table, how):
    assert collect_row_counts(
        salted_join(rows, table, ["key"], how)
    ) == collect_row_counts(rows.join(table, "key", how))


def test_salted_join_reduces_skew_from_hot_and_null_keys(as_if_large, rows, table):
    assert largest_task_share(rows.join(table, "key", "left")) >= 0.5
    assert largest_task_share(salted_join(rows, table, ["key"])) < 0.25


def test_many_to_many_self_join_distributes_single_file_across_tasks(
    spark, as_if_large
):
    single_key_df = materialize(
        spark.range(200, numPartitions=1).withColumn("key", F.lit(0)), "one-file"
    )
    pairs_df = many_to_many_join(
        single_key_df, single_key_df.toDF("other", "key"), ["key"], row_id="id"
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 200 * 200
    assert largest_task_share(pairs_df) < 0.3


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, as_if_large, rows, table
):
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        large_lookup_df = table.withColumn("label", F.repeat("label", 100))
        assert "BroadcastHashJoin" in physical_plan(
            LookupTable(table, ["key"]).join(rows)
        )
        assert "Broadcast" not in physical_plan(
            LookupTable(large_lookup_df, ["key"]).join(rows)
        )

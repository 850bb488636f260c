"""Tests for row IDs and prefix sums."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from rosterflow.llm.rows import (
    join_documents,
    hash_range_bucket,
    assign_row_ids,
    with_exclusive_prefix_sum,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import (
    collect_dicts,
    largest_task_share,
    settings,
    collect_row_counts,
)


def test_prefix_sum_over_skewed_group_is_exact_and_balanced(spark):
    df = spark.range(3000).select(
        "id", (F.col("id") % 10 == 0).alias("group"), F.xxhash64("id").alias("draw")
    )
    prefix_sum_df = with_exclusive_prefix_sum(
        df,
        "before",
        F.col("id"),
        ["group"],
        [hash_range_bucket(F.col("draw"), 64)],
        ["draw"],
    )
    result_rows = collect_dicts(prefix_sum_df, "draw")
    for group in (False, True):
        group_rows = [row for row in result_rows if row["group"] == group]
        assert [row["before"] + row["id"] for row in group_rows] == list(
            accumulate(row["id"] for row in group_rows)
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert largest_task_share(prefix_sum_df) < 0.3


def test_duplicate_rows_get_unique_ids_and_join_back_to_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows(100) * 3)
    row_ids_df = assign_row_ids(docs.repartition(4), doc_id=F.col("doc_id"))
    assert set(
        Counter(row["row_id"] for row in collect_dicts(row_ids_df)).values()
    ) == {1}
    assert collect_row_counts(row_ids_df) == collect_row_counts(
        assign_row_ids(docs.coalesce(1), doc_id=F.col("doc_id"))
    )
    assert collect_row_counts(
        join_documents(row_ids_df, docs).select("document.*")
    ) == collect_row_counts(docs)

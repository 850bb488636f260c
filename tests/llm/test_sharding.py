"""Tests for sharding and balanced label propagation."""

import random
import zlib
from collections import Counter, defaultdict

from rosterflow.llm import plans
from rosterflow.llm.label_propagation import BalanceConfig, partition_graph
from rosterflow.llm.sharding import assign_shards, shard_documents
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    has_no_python_udfs,
    read_sample_rows,
)
from tests.support import collect_dicts, make_df, collect_row_counts


def assert_all_rows_assigned(assignments, rows):
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert Counter(
        (assignment["doc_id"], assignment["size"], assignment["text_crc32"])
        for assignment in assignments
    ) == Counter((doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded)
    assert_contiguous_slots(assignments)


def assert_contiguous_slots(assignments):
    counts = Counter(assignment["shard"] for assignment in assignments)
    assert sorted(
        (assignment["shard"], assignment["slot"]) for assignment in assignments
    ) == [(shard, slot) for shard in sorted(counts) for slot in range(counts[shard])]


def compute_shard_sizes(assignments, num_shards):
    return [
        sum(
            assignment["size"]
            for assignment in assignments
            if assignment["shard"] == shard
        )
        for shard in range(num_shards)
    ]


def test_colocates_duplicates_and_balances_shards_under_skew(spark):
    unique_texts = [generate_text(10 + i % 60, i) for i in range(1200)]
    duplicate_texts = [
        generate_text(30, 5000 + i) for i in range(25) for _ in range(2 + i)
    ]
    rows = make_document_rows(
        unique_texts + duplicate_texts + [generate_text(35, -7000)] * 800
    )
    assignments_df = assign_shards(make_documents_df(spark, rows), BalanceConfig(8))
    assignments = collect_dicts(assignments_df)
    assert_all_rows_assigned(assignments, rows)
    assert max(compute_shard_sizes(assignments, 8)) < 1.03 * min(
        compute_shard_sizes(assignments, 8)
    )
    assert has_no_python_udfs(assignments_df)

    shards_by_checksum = defaultdict(set)
    for assignment in assignments:
        shards_by_checksum[assignment["text_crc32"]].add(assignment["shard"])
    assert {
        len(shards_by_checksum[zlib.crc32(text.encode())]) for text in duplicate_texts
    } == {1}


def test_label_propagation_reduces_edge_cut_on_graph_with_communities(spark):
    rng = random.Random(1)
    pairs = [
        (node, node // 25 * 25 + rng.randrange(25))
        for node in range(600)
        for _ in range(4)
    ]
    nodes_df = make_df(
        spark,
        [{"node": node, "size": 1 + node % 3} for node in range(900)],
        "node long, size long",
    )
    edges_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in [*pairs, (1, None), (2, 5000)]],
        "a long, b long",
    )

    def compute_edge_cut_ratio(passes):
        shard_by_node = dict(
            collect_row_counts(
                partition_graph(nodes_df, edges_df, BalanceConfig(4, max_passes=passes))
            ).keys()
        )
        sizes = compute_shard_sizes(
            [
                {"shard": shard_by_node[node], "size": 1 + node % 3}
                for node in range(900)
            ],
            4,
        )
        assert max(sizes) <= 1.01 * 450
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in pairs) / len(pairs)

    assert compute_edge_cut_ratio(5) < 0.4 * compute_edge_cut_ratio(0)


def test_edge_case_assignments_are_independent_of_partitioning(spark, as_if_large):
    rows = make_edge_case_rows() + make_document_rows(
        generate_text(20, i % 40) for i in range(60)
    )
    assignments_df = assign_shards(
        make_documents_df(spark, rows, clashing=True).repartition(4), BalanceConfig(5)
    )
    assert_all_rows_assigned(collect_dicts(assignments_df), rows)
    assert collect_row_counts(assignments_df) == collect_row_counts(
        assign_shards(
            make_documents_df(spark, rows[::-1]).coalesce(1), BalanceConfig(5)
        )
    )


def test_shard_documents_preserves_columns_and_adds_shard_and_slot(spark):
    docs = make_documents_df(spark, make_edge_case_rows(100) * 2, clashing=True)
    sharded = collect_dicts(shard_documents(docs, BalanceConfig(3)))
    assert_contiguous_slots(sharded)
    null_assignment = {"shard": None, "slot": None}
    assert sorted(repr(row | null_assignment) for row in sharded) == sorted(
        repr(row | null_assignment) for row in collect_dicts(docs)
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, [])).count() == 0


def test_balanced_shards_plan_fills_shards_evenly(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assignments = collect_dicts(plans.balanced_shards(spark, data_dir))
    assert_all_rows_assigned(assignments, read_sample_rows(data_dir))
    assert max(compute_shard_sizes(assignments, 24)) < 1.1 * min(
        compute_shard_sizes(assignments, 24)
    )
    assert {
        (assignment["law"], assignment["grown_shard"]) for assignment in assignments
    } == {("bytes", None)}

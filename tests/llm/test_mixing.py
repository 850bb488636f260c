"""Tests for source mixing against sequential Sainte-Lague apportionment and iterative redistribution."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from rosterflow.llm import plans
from rosterflow.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    split_on_whitespace,
    generate_text,
    has_no_python_udfs,
    read_sample_rows,
)
from tests.support import collect_dicts, physical_plan, collect_row_counts

MIX_CONFIG = replace(plans.DEFAULT_MIX_CONFIG, shards=5)


def make_corpus():
    sources = ["hot"] * 6 + ["B", "a", "b", "ü", "😀", "￮", None]
    return [
        {
            "doc_id": i,
            "text": generate_text(40 + 37 * i % 400, i),
            "source": sources[i % 13],
        }
        for i in range(130)
    ]


def compute_expected_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: capped.get(source, weight * words_per_weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_meets_targets(allocations, rows):
    targets = compute_expected_targets(rows)
    words_by_source = Counter()
    assert Counter((a["doc_id"], a["size"]) for a in allocations) == Counter(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in rows
    )
    for allocation in allocations:
        assert allocation["target"] == pytest.approx(targets[allocation["source"]])
        assert 0 <= allocation["taken"] <= 2 * allocation["size"]
        words_by_source[allocation["source"]] += allocation["taken"]
    assert dict(words_by_source) == pytest.approx(targets, rel=0.01)


def test_quotas_match_highest_averages_method_and_pieces_fill_them(spark, either_size):
    mix = plan_mix(make_documents_df(spark, make_corpus()), MIX_CONFIG)
    allocations = collect_dicts(mix.takes)
    assert_meets_targets(allocations, make_corpus())
    assert has_no_python_udfs(mix.takes)

    targets = compute_expected_targets(make_corpus()) | {
        allocation["source"]: allocation["target"] for allocation in allocations
    }
    total_blocks = round(sum(targets.values()) / mix.block_words)
    blocks_by_source = Counter()
    expected_quotas = Counter()
    for shard in range(5):
        while blocks_by_source.total() < total_blocks * (shard + 1) // 5:
            next_source = min(
                targets,
                key=lambda source: (2 * blocks_by_source[source] + 1) / targets[source],
            )
            blocks_by_source[next_source] += 1
            expected_quotas[next_source, shard] += 1
    assert (
        Counter(
            {
                (row["source"], row["shard"]): row["blocks"]
                for row in collect_dicts(mix.quotas)
            }
        )
        == expected_quotas
    )

    allocated_words = Counter()
    positions_by_doc = defaultdict(list)
    for allocation in allocations:
        for piece in allocation["pieces"]:
            assert (
                0
                <= piece["first_word"]
                < piece["first_word"] + piece["n_words"]
                <= allocation["size"]
            )
            allocated_words[allocation["source"], piece["shard"]] += piece["n_words"]
            positions_by_doc[allocation["doc_id"]] += range(
                piece["first_word"], piece["first_word"] + piece["n_words"]
            )
    assert {
        key: -(-count // mix.block_words) for key, count in allocated_words.items()
    } == expected_quotas
    assert (
        max(max(Counter(positions).values()) for positions in positions_by_doc.values())
        == 2
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_allocations(docs, config):
        return collect_row_counts(
            plan_mix(docs, config).takes.select("doc_id", "taken")
        )

    rows = make_corpus() + make_corpus()[:20]
    baseline = collect_allocations(make_documents_df(spark, rows), MIX_CONFIG)
    assert baseline == collect_allocations(
        make_documents_df(spark, rows[::-1], clashing=True).repartition(5), MIX_CONFIG
    )
    assert baseline != collect_allocations(
        make_documents_df(spark, rows), replace(MIX_CONFIG, seed=1)
    )


def test_edge_case_rows_meet_targets(spark):
    assert_meets_targets(
        collect_dicts(
            plan_mix(
                make_documents_df(spark, make_edge_case_rows(), clashing=True),
                MIX_CONFIG,
            ).takes
        ),
        make_edge_case_rows(),
    )


def test_mix_documents_respects_per_source_weights(spark):
    docs = make_documents_df(
        spark,
        [
            *make_document_rows(generate_text(100, i) for i in range(90)),
            {"text": generate_text(500, 0)},
            {},
        ],
        clashing=True,
    )
    mixed_df = mix_documents(
        docs, MixConfig({"s0": 3, "s1": 1, None: 9}, volume=8 / 9.5, max_epochs=2)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row["source"] for row in collect_dicts(mixed_df)) == pytest.approx(
        {"s0": 52.5, "s1": 17.5, None: 2}, abs=1
    )


def assert_copies_match_plan(mixed_df, docs):
    expected = Counter()
    for allocation in collect_dicts(plan_mix(docs, MIX_CONFIG).takes.where("size > 0")):
        expected[allocation["doc_id"], allocation["source"], allocation["size"]] += int(
            allocation["taken"] / allocation["size"] + 0.5
        )
    assert (
        Counter(
            (row["doc_id"], row["source"], len(split_on_whitespace(row["text"])))
            for row in collect_dicts(mixed_df)
        )
        == expected
    )


def test_mix_documents_matches_plan_without_shuffle(spark):
    rows = [
        {
            "doc_id": i,
            "text": generate_text(5 + 37 * i % 90, i),
            "source": f"s{i * i % 59}",
        }
        for i in range(600)
    ]
    docs = make_documents_df(spark, rows)
    mixed_df = mix_documents(docs, MIX_CONFIG)
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)
    assert_copies_match_plan(mixed_df, docs)


def test_duplicate_and_edge_case_documents_match_plan(spark, as_if_large):
    relabeled_rows = [row | {"source": "b"} for row in make_corpus()[:6]]
    docs = make_documents_df(
        spark,
        make_corpus()
        + make_corpus()[3:30] * 2
        + relabeled_rows
        + make_edge_case_rows(100),
        clashing=True,
    )
    mixed_df = mix_documents(docs, MIX_CONFIG)
    assert mixed_df.dtypes == docs.dtypes
    assert_copies_match_plan(mixed_df, docs)


@pytest.mark.parametrize(
    "rows", [[], [{}, {"doc_id": 1, "text": " "}]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_allocates_no_words(spark, rows):
    allocations = collect_dicts(
        plan_mix(make_documents_df(spark, rows), MIX_CONFIG).takes
    )
    assert [
        (allocation["target"], allocation["taken"]) for allocation in allocations
    ] == [(0, 0)] * len(rows)


def test_source_mix_plan_meets_targets(spark, sample_dir):
    assert_meets_targets(
        collect_dicts(plans.source_mix(spark, sample_dir)), read_sample_rows(sample_dir)
    )

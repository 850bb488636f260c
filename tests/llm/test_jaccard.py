"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import jaccard, plans
from rosterflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from rosterflow.llm.prefixes import (
    MIN_PAIR_LEVEL,
    MIN_TRIPLE_LEVEL,
    SimilarityRule,
    compute_signatures,
)
from rosterflow.llm.sql import load_sql
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    apply_word_edits,
    make_document_rows,
    make_edge_case_rows,
    split_on_whitespace,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, collect_dicts, collect_row_counts


def shingle_set(text):
    tokens = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def links(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def compute_expected_groups(rows):
    shingle_sets = [shingle_set(row["text"]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and links(
            shingle_sets[i], shingle_sets[j]
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    min_ids = [
        min({rows[i]["doc_id"] for i in members} - {None}, default=None)
        for members in components
    ]
    return Counter(
        (row["doc_id"], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    )


def make_varied_corpus():
    """Build a corpus of clusters near the similarity threshold, a transitive chain, boilerplate and short texts."""
    near_duplicates = [
        apply_word_edits(generate_text(40 + 30 * (i % 5), i % 5), i // 5 % 5, i)
        for i in range(150)
    ]
    chain = [" ".join(words(600, 7)[start : start + 100]) for start in range(0, 500, 9)]
    boilerplate = [
        f"{generate_text(120, 8)} {generate_text(5 + i % 25, 100 + i)}"
        for i in range(60)
    ]
    boundary_texts = [generate_text(n_words, 9) for n_words in (104, 84, 67)]
    short_texts = [
        "a",
        "A",
        "a b",
        "a\tB\n",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = near_duplicates + chain + boilerplate + boundary_texts + short_texts
    random.Random(0).shuffle(texts)
    return make_document_rows(texts)


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 2**32),
    st.floats(0, 0.5),
)
def test_sets_at_threshold_share_signature_passing_positional_filter(
    union_size, min_percent, seed, rare_fraction
):
    rng = np.random.default_rng(seed)
    rule = SimilarityRule(min_percent=min_percent)
    tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
    levels = (
        rng.integers(0, 20, union_size)
        + MIN_PAIR_LEVEL * (rng.random(union_size) >= rare_fraction)
    ).astype(np.uint8)
    overlap = rule.least_overlap(union_size)
    diff_indices = (
        np.argsort(levels, kind="stable") if seed % 2 else rng.permutation(union_size)
    )[: union_size - overlap]
    drop_from_first = rng.random(len(diff_indices)) < rng.random()

    bounds_by_set, sizes = [], []
    for drop_indices in (diff_indices[drop_from_first], diff_indices[~drop_from_first]):
        signatures, overlap_bounds, _ = compute_signatures(
            np.delete(tokens, drop_indices), np.delete(levels, drop_indices), rule
        )
        bounds_by_set.append(
            dict(zip(signatures.tolist(), overlap_bounds.tolist(), strict=True))
        )
        sizes.append(union_size - len(drop_indices))
    shared_signatures = bounds_by_set[0].keys() & bounds_by_set[1].keys()
    assert len(shared_signatures) >= max(map(rule.least_signatures, sizes))
    assert any(
        rule.links(min(bounds_by_set[0][key], bounds_by_set[1][key]), *sizes)
        for key in shared_signatures
    )


def test_signature_count_is_linear_in_set_size():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64))
    assert len(
        compute_signatures(
            tokens, np.full(len(tokens), MIN_TRIPLE_LEVEL, np.uint8), SimilarityRule()
        )[0]
    ) < 2 * len(tokens)


def test_groups_and_links_match_brute_force(spark):
    rows = make_varied_corpus()
    join = JaccardJoin.of(make_documents_df(spark, rows), counter_bits=16)
    assert collect_row_counts(
        join.groups().drop("class_id")
    ) == compute_expected_groups(rows)

    class_ids = {shingle_set(row["text"]): row["doc_id"] for row in reversed(rows)}
    assert collect_row_counts(join.links()) == Counter(
        (*sorted([class_ids[a], class_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(class_ids, 2)
        if links(a, b)
    )


def test_groups_match_brute_force_with_edge_case_rows_and_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 0)
    rows = (
        make_varied_corpus()[:120]
        + make_edge_case_rows()
        + [{"doc_id": None, "text": generate_text(150, 9005)}]
    )
    join = JaccardJoin.of(
        make_documents_df(spark, rows, clashing=True).repartition(3), counter_bits=18
    )
    assert collect_row_counts(
        join.groups().drop("class_id")
    ) == compute_expected_groups(rows)


def test_verification_count_is_linear_in_cluster_size(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            apply_word_edits(generate_text(200, 1), 1, i) for i in range(1500)
        ),
    )
    assert collect_row_counts(
        JaccardJoin.of(docs_df, counter_bits=16).groups().select("component_id")
    ) == {(0,): 1500}
    assert sum(candidate_counts) < 10 * 1500


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows(100) + make_document_rows(
        [
            generate_text(200, 1),
            apply_word_edits(generate_text(200, 1), 1, 1),
            generate_text(90, 9007),
            None,
        ]
    )
    docs_df = make_documents_df(spark, rows + rows[:1], clashing=True)
    expected = [
        row for i, row in enumerate(collect_dicts(docs_df)) if i not in (6, 8, 11)
    ]
    assert sorted(map(repr, collect_dicts(drop_near_duplicates(docs_df)))) == sorted(
        map(repr, expected)
    )


@pytest.mark.parametrize(
    "rows", [[], [{"doc_id": 3, "text": None}]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_null_text(spark, rows):
    join = JaccardJoin.of(make_documents_df(spark, rows), counter_bits=10)
    assert collect_row_counts(
        join.groups().drop("class_id")
    ) == compute_expected_groups(rows)


def test_near_copy_groups_plan_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        plans.near_copy_groups(spark, str(data_dir)),
        load_sql("near_copy_groups"),
        data_dir,
    )

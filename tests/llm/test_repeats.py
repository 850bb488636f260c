"""Tests for exact substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import plans
from rosterflow.llm.burrows_wheeler import TransformMerge, Transform
from rosterflow.llm.repeats import remove_repeats
from rosterflow.llm.segments import cut_segments
from tests.llm.corpus import (
    make_documents_df,
    apply_word_edits,
    make_document_rows,
    make_edge_case_rows,
    split_on_whitespace,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_dicts, collect_row_counts

SHARDS_STRATEGY = st.lists(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), min_size=1).map(bytes), min_size=1),
    min_size=1,
)


def remove_repeats_brute_force(rows, width):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        hash(data[i : i + width])
        for data in texts
        for i in range(len(data) - width + 1)
    )
    for row, data in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield row["doc_id"], len(data), spans, bytes(
            b
            for b, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def find_passages_brute_force(rows, width):
    """Yield each row's maximal word spans covered by repeated n-grams of ``width`` words."""
    texts = [tuple(split_on_whitespace(row["text"])) for row in rows]
    counts = Counter(
        hash(words[i : i + width])
        for words in texts
        for i in range(len(words) - width + 1)
    )
    for words in texts:
        coverage_mask = bytearray(len(words))
        for i in range(len(words) - width + 1):
            if counts[hash(words[i : i + width])] > 1:
                coverage_mask[i : i + width] = b"\1" * width
        yield tuple(match.span() for match in re.finditer(b"\1+", coverage_mask))


def assert_matches_brute_force(docs, rows, width, **options):
    result_rows = collect_dicts(remove_repeats(docs, width, **options))
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            tuple((s["begin"], s["end"]) for s in r["spans"]),
            r["kept"],
        )
        for r in result_rows
    ]
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, width))
    return result_rows


@settings(max_examples=200, deadline=None)
@given(SHARDS_STRATEGY, st.integers(1, 40))
def test_merged_blocks_match_sorted_prefix_ranks(shards, depth):
    strings = [string for shard in shards for string in shard]
    merge = TransformMerge([Transform.of(shard) for shard in shards])
    blocks = merge.blocks(depth)[merge.leading_rows(np.array(list(map(len, strings))))]
    prefixes = [string[i : i + depth] for string in strings for i in range(len(string))]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted({b"", *prefixes}))}
    assert blocks.tolist() == [ranks[prefix] for prefix in prefixes]


@pytest.mark.parametrize("slack", [0, 3, 20])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(slack):
    texts = [
        generate_text(9000, 1).encode(),
        b"",
        b"ab" * 100,
        b"short",
        apply_word_edits(generate_text(9000, 1), 400, 2).encode(),
        b"z" * 40,
    ]
    columns = {
        "key": [bytes([i]) for i in range(6)],
        "origin": pa.array([7] * 6, pa.int32()),
        "data": texts,
    }
    anchor_by_window, seen = {}, []
    for segment in pa.Table.from_batches(
        cut_segments([pa.record_batch(columns)], 40, slack)
    ).to_pylist():
        starts = range(segment["start"] - 7, segment["start"] - 7 + segment["windows"])
        windows = {texts[segment["key"][0]][start : start + 40] for start in starts}
        assert len(windows) == len(starts) <= slack + 1
        assert {
            anchor_by_window.setdefault(window, segment["anchor"]) for window in windows
        } == {segment["anchor"]}
        seen += [(segment["key"][0], start) for start in starts]
    assert seen == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 39)
    ]


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    passage = generate_text(200, 1)
    other_passage = generate_text(200, 2)
    texts = [
        *(f"{marker}{passage[:399]}{marker}" for marker in "AB"),
        *(f"{marker}{passage[400:800]}{marker}" for marker in "CD"),
        "q" * 400,
        "r" * 401,
        "abc" * 2000,
        other_passage[:300],
        other_passage[300:600],
        other_passage[:600],
        f"{generate_text(100, 3)} | {generate_text(100, 3)}",
        *(f"{marker} {generate_text(120, 4)} {marker}" for marker in "éè"),
        generate_text(3000, 5),
        apply_word_edits(generate_text(3000, 5), 40, 6),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    result_rows = assert_matches_brute_force(
        make_documents_df(spark, rows, clashing=True), rows, 400
    )
    assert {row["doc_id"]: row["text"] for row in result_rows}[11] == "é�"


def test_splits_skewed_passage_group_without_missing_repeats(spark, as_if_large):
    texts = [
        f"{generate_text(60, i // 2)} {generate_text(45 + i % 3 * 30, 1000)} {generate_text(60, 2000 + i)}"
        for i in range(90)
    ]
    rows = make_document_rows(texts + texts[:1] * 40)
    assert_matches_brute_force(
        make_documents_df(spark, rows).repartition(3), rows, 400, group_bytes=1000
    )


@pytest.mark.parametrize("group_bytes", [1000, 128 << 10])
def test_fully_removes_duplicates_when_shared_passage_ends_near_document_end(
    spark, group_bytes
):
    rare = [
        f"{generate_text(60, i)} {generate_text(100, 1000 + i // 2)[:410]} {generate_text(2 + i, 2000 + i)}"
        for i in range(12)
    ]
    common = [
        f"{generate_text(60, 100 + i)} {generate_text(100, 3000)} {generate_text(2 + i % 20, 4000 + i)}"
        for i in range(40)
    ]
    rows = make_document_rows(rare + rare[::2] + common + common[::2])
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 400, group_bytes=group_bytes
    )


@pytest.mark.parametrize("width", [1, 14])
def test_short_strings_over_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    rows = make_document_rows(
        ["c", *("".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40))]
    )
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, width, group_bytes=200
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_passages_are_matched_on_words_not_bytes(spark, either_size):
    letters = " ".join(random.Random(1).choices("abcdefgh", k=60))
    texts = [
        *(
            f"{marker} {generate_text(length, length)} {marker}"
            for length in (49, 50, 51)
            for marker in "AB"
        ),
        *(f"{marker} {letters}" for marker in "CD"),
        *(
            separator.join(generate_text(55, 1).split())
            for separator in (" ", " \t\r\n", "\xa0")
        ),
        *(f"{generate_text(50, 2)} {marker} {generate_text(50, 3)}" for marker in "EF"),
        "q " * 50,
        "r " * 51,
        *(
            f"{generate_text(20, 100 + i // 2)} {generate_text(52 + i % 3, 4)} {generate_text(i, 200 + i)}"
            for i in range(40)
        ),
    ]
    rows = make_document_rows(texts + texts[-1:] * 30) + make_edge_case_rows(
        long_words=3000
    )
    docs = make_documents_df(spark, rows, clashing=True)
    result_rows = assert_matches_brute_force(
        docs, rows, 400, group_bytes=2000, min_words=50
    )
    actual = [
        (row["doc_id"], tuple((span["begin"], span["end"]) for span in row["passages"]))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(
        zip(
            (row["doc_id"] for row in rows),
            find_passages_brute_force(rows, 50),
            strict=True,
        )
    )


def test_repeated_passages_plan_reports_passage_too_short_to_remove(spark, tmp_path):
    passage = generate_text(55, 1)
    assert len(passage.encode()) < 398
    texts = [
        f"{generate_text(80, 2)} A {passage} B",
        f"C {passage} D {generate_text(80, 3)}",
        generate_text(300, 4),
        None,
    ]
    make_documents_df(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = plans.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_words", "n_passages"
    )
    assert collect_row_counts(result_df) == Counter(
        [(0, 0, 55, 1), (1, 0, 55, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
    )


def test_repeated_passages_plan_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    passage_counts = [
        (sum(end - begin for begin, end in spans), len(spans))
        for spans in find_passages_brute_force(rows, 50)
    ]
    assert collect_row_counts(plans.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            *counts,
        )
        for (doc_id, size, spans, remaining), counts in zip(
            remove_repeats_brute_force(rows, 400), passage_counts, strict=True
        )
    )

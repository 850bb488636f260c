"""Tests for benchmark decontamination against a brute-force reference. The benchmark items are synthetic."""

import random
import re
from collections import Counter

import pytest

from rosterflow.llm import decontamination, plans
from rosterflow.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from rosterflow.llm.simhash import (
    MAX_SHINGLES,
    explode_blocks,
    explode_neighbour_blocks,
    with_fingerprint,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_word_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    has_no_python_udfs,
    read_sample_rows,
)
from tests.support import column, collect_dicts, make_df

ITEM_SCHEMA = "item_id long, text string"


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def find_leaks_brute_force(rows, items):
    """Return the weighted shingle containment of each item in each document, for pairs scoring at least 0.8."""
    shingles_by_item = {
        item["item_id"]: shingles(tokenize(item["text"])) for item in items
    }
    item_counts = Counter(
        shingle for shingle_set in shingles_by_item.values() for shingle in shingle_set
    )

    def sum_weights(shingle_set):
        return sum(1 / (item_counts[shingle] or 1) for shingle in shingle_set)

    scores = {}
    for row in rows:
        doc_shingles = shingles(tokenize(row["text"]))
        for item_id, item_shingles in shingles_by_item.items():
            scores[row["doc_id"], item_id] = sum_weights(
                doc_shingles & item_shingles
            ) / sum_weights(item_shingles)
    return {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }


def collect_leaks(df):
    return {
        (row["doc_id"], leak["item_id"]): leak
        for row in collect_dicts(df)
        for leak in row["leaks"]
    }


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    windows = [
        [rng.getrandbits(64) for _ in range(size)]
        for size in range(1, MAX_SHINGLES + 1)
    ]
    windows.append([2**64 - 1] * MAX_SHINGLES)
    rows = [
        {"id": i, "hashes": list(map(signed, hashes))}
        for i, hashes in enumerate(windows)
    ]
    actual = column(
        with_fingerprint(make_df(spark, rows, "id int, hashes array<long>"), "hashes"),
        "fingerprint",
        "id",
    )
    expected = [
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
        for hashes in windows
    ]
    assert actual == list(map(signed, expected))


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_block_join_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    spread_bits = [
        [(first_block + i) % 4 * 16 + i // 4 for i in range(radius)]
        for first_block in range(4)
    ]
    masks = [
        sum(1 << bit for bit in bits)
        for bits in spread_bits + [rng.sample(range(64), radius) for _ in range(300)]
    ]
    rows = [
        {"a": signed(value := rng.getrandbits(64)), "b": signed(value ^ mask)}
        for mask in masks
    ]
    pairs_df = make_df(spark, rows, "a long, b long")
    matched_df = explode_neighbour_blocks(explode_blocks(pairs_df, "a"), radius).join(
        explode_blocks(pairs_df, "b"), ["a", "b", "block"]
    )
    assert {(row["a"], row["b"]) for row in collect_dicts(matched_df)} == {
        (row["a"], row["b"]) for row in rows
    }


def test_finds_verbatim_items_across_lengths_and_offsets(spark):
    lengths = [*range(5, 30), 41, 42, 54, 55, 66, 67, 81, 82, 400]
    items = [{"item_id": n, "text": generate_text(n, n)} for n in lengths]
    cases = [(n, offset) for n in lengths for offset in range(min(n // 3, 16) + 1)]
    uppercase_texts = {
        n: generate_text(n, n).upper().replace(" ", ", ") for n in lengths
    }
    texts = [
        f"{generate_text(offset, -1)} {uppercase_texts[n]}! {generate_text(offset % 2, -2)}"
        for n, offset in cases
    ]
    config = LeakSearchConfig(radius=3, index_rows_per_pass=1500)
    result_df = find_leaks(
        make_documents_df(spark, make_document_rows(texts)),
        make_df(spark, items, ITEM_SCHEMA),
        config,
    )
    actual = {
        pair: (leak["first_word"], leak["n_words"], leak["similarity"])
        for pair, leak in collect_leaks(result_df).items()
    }
    assert actual == {
        (doc_id, n): (offset, n, 1.0) for doc_id, (n, offset) in enumerate(cases)
    }
    assert has_no_python_udfs(result_df)


def test_finds_all_edited_items_without_false_positives(spark):
    items = [{"item_id": i, "text": generate_text(30 + 4 * i, i)} for i in range(30)]
    variants = [
        apply_word_edits(items[i % 30]["text"], 1 + i % 4 // 3, i) for i in range(240)
    ]
    texts = [
        f"{generate_text(i % 17, 100 + i)} {variant} {generate_text(9, 999)}"
        for i, variant in enumerate(variants)
    ]
    actual = collect_leaks(
        find_leaks(
            make_documents_df(spark, make_document_rows(texts)),
            make_df(spark, items, ITEM_SCHEMA),
        )
    )
    expected = find_leaks_brute_force(make_document_rows(texts), items)
    assert all(
        0.8 <= leak["similarity"] <= expected[pair] + 1e-12
        for pair, leak in actual.items()
    )
    assert len(expected) > 150
    assert {pair: leak["similarity"] for pair, leak in actual.items()} == pytest.approx(
        expected
    )


def test_finds_partial_quotes_and_copies_with_middle_word_replaced(spark):
    items = [{"item_id": n, "text": generate_text(n, n)} for n in range(11, 90, 3)]
    items += [
        {
            "item_id": 100 + i,
            "text": f"{generate_text(40, 0)} {generate_text(20, 100 + i)}",
        }
        for i in range(10)
    ]
    texts, quote_spans = [], {}
    for item in items:
        words = item["text"].split()
        middle = len(words) // 2
        length = round(0.85 * len(words))
        for offset in range(4):
            start = (len(words) - length) * offset // 3
            quote_spans[len(texts), item["item_id"]] = (offset, length)
            for variant in (
                words[start : start + length],
                [*words[:middle], "changed", *words[middle + 1 :]],
            ):
                texts.append(
                    " ".join(
                        ["before"] * offset + variant + [f"after{i}" for i in range(20)]
                    )
                )
    actual = collect_leaks(
        find_leaks(
            make_documents_df(spark, make_document_rows(texts)),
            make_df(spark, items, ITEM_SCHEMA),
        )
    )
    expected = find_leaks_brute_force(make_document_rows(texts), items)
    assert len(actual) == len(expected) > 200
    assert {pair: leak["similarity"] for pair, leak in actual.items()} == pytest.approx(
        expected
    )
    assert all(
        (actual[pair]["first_word"], actual[pair]["n_words"]) == quote_spans[pair]
        for pair in quote_spans.keys() & actual
    )


def test_large_benchmark_finds_same_leaks_in_single_pass(spark, monkeypatch):
    items = [{"item_id": i, "text": generate_text(60, i)} for i in range(60)]
    texts = [
        f"{generate_text(i, 100 + i)} {apply_word_edits(item['text'], i % 2, i)}"
        for i, item in enumerate(items)
    ]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    expected = collect_leaks(find_leaks(docs_df, benchmark_df))
    call_counts = Counter()
    original_materialize = decontamination.materialize

    def materialize_spy(df, label):
        call_counts[label] += 1
        return original_materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    assert (
        collect_leaks(
            find_leaks(
                docs_df, benchmark_df, LeakSearchConfig(index_rows_per_pass=5000)
            )
        )
        == expected
    )
    assert any(leak["similarity"] < 1 for leak in expected.values())
    assert call_counts["near-windows"] == 1


def test_prompt_shared_by_all_items_is_not_flagged(spark):
    items = [
        {"item_id": i, "text": f"{generate_text(60, 0)} {generate_text(10, i + 1)}"}
        for i in range(10)
    ]
    rows = make_document_rows(
        [f"{generate_text(60, 0)} {generate_text(40, 77)}", items[3]["text"]]
    )
    assert set(
        collect_leaks(
            find_leaks(
                make_documents_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
            )
        )
    ) == {(1, 3)}


def test_handles_edge_case_documents_and_items(spark, as_if_large):
    rows = make_edge_case_rows() + make_document_rows(
        ["Two words", "just two words here"]
    )
    texts = [
        " ".join(rows[4]["text"].split()[-40:]),
        rows[5]["text"],
        rows[8]["text"],
        "two WORDS.",
        None,
        "",
        "?!",
    ]
    items = [{"item_id": i or None, "text": text} for i, text in enumerate(texts)]
    docs_df = make_documents_df(spark, rows, clashing=True)
    benchmark_df = make_df(spark, items * 2, ITEM_SCHEMA)

    actual = collect_dicts(find_leaks(docs_df, benchmark_df))
    assert len(actual) == len(rows)
    assert Counter(
        (row["doc_id"], leak["item_id"]) for row in actual for leak in row["leaks"]
    ) == Counter([(9004, None), (9005, 1), (9005, 1), (None, 2), (0, 3)])
    clean_rows = [
        row for i, row in enumerate(collect_dicts(docs_df)) if i not in (4, 5, 6, 8, 10)
    ]
    assert sorted(
        map(repr, collect_dicts(drop_contaminated(docs_df, benchmark_df)))
    ) == sorted(map(repr, clean_rows))


def test_handles_empty_tables(spark):
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": generate_text(20, 1)}], ITEM_SCHEMA
    )
    assert find_leaks(make_documents_df(spark, []), benchmark_df).count() == 0
    assert drop_contaminated(
        make_documents_df(spark, make_edge_case_rows(50)), benchmark_df.limit(0)
    ).count() == len(make_edge_case_rows(50))


def test_benchmark_leaks_plan_matches_brute_force(spark, sample_dir):
    expected = find_leaks_brute_force(
        read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
    )
    actual = collect_dicts(plans.benchmark_leaks(spark, sample_dir))
    assert expected
    assert {
        row["doc_id"]: row["n_items"] for row in actual if row["contaminated"]
    } == Counter(doc_id for doc_id, _ in expected)

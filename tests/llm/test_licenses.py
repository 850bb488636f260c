"""Tests for license scanning. The texts are synthetic, and the notices are modified on purpose."""

import re
import string
import sys
from collections import Counter

import pytest

from rosterflow.llm import licenses, plans
from rosterflow.llm.license_texts import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.sql import load_sql
from rosterflow.storage import materialize
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    largest_task_share,
    physical_plan,
    settings,
)

PHRASE_TEXTS = [
    "CC BY",
    "cc by cc-by CC_BY\ncc by",
    "cc cc by by",
    "acc by, cc bye, cc by, écc by",
    "All rights reserved. The General-Public  LICENSE! all rights",
    "general public general public license all rights reserved",
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Return the physical plans of every step of a license scan, including materialized steps."""
    step_dfs = []

    def materialize_spy(df, label):
        step_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    step_dfs.append(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    return "\n".join(map(physical_plan, step_dfs))


def test_finds_every_phrase_occurrence_including_edge_cases(spark):
    rows = (
        make_document_rows([*PHRASE_TEXTS, generate_text(20_000, 1) + " cc by"])
        + make_edge_case_rows()
    )

    def scan_brute_force(row):
        tokens = tokenize(row["text"])
        phrases = [(tokenize(phrase.text), phrase.label) for phrase in PHRASE_TEMPLATES]
        matches = [
            (i, label)
            for i in range(len(tokens))
            for ngram, label in phrases
            if tokens[i : i + len(ngram)] == ngram
        ]
        return row["doc_id"], len(tokens), tuple(matches)

    scanned = collect_dicts(
        scan_licenses(make_documents_df(spark, rows, clashing=True), PHRASE_TEMPLATES)
    )
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            tuple((s["first_word"], s["label"]) for s in r["spans"]),
        )
        for r in scanned
    ]
    assert Counter(actual) == Counter(map(scan_brute_force, rows))


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(0x180)), "\u2003", "漢", "😀"]
    scanned = collect_dicts(
        scan_licenses(
            make_documents_df(
                spark, make_document_rows(f"CC{char}by" for char in chars)
            )
        ),
        "doc_id",
    )
    expected = [
        (2, 1) if char.isascii() and not char.isalnum() else (1, 0) for char in chars
    ]
    assert [(row["n_words"], len(row["spans"])) for row in scanned] == expected


def test_tokenizer_regex_has_no_character_ranges(plan):
    char_classes = re.findall(r"regexp_extract_all\(.*?\[(.*?)\]\+", plan)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_text_is_read_and_tokenized_once(plan):
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*text#", plan))
        == plan.count("regexp_extract_all(")
        == 1
    )


def test_uses_lower_instead_of_translate_for_ascii_templates(plan):
    assert "lower(" in plan and "translate(" not in plan


def test_non_ascii_uppercase_does_not_match_ascii_templates(spark):
    uppercase_chars = [
        letter
        for letter in map(chr, range(128, sys.maxunicode + 1))
        if letter != letter.lower()
    ]
    templates = [
        LicenseTemplate(letter, letter, 100) for letter in string.ascii_lowercase
    ]
    [row] = collect_dicts(
        scan_licenses(
            make_documents_df(
                spark,
                make_document_rows(
                    [" ".join([*string.ascii_uppercase, *uppercase_chars])]
                ),
            ),
            templates,
        )
    )
    assert row["n_words"] == 26 + len(uppercase_chars)
    assert [(span["first_word"], span["label"]) for span in row["spans"]] == list(
        enumerate(string.ascii_lowercase)
    )


@pytest.mark.parametrize("gram_words", [1, 3])
def test_custom_templates_of_any_length_match_with_ascii_only_case_folding(
    spark, gram_words
):
    templates = [
        LicenseTemplate("one", "OK", 100),
        LicenseTemplate("two", "Édition libre", 100),
        LicenseTemplate("four", "a b a c", 100),
    ]
    texts = [
        "é oK",
        "o\N{KELVIN SIGN}",
        "ÉDITION LIBRE",
        "édition libre",
        "a b A B A C ok",
        "a b a",
    ]
    scanned = collect_dicts(
        scan_licenses(
            make_documents_df(spark, make_document_rows(texts)), templates, gram_words
        ),
        "doc_id",
    )
    assert [
        [(span["label"], span["first_word"]) for span in row["spans"]]
        for row in scanned
    ] == [
        [("one", 1)],
        [],
        [("two", 0)],
        [],
        [("four", 2), ("one", 6)],
        [],
    ]


def test_duplicate_and_null_ids_keep_their_spans_regardless_of_partitioning(spark):
    pairs = (
        [(1, "cc by")] * 4
        + [(1, "so CC BY"), (1, "no"), (1, None)]
        + [(None, "cc by"), (None, None), (2, "")] * 2
    )
    expected_by_text = {
        "cc by": (2, (0,)),
        "so CC BY": (3, (1,)),
        "no": (1, ()),
        "": (0, ()),
        None: (0, ()),
    }
    docs = make_documents_df(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    )
    for num_partitions in (1, 5):
        scanned = collect_dicts(scan_licenses(docs.repartition(num_partitions)))
        actual = [
            (r["doc_id"], r["n_words"], tuple(s["first_word"] for s in r["spans"]))
            for r in scanned
        ]
        assert Counter(actual) == Counter(
            (doc_id, *expected_by_text[text]) for doc_id, text in pairs
        )


def test_row_duplicated_in_every_partition_does_not_cause_skew(spark):
    docs = (
        make_documents_df(spark, [{"text": "All rights reserved"}] * 400)
        .coalesce(1)
        .repartition(40)
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        },
    ):
        assert largest_task_share(scan_licenses(docs)) < 0.5


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    notice = tokenize(NOTICE_TEMPLATES[1].text)
    shifted = notice[:10] + ["kindly", "so"] + notice[10:30] + notice[31:]
    reordered = notice[24:] + notice[:24]
    substituted = [word if i % 4 else "other" for i, word in enumerate(notice)]
    variants = [
        notice,
        shifted,
        notice + notice,
        notice[3:],
        reordered,
        substituted,
        notice[:20],
    ]
    texts = [
        " ".join(variant if i == 3 else ["x"] * 7 + variant + ["y"] * 9)
        for i, variant in enumerate(variants)
    ]
    scanned = collect_dicts(
        scan_licenses(make_documents_df(spark, make_document_rows(texts))), "doc_id"
    )

    n = len(notice)
    assert [
        [
            (s["label"], s["first_word"], s["last_word"], s["similarity"])
            for s in r["spans"]
        ]
        for r in scanned
    ] == [
        [("mit", 7, n + 6, 1.0)],
        [("mit", 7, n + 7, pytest.approx(1 - 3 / n))],
        [("mit", 7, n + 6, 1.0), ("mit", n + 7, 2 * n + 6, 1.0)],
        [("mit", 0, n - 4, pytest.approx(1 - 3 / n))],
        [],
        [],
        [],
    ]


def test_every_template_matches_its_own_text(spark):
    scanned = collect_dicts(
        scan_licenses(
            make_documents_df(
                spark, make_document_rows(notice.text for notice in NOTICE_TEMPLATES)
            ),
            NOTICE_TEMPLATES,
        ),
        "doc_id",
    )
    assert all(
        row["doc_id"] in [span["template"] for span in row["spans"]] for row in scanned
    )


def test_license_scan_plan_matches_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sample_df.union(
        make_documents_df(
            spark, make_document_rows(PHRASE_TEXTS) + make_edge_case_rows(50)
        )
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = plans.license_scan(spark, str(tmp_path)).cache()
    assert_matches_sql(
        result_df.drop("labels", "score"), load_sql("license_phrases"), tmp_path
    )
    for row in collect_dicts(result_df):
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])


def test_accepts_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="templates need"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])

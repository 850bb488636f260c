"""Tests for quality rules. The low-quality texts are generated or corrupted on purpose."""

import base64
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from rosterflow.llm import plans, vocabularies
from rosterflow.llm.quality import (
    FertilityBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from rosterflow.llm.sql import load_sql
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, column, collect_dicts, physical_plan

ENGLISH_TEXT = (
    "The harbour town woke slowly that winter. Fishing boats stayed in port until the fog had lifted, and the baker "
    "on the corner sold most of her bread to people who were waiting for a ferry that rarely left on time. Nobody "
    "complained, because there was always some news to exchange, and the coffee was better than on the island."
)
RUSSIAN_TEXT = (
    "Зимой маленький город просыпался медленно. Рыбаки ждали, пока рассеется туман, а хозяйка пекарни на углу "
    "продавала почти весь хлеб тем, кто стоял в очереди на паром. Никто не жаловался, потому что всегда можно было "
    "обменяться новостями, да и кофе здесь варили лучше, чем на острове. К полудню солнце выходило из облаков, и "
    "улицы наполнялись детьми."
)


@pytest.fixture(scope="module")
def rules():
    return QualityRules.standard()


def test_each_rule_rejects_its_low_quality_case_and_keeps_prose(spark, rules):
    rng = random.Random(1)
    cases = [
        (ENGLISH_TEXT, None),
        (RUSSIAN_TEXT, None),
        (generate_text(50, 1), None),
        (generate_text(49, 1), "few_words"),
        (generate_text(30, 2) + " " + generate_text(30, 2), "repetition"),
        (" ".join(str(rng.random()) for _ in range(80)), "script"),
        (
            " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(80)),
            "short_tokens",
        ),
        (
            " ".join(word + rng.choice(["###", "$$$", "&&&"]) for word in words(80, 3)),
            "short_tokens",
        ),
        (
            " ".join(
                word + chr(rng.randrange(0xF0000, 0xF1000)) for word in words(80, 4)
            ),
            "byte_fallback",
        ),
        (
            " ".join(
                rng.choices(
                    "buy best cheap now free deal win top hot sale".split(), k=80
                )
            ),
            "low_entropy",
        ),
    ]
    quality_df = assess_quality(
        make_documents_df(spark, make_document_rows(text for text, _ in cases)), rules
    )
    assert [
        (row["reason"], row["kept"]) for row in collect_dicts(quality_df, "doc_id")
    ] == [(reason, not reason) for _, reason in cases]
    assert "Exchange" not in physical_plan(quality_df)


def test_language_fertility_band_overrides_script_default(spark, rules):
    bands = {
        ("latin", None): FertilityBand(1, 9, 1),
        ("latin", "de"): FertilityBand(8, 9, 1),
    }
    rows = [
        {"doc_id": i, "text": ENGLISH_TEXT, "lang": lang}
        for i, lang in enumerate(["de", "en", None])
    ]
    quality_df = assess_quality(
        make_documents_df(spark, rows), QualityRules(rules.vocabularies, bands)
    )
    assert column(quality_df, "kept", "doc_id") == [False, True, True]


def test_filter_decisions_match_quality_labels(spark, rules, data_root):
    docs, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = (
        assess_quality(docs.join(labels_df, "doc_id"), rules)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert {(row["quality"], row["kept"]) for row in collect_dicts(quality_df)} == {
        (0, False),
        (1, True),
    }


def test_fertility_matches_full_text_tokenization(spark, rules):
    texts = [
        ENGLISH_TEXT,
        RUSSIAN_TEXT,
        "a  b \n c\t d  e's ",
        " ",
        "漢字 🙂𐍈 ▁ x",
        generate_text(5000, 5).replace("ly ", "ly.\n"),
    ]
    sp_tokenizer = SentencePieceProcessor(model_proto=rules.vocabularies[0].content)
    lines = (
        line.rpartition(b" ") for line in rules.vocabularies[1].content.splitlines()
    )
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    bpe_tokenizer = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    actual = column(
        assess_quality(make_documents_df(spark, make_document_rows(texts)), rules),
        "fertility",
        "doc_id",
    )
    for text, fertility in zip(texts, actual, strict=True):
        for tokens, metrics in zip(
            [sp_tokenizer.encode(text), bpe_tokenizer.encode_ordinary(" " + text)],
            fertility,
            strict=True,
        ):
            probabilities = [count / len(tokens) for count in Counter(tokens).values()]
            assert metrics["n_tokens"] == len(tokens)
            assert metrics["chars_per_token"] == pytest.approx(
                sum(map(str.isalnum, text)) / len(tokens)
            )
            assert metrics["entropy"] == pytest.approx(
                -sum(p * math.log2(p) for p in probabilities)
            )


def test_fertility_quality_plan_matches_sql_including_edge_cases(
    spark, sample_dir, tmp_path
):
    extra_rows = (
        make_document_rows(
            [
                "a b c a b c d",
                "a a a a",
                "x\nx\n x\n\n\n \n \nx\r\nx",
                "a b",
                "<a> #1 $ 5% & *|",
            ]
        )
        + make_edge_case_rows()
    )
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sample_df.union(make_documents_df(spark, extra_rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = plans.fertility_quality(spark, str(tmp_path)).cache()
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), load_sql("base_quality"), tmp_path
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_filtering_passes_rows_through_unchanged(spark, rules):
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_dicts(filtered_df) == [
        row for row in collect_dicts(docs) if len((row["text"] or "").split()) >= 50
    ]
    assert drop_low_quality(make_documents_df(spark, []), rules).count() == 0
    assert drop_low_quality(make_documents_df(spark, [{}]), rules).count() == 0


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MEMO_BYTES", 60)
    cache = vocabularies.WordCache(lambda batch: list(map(len, batch)), pa.int64())
    for batch in (["a", "bb"], ["bb", "ccc"], ["dddd", "a", "eeeee"], ["bb", "a"], []):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == list(
            map(len, batch)
        )

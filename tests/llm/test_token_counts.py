"""Tests for unigram token counts against SentencePiece and Hugging Face Tokenizers."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rosterflow.llm import plans
from rosterflow.llm.token_counts import PieceCounter, count_tokens
from rosterflow.llm.vocabularies import PIECE_VOCABULARY, Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import column, physical_plan, collect_row_counts

# Appending this protobuf field to a SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def expected(vocabulary):
    """Return a function that computes the expected rows by tokenizing each text in full."""
    model = SentencePieceProcessor(model_proto=vocabulary.content)
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(len(model))
        if not model.is_control(i)
    ]
    unigram = Unigram(pieces, 0, True)

    def compute_expected_row(row):
        text = row["text"] or ""
        return (
            row["doc_id"],
            len(text.encode()),
            len(unigram.tokenize(model.normalize(text))),
        )

    return lambda rows: Counter(map(compute_expected_row, rows))


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abé漢", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in set("abé漢".encode())),
    ]
    unigram = Unigram([*special_tokens, *scores.items()], 0, byte_fallback)
    assert PieceCounter(scores, byte_fallback)(text) == len(unigram.tokenize(text))


def test_edge_case_counts_match_full_text_tokenization(spark, vocabulary, expected):
    rows = (
        make_document_rows(
            [" ", "a ", " a", "a  b   c ", "a▁ b", "a\n b  c", "x" * 50_000, "à à 🙂𐍈"]
        )
        + make_edge_case_rows()
    )
    counts_df = count_tokens(make_documents_df(spark, rows, clashing=True), vocabulary)
    assert collect_row_counts(counts_df) == expected(rows)
    assert "Exchange" not in physical_plan(counts_df)


def test_short_text_counts_match_sentencepiece(spark, vocabulary):
    texts = [generate_text(12, seed) + " über naïve 漢字" for seed in range(50)]
    unigram = SentencePieceProcessor(
        model_proto=vocabulary.content + UNIGRAM_MODEL_TYPE_PROTO
    )
    counts = column(
        count_tokens(make_documents_df(spark, make_document_rows(texts)), vocabulary),
        "n_tokens",
        "doc_id",
    )
    assert counts == [len(unigram.encode(text)) for text in texts]


def test_unigram_plan_counts_tokens_in_every_sample_document(
    spark, sample_dir, expected
):
    assert collect_row_counts(
        plans.unigram_token_counts(spark, sample_dir)
    ) == expected(read_sample_rows(sample_dir))


def test_empty_input(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).count() == 0

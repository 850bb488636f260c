"""Batched text metrics used by the quality rules: character counts, repetition and tokenizer fertility."""

import base64
import sys
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.batches import (
    lengths_to_segment_ids,
    get_bytes_and_offsets,
    split_words,
)
from rosterflow.llm.vocabularies import Vocabulary, WordCache

# Pattern matching the letters of each script. Later entries override earlier ones.
SCRIPTS = {
    "other": r"[\p{L}\p{M}]",
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "greek": r"\p{Greek}",
    "arabic": r"\p{Arabic}",
    "hebrew": r"\p{Hebrew}",
    "devanagari": r"\p{Devanagari}",
    "thai": r"\p{Thai}",
    "cjk": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
}
_CHARACTER_CLASS_PATTERNS = [
    *SCRIPTS.values(),
    r"\p{Nd}",
    r"[#*$%&|<>]",
    r"[\x20\x09-\x0D]",
]
_DIGIT, _SYMBOL, _WHITE_SPACE, _UNCLASSED = range(len(SCRIPTS), len(SCRIPTS) + 4)

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def compute_character_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's non-whitespace, alphanumeric and symbol character counts, and its dominant script or ``none``."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    num_classes = _UNCLASSED + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, pc.utf8_length(texts).to_numpy()
    )
    bin_indices += _build_character_class_table().take(code_points)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    letter_counts = counts[:, : len(SCRIPTS)]
    return {
        "word_chars": counts.sum(axis=1) - counts[:, _WHITE_SPACE],
        "n_alphanumeric": letter_counts.sum(axis=1) + counts[:, _DIGIT],
        "n_symbols": counts[:, _SYMBOL],
        "script": np.where(
            letter_counts.any(axis=1),
            np.array(list(SCRIPTS))[letter_counts.argmax(axis=1)],
            "none",
        ),
    }


@cache
def _build_character_class_table() -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_characters), _UNCLASSED, np.uint8)
    for class_id, pattern in enumerate(_CHARACTER_CLASS_PATTERNS):
        for match in regex.finditer(f"{pattern}+", all_characters):
            classes[match.start() : match.end()] = class_id
    return classes


def compute_repetition_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's words, lines that duplicate an earlier line, and words covered by repeated word trigrams."""
    words, text_indices = split_words(texts)
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts] * vocab_size + word_ids[starts]
    for offset in (1, 2):
        _, ngram_ids, counts = np.unique(
            ngram_ids * vocab_size + word_ids[starts + offset],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[np.add.outer(starts, range(3))] = True
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(text_indices[is_covered], minlength=len(texts)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        lengths_to_segment_ids(lines_by_text.value_lengths().to_numpy()) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(lines), minlength=len(texts)
    )


def compute_token_metrics(
    words: pa.DictionaryArray,
    text_indices: np.ndarray,
    num_texts: int,
    vocabulary: Vocabulary,
) -> pa.Array:
    """Return each text's token count, fallback (partial-character) token count, and token entropy in bits."""
    encode, is_fallback = _load_tokenizer(vocabulary)
    tokens = encode(words.dictionary).take(words.indices)
    keys = (
        np.repeat(text_indices << 32, tokens.value_lengths().to_numpy())
        | tokens.flatten().to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_indices = keys >> 32
    token_ids = keys & 0xFFFFFFFF

    totals = np.bincount(row_indices, counts, num_texts)
    probabilities = counts / totals[row_indices]
    metrics = {
        "n_tokens": totals.astype(np.int64),
        "n_fallback": np.bincount(
            row_indices, counts * is_fallback[token_ids], num_texts
        ).astype(np.int64),
        "entropy": np.bincount(
            row_indices, probabilities * np.log2(1 / probabilities), num_texts
        ).astype(np.float64),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


@lru_cache(maxsize=4)
def _load_tokenizer(vocabulary: Vocabulary) -> tuple[WordCache, np.ndarray]:
    """Return a cached encoder from words to token ids, and a mask of the ids whose bytes aren't whole characters."""
    token_ids_type = pa.list_(pa.int32())
    if vocabulary.name.endswith(".tiktoken"):
        lines = (
            line.rpartition(b" ") for line in vocabulary.content.splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        encoding = tiktoken.Encoding(
            vocabulary.name,
            pat_str=_BYTE_BPE_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return (
            WordCache(
                lambda words: list(map(encoding.encode_ordinary, words)), token_ids_type
            ),
            is_fallback,
        )

    model = SentencePieceProcessor(model_proto=vocabulary.content)
    is_fallback = np.zeros(model.get_piece_size(), bool)
    is_fallback[
        [
            model.unk_id(),
            *(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x80, 0x100)),
        ]
    ] = True
    return (
        WordCache(
            lambda words: model.encode([word[1:] for word in words], num_threads=1),
            token_ids_type,
        ),
        is_fallback,
    )

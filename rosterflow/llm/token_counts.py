"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass over these matches
tracks only the best score and its piece count, so it needs no lattice or backtracking. Pieces never cross word
boundaries, so each distinct word is processed once, and a text's count is the sum over its words.
"""

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    segment_sum,
)
from rosterflow.llm.rows import text_or_empty
from rosterflow.llm.vocabularies import SPACE_MARKER, Vocabulary, WordCache, pretokenize

# Unigram tokenizers score an unknown character as their lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, in a single pass with no shuffle.

    ``vocabulary`` is a SentencePiece model whose pieces, scores and normalizer are used as a unigram model. Null
    and empty texts have no tokens, control token strings are treated as ordinary text, and invalid UTF-8 counts as
    U+FFFD. Rows with null ids and duplicate rows are counted like any other row, and extra columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(
        texts_with_size,
        _count_texts,
        "doc_id long, n_bytes long, n_tokens long",
        vocabulary=broadcast_vocabulary,
    )


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of a normalized string.

    Follows unigram tokenizer rules. Ties go to the path whose last piece starts earliest. A character that isn't
    itself a piece may be treated as unknown, in which case it counts as one token per byte. Without byte fallback,
    a run of unknown characters counts as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        unknown_run_end = None
        for last_index, (length, score) in self._matches(text):
            end = last_index + 1
            if score is not None:
                path_score = best_scores[end - length] + score
                if path_score > best_scores[end]:
                    best_scores[end], piece_counts[end] = (
                        path_score,
                        piece_counts[end - length] + 1,
                    )
            elif best_scores[last_index] + self._unknown_score > best_scores[end]:
                num_tokens = (
                    len(text[last_index].encode())
                    if self._byte_fallback
                    else int(unknown_run_end != last_index)
                )
                best_scores[end], piece_counts[end] = (
                    best_scores[last_index] + self._unknown_score,
                    piece_counts[last_index] + num_tokens,
                )
                unknown_run_end = end
        return piece_counts[-1]

    def _matches(self, text: str):
        """Return matches ordered by end position, then longest first. Unknown characters have a score of ``None``."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_matches = [
            (index, (1, None))
            for index, character in enumerate(text)
            if character not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])


def _count_texts(batches: Batches, vocabulary: Broadcast) -> Batches:
    count_word_tokens = _load_word_token_counter(vocabulary.value)
    for batch in split_batches_by_size(batches, "text", 4 << 20):
        words, text_indices = pretokenize(batch["text"])
        counts = count_word_tokens(words.dictionary).to_numpy()[
            words.indices.to_numpy()
        ]
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(segment_sum(text_indices, counts, len(batch)))
        )


@lru_cache(maxsize=2)
def _load_word_token_counter(vocabulary: Vocabulary) -> WordCache:
    model = SentencePieceProcessor(model_proto=vocabulary.content)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in reserved_checks)
    }
    if (
        any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores)
        or model.normalize("a") != f"{SPACE_MARKER}a"
    ):
        raise ValueError(
            f"{vocabulary.name} must put a space before each text and keep its pieces within words"
        )
    count_pieces = PieceCounter(
        scores, byte_fallback=any(map(model.is_byte, piece_ids))
    )
    return WordCache(
        lambda words: [count_pieces(model.normalize(word[1:])) for word in words],
        pa.int64(),
    )

"""Public tokenizer vocabularies, with pre-tokenization and caching to tokenize each distinct word only once."""

import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.batches import lengths_to_segment_ids, get_bytes_and_offsets

SPACE_MARKER = "▁"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_SPACE = ord(" ")
_MEMO_BYTES = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """In-memory copy of a SentencePiece ``.model`` or ``.tiktoken`` file, so executors don't need file access."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(name, Path(directory, name).read_bytes())


def pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words before each space that follows a non-whitespace character, a boundary no token spans.

    Non-empty texts are prefixed with a space, so every word is a space followed by at least one character.
    Returns the dictionary-encoded words and the index of each word's source text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])

    space_offsets = np.flatnonzero(data == _SPACE)
    preceding_bytes = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_build_whitespace_suffix_table()[preceding_bytes]]] = (
        True
    )
    is_boundary[offsets[1:][is_nonempty] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), lengths_to_segment_ids(
        np.diff(np.searchsorted(boundaries, offsets))
    )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table flagging the byte pairs that can end a whitespace character or ``SPACE_MARKER``."""
    table = np.zeros((256, 256), bool)
    for character in [
        *filter(str.isspace, map(chr, range(sys.maxunicode + 1))),
        SPACE_MARKER,
    ]:
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table.ravel()


class WordCache:
    """Size-bounded cache of a function's result for each word a worker has processed."""

    def __init__(self, compute: Callable[[list[str]], list], value_type: pa.DataType):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._values = pa.concat_arrays(
                [
                    self._values,
                    pa.array(self._compute(misses.to_pylist()), self._values.type),
                ]
            )
            self._words = pa.concat_arrays([self._words, misses])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._words, self._values = distinct_words, values
        return values

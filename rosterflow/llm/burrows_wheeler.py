"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with the equal-prefix
blocks from Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). Those algorithms refine
by one symbol per pass, whereas this implementation doubles the depth on each pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rosterflow.llm.batches import lengths_to_offsets

# Symbols are byte values plus one; 0 is reserved for the end-of-string marker.
_ALPHABET_SIZE = 257
_KEY_LIMIT = 2**63


@dataclass(frozen=True)
class Transform:
    """A multi-string BWT. ``last`` holds the byte before each sorted suffix, ``heads`` the row of each full string."""

    last: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "Transform":
        """Build the BWT by prefix doubling. Each string gets a unique end marker that sorts before any byte."""
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        offsets = lengths_to_offsets(np.array([len(string) + 1 for string in strings]))
        keys = data.astype(np.int64) + len(strings)
        keys[offsets[1:] - 1] = np.arange(len(strings))
        depth, key_bound = 1, 256 + len(strings)
        while True:
            while key_bound * key_bound < _KEY_LIMIT and depth < len(data):
                keys, next_keys = keys * key_bound, keys[depth:]
                keys[: len(next_keys)] += next_keys
                depth = 2 * depth
                key_bound = key_bound * key_bound
            order = np.argsort(keys)
            keys, key_bound = _dense_rank_keys(keys, order)
            if key_bound == len(data):
                return cls(data[order - 1], keys[offsets[:-1]])

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first symbol and the row of its next suffix. End-of-string rows map to themselves."""
        symbols = self.last.astype(np.uint16) + 1
        symbols[self.heads] = 0
        next_rows = np.argsort(symbols, kind="stable")
        first_symbols = symbols[next_rows]
        next_rows[: len(self.heads)] = np.arange(len(self.heads))
        return first_symbols, next_rows


class TransformMerge:
    """A merge of several BWTs, with rows numbered consecutively across the inputs."""

    def __init__(self, transforms: Sequence[Transform]):
        offsets = lengths_to_offsets(np.array([len(bwt.last) for bwt in transforms]))[
            :-1
        ]
        first_symbols, next_rows = zip(
            *(bwt.steps() for bwt in transforms), strict=True
        )
        self._first = np.concatenate(first_symbols).astype(np.int64)
        self._following = np.concatenate(
            [rows + offset for rows, offset in zip(next_rows, offsets, strict=True)]
        )
        self._heads = np.concatenate(
            [
                bwt.heads + offset
                for bwt, offset in zip(transforms, offsets, strict=True)
            ]
        )

    def blocks(self, depth: int) -> np.ndarray:
        """Return each row's block index in merged order. Rows in a block share a prefix of length ``depth``.

        Each BWT is already sorted, so only the interleave is unknown. Each pass refines it using the block of the
        suffix that starts where the known prefix ends. These keys ascend within each BWT, so the stable sort finds
        one sorted run per BWT and merges the runs in linear time.
        """
        keys = self._first
        key_bound = _ALPHABET_SIZE
        jump_rows = self._following
        for bit in f"{depth:b}"[1:]:
            if key_bound * key_bound * _ALPHABET_SIZE >= _KEY_LIMIT:
                keys, key_bound = _dense_rank_keys(
                    keys, interleave=np.argsort(keys, kind="stable")
                )
            keys = keys * key_bound + keys[jump_rows]
            key_bound = key_bound * key_bound
            jump_rows = jump_rows[jump_rows]
            if bit == "1":
                keys = keys * _ALPHABET_SIZE + self._first[jump_rows]
                key_bound = key_bound * _ALPHABET_SIZE
                jump_rows = self._following[jump_rows]
        return _dense_rank_keys(keys, interleave=np.argsort(keys, kind="stable"))[0]

    def leading_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of the first ``counts`` suffixes of each string, concatenated in string order."""
        suffix_rows = np.empty((counts.max(), len(counts)), np.int64)
        suffix_rows[0] = self._heads
        for step in range(1, len(suffix_rows)):
            suffix_rows[step] = self._following[suffix_rows[step - 1]]
        return suffix_rows.T[np.arange(len(suffix_rows)) < counts[:, None]]


def _dense_rank_keys(
    keys: np.ndarray, interleave: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each key's zero-based dense rank and the distinct key count. ``interleave`` must sort ``keys``."""
    sorted_keys = keys[interleave]
    ranks = np.zeros(len(keys), np.int64)
    ranks[interleave[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks, int(ranks[interleave[-1]]) + 1

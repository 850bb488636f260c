"""Shingle sets, global token ordering and prefix-filter signatures for set similarity joins.

Uses the partitioned k-wise signatures from Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search
for Unstructured Text" (2016). Here a token is the 64-bit hash of a shingle. Tokens are ordered from rare to frequent
and divided into frequency classes. A rare token is a signature by itself. In the frequent classes, signatures are
combinations of two or three tokens, which far fewer unrelated sets share. To keep the signature count linear, each
class is partitioned into groups, and tokens are combined only within their group.

A *covering* token is one that completes a combination. A set that shares none of a prefix's signatures is missing at
least one token per covering token. The prefix is therefore extended until its coverage exceeds the number of tokens a
similar set may be missing, plus a margin: each extra covering token adds a signature that similar sets must share.
This prunes sets that share only a few signatures, e.g. from common phrases, before candidate pairs are generated.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.batches import lengths_to_offsets, split_words, hash_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum frequency levels at which tokens are combined into pairs and triples.
MIN_PAIR_LEVEL = 128
MIN_TRIPLE_LEVEL = MIN_PAIR_LEVEL + 10


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size shares with any matching set."""
        return -(-size * self.min_percent // 100)

    def margin(self, size: int) -> int:
        """Return the number of extra covering tokens in the prefix, capped at half of the remaining tokens."""
        return min(2 + size // 25, (self.least_overlap(size) - 1) // 2)

    def least_signatures(self, size: int) -> int:
        """Return the minimum number of signatures that a set of this size shares with any matching set."""
        return self.margin(self.least_overlap(size)) + 1

    def links(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold for these set sizes. Accepts numbers or columns."""
        return (
            overlap * (100 + self.min_percent) >= (size + other_size) * self.min_percent
        )


def build_token_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text. A text shorter than a shingle counts as one shingle."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    padding = shingle_words - 1
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded_hashes = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(words)) + text_indices * padding] = hash_words(words)

    tokens = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(shingle_words):
        tokens += padded_hashes[offset : offset + len(tokens)]
        tokens *= _HASH_MULTIPLIER
        tokens ^= tokens >> np.uint64(32)

    starts = lengths_to_offsets(word_counts + padding)[:-1]
    ends = starts + np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    sorted_tokens = (
        np.sort(tokens[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_tokens
    ]


def get_counter_indices(tokens: np.ndarray, num_counters: int) -> np.ndarray:
    """Map each token to the index of its frequency counter. ``num_counters`` must be a power of two."""
    return tokens.view(np.int64) & (num_counters - 1)


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to a one-byte frequency level that increases with the count.

    Counts within the hash collision noise of rare tokens map linearly to levels below ``MIN_PAIR_LEVEL``. Their order
    still matters: it keeps a token out of prefixes well before its count exceeds the noise. Higher levels grow with
    log2 of the excess over the median.
    """
    median = int(np.median(counts))
    noise = int(5 * median**0.5) + 8
    levels = (
        ((counts - median + noise) * MIN_PAIR_LEVEL // (2 * noise + 1))
        .clip(0, MIN_PAIR_LEVEL)
        .astype(np.uint8)
    )
    is_frequent = levels == MIN_PAIR_LEVEL
    levels[is_frequent] += np.log2(counts[is_frequent] - median).astype(np.uint8)
    return levels


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute the prefix signatures of a sorted token set from its frequency levels.

    Returns the signatures, their overlap bounds, and the number of single-token signatures, which come first. Each
    bound is the maximum overlap with another set when that signature is the first one they share.
    """
    size = len(tokens)
    required_coverage = size - rule.least_overlap(size) + 1 + rule.margin(size)
    order = np.argsort(levels, kind="stable")
    rare_tokens = tokens[
        order[: min(required_coverage, np.count_nonzero(levels < MIN_PAIR_LEVEL))]
    ]
    overlap_bounds = size - np.arange(len(rare_tokens))
    if len(rare_tokens) == required_coverage:
        return rare_tokens, overlap_bounds, required_coverage

    remaining = order[len(rare_tokens) :]
    frequent_tokens = list(
        zip(
            tokens[remaining].tolist(),
            np.where(levels[remaining] < MIN_TRIPLE_LEVEL, 2, 3).tolist(),
            strict=True,
        )
    )
    kwise_bounds: dict[int, int] = {}
    # Pairs are matched using the smaller set's grouping, so generate signatures for every grouping a match could use.
    exponents = range(rule.least_overlap(size).bit_length() - 1, size.bit_length())
    for num_groups in {_get_group_count(1 << exponent, rule) for exponent in exponents}:
        for coverage, signature in _generate_combinations(
            frequent_tokens, num_groups, required_coverage - len(rare_tokens)
        ):
            kwise_bounds[signature] = max(
                kwise_bounds.get(signature, 0), size - len(rare_tokens) - coverage
            )
    signatures = np.concatenate([rare_tokens, np.fromiter(kwise_bounds, np.uint64)])
    return (
        signatures,
        np.concatenate([overlap_bounds, np.fromiter(kwise_bounds.values(), np.int64)]),
        len(rare_tokens),
    )


def _get_group_count(size: int, rule: SimilarityRule) -> int:
    """Return the number of groups per class for sets of at least this size, or 0 if too small to combine tokens.

    The first tokens in a group add no coverage: three in total across both classes. They must fit in the half of the
    remaining tokens that is not reserved for the margin.
    """
    return min(size // 8, (rule.least_overlap(size) - 1) // 6)


def _generate_combinations(
    frequent_tokens: list[tuple[int, int]], num_groups: int, required_coverage: int
) -> Iterator[tuple[int, int]]:
    """Yield (covering token index, signature) for each completed combination, up to ``required_coverage`` tokens."""
    tokens_by_group = defaultdict(list)
    coverage = 0
    for token, arity in frequent_tokens:
        num_others = arity - 1 if num_groups else 0
        group_tokens = tokens_by_group[arity, token % (num_groups or 1)]
        if len(group_tokens) >= num_others:
            for others in combinations(group_tokens, num_others):
                yield coverage, (token + sum(others)) % 2**64
            coverage += 1
            if coverage == required_coverage:
                return
        group_tokens.append(token)

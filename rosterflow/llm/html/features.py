"""Per-block input features for the labeller: tag path, hashed words, and dense text and position features."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.batches import split_words, hash_words
from rosterflow.llm.html.blocks import Block

WORD_BUCKETS = 1 << 12
NUM_DENSE_FEATURES = 14


@dataclass(frozen=True)
class FeatureBags:
    """One bag of hash buckets per block, stored as a flat array with the size of each bag."""

    buckets: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Sequences:
    """Block features for a batch of pages, concatenated in page order."""

    lengths: np.ndarray
    paths: FeatureBags
    words: FeatureBags
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "Sequences":
        blocks = list(chain.from_iterable(pages))
        paths = [block.path for block in blocks]
        texts = pa.array([block.text for block in blocks], pa.large_string())
        words, block_ids = split_words(pc.ascii_lower(texts))
        return cls(
            np.array(list(map(len, pages))),
            FeatureBags(
                np.fromiter(chain.from_iterable(paths), np.int64),
                np.array(list(map(len, paths))),
            ),
            FeatureBags(
                (hash_words(words) % WORD_BUCKETS).astype(np.int64),
                np.bincount(block_ids),
            ),
            np.array(
                [row for page in pages for row in _compute_dense_features(page)],
                np.float32,
            ),
        )


def _compute_dense_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's dense features, including length, link density, nesting and share of non-link text nearby."""
    chars_by_parent = Counter()
    chars_by_grandparent = Counter()
    sibling_counts = Counter(block.parent for block in page)
    for block in page:
        non_link_chars = max(0, len(block.text) - block.link_chars)
        chars_by_parent[block.parent] += non_link_chars
        chars_by_grandparent[block.grandparent] += non_link_chars
    total_chars = chars_by_parent.total() + 1
    max_chars = max(chars_by_parent.values(), default=0) + 1
    for i, block in enumerate(page):
        closed_after = page[i + 1].closed if i + 1 < len(page) else 4
        yield (
            min(log1p(len(block.text)), 8) / 4 - 1,
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in ".!?。",
            any(map(str.isdigit, block.text[:40])),
            min(block.closed, 4) / 2,
            min(block.opened, 4) / 2,
            min(closed_after, 4) / 2,
            i > 0 and page[i - 1].parent == block.parent,
            i + 1 < len(page) and page[i + 1].parent == block.parent,
            min(log1p(sibling_counts[block.parent]), 3) / 2,
            chars_by_parent[block.parent] / total_chars,
            chars_by_parent[block.parent] / max_chars,
            chars_by_parent[block.grandparent] / max_chars,
            chars_by_grandparent[block.grandparent] / total_chars,
        )

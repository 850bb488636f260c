"""Vectorised helpers for processing the Arrow batches of a Spark task."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rosterflow.session import ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: StructType | str, **kwargs
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on each partition.

    An executor holds several off-heap copies of each batch: in the Arrow vectors, the socket buffer and the Python
    worker. The batch size therefore defaults to 4 MiB instead of Spark's 64 MiB, unless the session already sets it.
    The setting is not restored, because Spark only reads it at execution time. Rows over the limit are not split.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    partition_func = partial(func, **kwargs)
    partition_func.__name__ = func.__name__
    return df.mapInArrow(partition_func, schema)


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int = 2 << 20
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or a single row.

    ``column`` must not contain nulls. Unused memory is released to the OS after each input batch, because Arrow's
    memory pool would otherwise retain it and Python workers are reused across tasks.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum ``values`` by segment and return the totals as integers."""
    return np.bincount(segment_ids, weights=values, minlength=num_segments).astype(
        np.int64
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's source text."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(non_empty),
        lengths_to_segment_ids(token_lists.value_lengths().to_numpy())[non_empty],
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]

"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). A segment is a run of consecutive windows that share the same
anchor occurrence. The windows in a segment are all distinct, because the anchor is at a different offset in each.
"""

import numpy as np
import pyarrow as pa
import xxhash

from rosterflow.llm.batches import Batches, split_batches_by_size, get_bytes_and_offsets

SEGMENT_SCHEMA = (
    "key binary, origin int, start int, windows int, anchor long, digest binary"
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Number of windows hashed at a time, small enough to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15


def cut_segments(batches: Batches, width: int, slack: int) -> Batches:
    """Yield the segments of each ``data`` value, which starts at byte offset ``origin`` of the text identified by ``key``.

    Windows are ``width`` bytes long and anchors ``width - slack``, so a segment has at most ``slack + 1`` windows.
    """
    for batch in split_batches_by_size(
        batches, "data", min(2 << 20, (slack + 1) << 17)
    ):
        data, offsets = get_bytes_and_offsets(batch["data"])
        if len(data) >= width:
            yield from _build_segment_batches(
                batch,
                data,
                offsets,
                *_find_anchor_changes(data, offsets, width, slack),
                width
            )


def _find_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, width: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and anchors of the windows where a text begins or the anchor changes."""
    starts, anchors = [], []
    for chunk_start in range(0, len(data) - width + 1, _CHUNK_SIZE):
        lookback = min(chunk_start, 1)
        hashes = _rolling_hashes(
            data[chunk_start - lookback : chunk_start + _CHUNK_SIZE + width - 1],
            width - slack,
        )
        minimizers = _sliding_min(hashes, slack + 1)
        is_boundary = np.ones(len(minimizers), bool)
        is_boundary[1:] = (minimizers[1:] != minimizers[:-1]) | (
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        minimizers = minimizers[lookback:]
        is_boundary = is_boundary[lookback:]
        is_boundary[
            offsets[
                (offsets >= chunk_start) & (offsets < chunk_start + len(minimizers))
            ]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts.append(boundaries + chunk_start)
        anchors.append(minimizers[boundaries])
    return np.concatenate(starts), np.concatenate(anchors)


def _build_segment_batches(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    anchors: np.ndarray,
    width: int,
) -> Batches:
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_indices + 1] - width + 1
        )
        - starts
    )
    valid_indices = np.flatnonzero(window_counts > 0)
    view = memoryview(data)
    for chunk_start in range(0, len(valid_indices), _CHUNK_SIZE):
        chunk_indices = valid_indices[chunk_start : chunk_start + _CHUNK_SIZE]
        begins = starts[chunk_indices]
        counts = window_counts[chunk_indices]
        row_indices = text_indices[chunk_indices]
        spans = zip(
            begins.tolist(), (begins + counts + width - 1).tolist(), strict=True
        )
        origins = batch["origin"].take(row_indices)
        columns = {
            "key": batch["key"].take(row_indices),
            "origin": origins,
            "start": (begins - offsets[row_indices] + origins.to_numpy()).astype(
                np.int32
            ),
            "windows": counts.astype(np.int32),
            "anchor": anchors[chunk_indices].view(np.int64),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(view[begin:end]) for begin, end in spans],
                pa.binary(),
            ),
        }
        yield pa.record_batch(columns)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its overlapping halves."""
    hashes, current_length = data.astype(np.uint64), 1
    while current_length < length:
        step = min(current_length, length - current_length)
        combined = hashes[:-step] * np.uint64(
            (_HASH_MULTIPLIER * (2 * current_length + 1)) % 2**64
        )
        combined += hashes[step:]
        hashes = combined
        current_length = current_length + step
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length = current_length + step
    return values

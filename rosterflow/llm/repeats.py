"""Suffix-array deduplication: remove every byte covered by a long substring that occurs more than once.

A *window* is a substring of the minimum match length. A global suffix array isn't needed, because only suffixes that
share a prefix of that length matter, and those have the same anchor (see ``segments``):

1. Split texts into segments. An anchor that occurs once has no repeated window, which prunes most of the corpus.
2. Deduplicate identical segments and keep a count, so that a million copies cost no more than two.
3. Partition segments by anchor into groups of bounded size, and split each group into shards. Sort each shard's
   suffixes once to build its Burrows-Wheeler transform (BWT).
4. Merge each group's BWTs by refining their interleave. Windows in the same block of the merged order are repeats.

A hot anchor has too many distinct segments for one group, e.g. at the boundary of a passage shared by a third of all
documents. Its segments are split again with longer anchors, up to the window length, so no repeats are missed.

Repeated word passages are found with the same steps, after encoding each word as a fixed-length code.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
    hash_words,
)
from rosterflow.llm.burrows_wheeler import TransformMerge, Transform
from rosterflow.llm.rows import document_key, text_or_empty
from rosterflow.llm.segments import SEGMENT_SCHEMA, cut_segments
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.storage import materialize

_SHARDS_PER_GROUP = 2
_CODE_BYTES = 8
_TRANSFORM_SCHEMA = "group long, last binary, segments array<struct<key: binary, start: int, windows: int, head: long>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    group_bytes: int = 128 << 10,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` bytes and their decoded ``text``.

    A byte of the UTF-8 text is removed if it is in a substring of length ``min_bytes`` that also starts at another
    position in any document, including the same one. All occurrences are removed, and substrings never cross documents.
    ``spans`` are the maximal removed ranges ``[begin, end)``. In ``text``, a partially removed character becomes U+FFFD.

    A passage of many words can still be shorter than ``min_bytes``. If ``min_words`` is set, a second search adds
    ``passages``: the maximal ranges of 0-based input word indices covered by a repeated sequence of ``min_words`` words.
    All ASCII whitespace is treated as the same delimiter. Passages don't affect which bytes are removed.

    Null, empty and shorter texts have nothing removed. A duplicate row counts as another occurrence of its text. Rows
    with null ids are kept, and extra columns are ignored. ``group_bytes`` sizes each merge and never affects the result.
    """
    texts = docs.select(
        document_key().alias("key"),
        "doc_id",
        text_or_empty().cast("binary").alias("data"),
    )
    runs = _find_repeated_windows(
        texts.select("key", F.lit(0).alias("origin"), "data"), min_bytes, group_bytes
    )
    spans_df = _compute_covered_spans(runs, min_bytes, "spans")
    if min_words is not None:
        passages_df = _compute_covered_spans(
            _find_repeated_word_windows(texts, min_words, group_bytes),
            min_words,
            "passages",
        )
        spans_df = spans_df.join(passages_df, "key", "full")
    span_columns = {
        name: F.coalesce(name, F.array()) for name in spans_df.drop("key").columns
    }

    annotated_df = LookupTable(materialize(spans_df, "spans"), ["key"]).join(texts)
    annotated_df = annotated_df.withColumns(
        {**span_columns, "n_bytes": F.octet_length("data")}
    )
    deduplicated_df = annotated_df.select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        *span_columns,
        _remove_spans(F.col("spans")).alias("kept")
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _compute_covered_spans(runs: DataFrame, width: int, output_col: str) -> DataFrame:
    """Aggregate the window runs of each ``key`` into the maximal spans they cover, stored in ``output_col``."""
    span = F.struct(
        F.col("start").alias("begin"),
        (F.col("start") + F.col("windows") + width - 1).alias("end"),
    )
    grouped_df = runs.groupBy("key").agg(F.collect_set(span).alias("runs"))
    normalized_df = grouped_df.select(
        "key", _normalize_nested_runs(F.col("runs")).alias("runs")
    )
    return normalized_df.select(
        "key", _merge_overlapping_runs(F.col("runs")).alias(output_col)
    )


def _normalize_nested_runs(runs: Column) -> Column:
    """Return runs that cover the same bytes with ascending begin and end offsets, even if the input runs are nested.

    A byte's coverage depends only on how many runs begin and end before it, so the offsets can be sorted independently.
    """
    begins = F.sort_array(runs["begin"])
    ends = F.sort_array(runs["end"])
    return F.zip_with(
        begins,
        ends,
        lambda begin, end: F.struct(begin.alias("begin"), end.alias("end")),
    )


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. Begin and end offsets must both be in ascending order."""
    opening_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run["begin"] > F.get(runs, i - 1)["end"])
    )
    closing_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1)
        | (run["end"] < F.get(runs, i + 1)["begin"]),
    )
    return F.zip_with(
        opening_runs,
        closing_runs,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of ``data`` with the given spans removed."""
    begins = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["begin"], F.col("n_bytes"))
    gaps = F.zip_with(
        begins,
        ends,
        lambda begin, end: F.substring("data", begin + 1, end - begin).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_repeated_word_windows(
    texts: DataFrame, width: int, group_bytes: int
) -> DataFrame:
    """Find runs of repeated windows of ``width`` words, ignoring windows that aren't aligned to a word code."""
    encoded_df = map_batches(
        texts.select("key", "data"), _code_words, "key binary, data binary"
    )
    runs = _find_repeated_windows(
        encoded_df.withColumn("origin", F.lit(0)), width * _CODE_BYTES, group_bytes
    )
    start_word = F.ceil(F.col("start") / _CODE_BYTES).cast("int")
    end_word = F.ceil((F.col("start") + F.col("windows")) / _CODE_BYTES).cast("int")
    return runs.select(
        "key", start_word.alias("start"), (end_word - start_word).alias("windows")
    ).where(F.col("windows") > 0)


def _code_words(batches: Batches) -> Batches:
    """Replace each ``data`` value with the concatenated hashes of its words."""
    for batch in split_batches_by_size(batches, "data"):
        words, text_indices = split_words(
            batch["data"].cast(pa.large_binary()).view(pa.large_string())
        )
        offsets = (
            lengths_to_offsets(np.bincount(text_indices, minlength=len(batch)))
            * _CODE_BYTES
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(hash_words(words))]
        codes = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
        yield pa.record_batch({"key": batch["key"], "data": codes.cast(pa.binary())})


def _find_repeated_windows(texts: DataFrame, width: int, group_bytes: int) -> DataFrame:
    """Return runs of repeated windows, each with its text ``key``, ``start`` offset and number of ``windows``."""
    run_dfs = []
    candidate_dfs = []
    candidate_bytes = 0
    slack = width // 2
    while True:
        segments = materialize(
            map_batches(texts, cut_segments, SEGMENT_SCHEMA, width=width, slack=slack),
            "segments",
        )
        shared_anchors = segments.groupBy("anchor").count().where(F.col("count") > 1)
        shared_segments = materialize(
            salted_join(
                segments, shared_anchors.select("anchor"), ["anchor"], "left_semi"
            ),
            "shared",
        )
        first_occurrence = F.min(F.struct("key", "origin", "start", "windows")).alias(
            "place"
        )
        distinct_segments = materialize(
            shared_segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"), first_occurrence
            ),
            "distinct",
        )
        duplicate_segments = salted_join(
            shared_segments,
            distinct_segments.where(F.col("copies") > 1).select("digest"),
            ["digest"],
            "left_semi",
        )
        run_dfs.append(duplicate_segments.select("key", "start", "windows"))

        candidates = materialize(
            _with_segment_bytes(
                texts,
                _find_segments_sharing_anchor(distinct_segments, width, group_bytes),
                width,
            ),
            "pieces",
        )
        bytes_by_hot_flag = dict(
            candidates.groupBy("crowded").agg(F.sum(F.col("windows") + width)).collect()
        )
        if slack == 0 or True not in bytes_by_hot_flag:
            candidate_dfs.append(candidates)
            num_groups = (
                candidate_bytes + sum(bytes_by_hot_flag.values())
            ) // group_bytes + 1
            return reduce(
                DataFrame.union,
                [
                    *run_dfs,
                    _transform_and_merge_shards(
                        reduce(DataFrame.union, candidate_dfs), num_groups, width
                    ),
                ],
            )
        candidate_dfs.append(candidates.where(~F.col("crowded")))
        candidate_bytes += bytes_by_hot_flag.get(False, 0)
        texts = candidates.where("crowded").select(
            "key", F.col("start").alias("origin"), "data"
        )
        slack = slack // 16


def _find_segments_sharing_anchor(
    distinct_segments: DataFrame, width: int, group_bytes: int
) -> DataFrame:
    """Return one occurrence of each segment that shares its anchor with another. ``crowded`` flags hot anchors."""
    is_hot = F.sum(F.col("place.windows") + width) > 4 * group_bytes
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("variants"), is_hot.alias("crowded")
    )
    candidates = salted_join(
        distinct_segments,
        anchor_stats.where(F.col("variants") > 1),
        ["anchor"],
        "inner",
    )
    return candidates.select("place.*", "anchor", "crowded")


def _with_segment_bytes(texts: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Add the bytes of each segment as ``data``."""
    segment = F.struct("start", "windows", "anchor", "crowded")
    segments_by_text = segments.groupBy("key", "origin").agg(
        F.sort_array(F.collect_list(segment)).alias("segments")
    )
    joined_df = LookupTable(
        materialize(segments_by_text, "wanted"), ["key", "origin"]
    ).join(texts, "inner")
    data = F.substring(
        "data", F.col("start") - F.col("origin") + 1, F.col("windows") + width - 1
    )
    return (
        joined_df.select("key", "origin", "data", F.inline("segments"))
        .withColumn("data", data)
        .drop("origin")
    )


def _transform_and_merge_shards(
    candidates: DataFrame, num_groups: int, width: int
) -> DataFrame:
    """Build the BWT of each shard of segments, merge the shards in each group, and return runs of repeated windows."""
    group = F.pmod(F.xxhash64("anchor"), F.lit(num_groups)).alias("group")
    shard = F.pmod(F.xxhash64("key", "start"), F.lit(_SHARDS_PER_GROUP)).alias("shard")
    segments = F.collect_set(F.struct("key", "start", "windows", "data")).alias(
        "segments"
    )
    transforms = map_batches(
        candidates.groupBy(group, shard).agg(segments),
        _transform_shards,
        _TRANSFORM_SCHEMA,
    )
    shards_by_group = transforms.groupBy("group").agg(
        F.collect_list(F.struct("last", "segments")).alias("shards")
    )
    return map_batches(
        shards_by_group,
        _merge_shards,
        "key binary, start int, windows int",
        width=width,
    )


def _transform_shards(batches: Batches) -> Batches:
    for batch in batches:
        for row_index, shard_segments in enumerate(batch["segments"]):
            key, start, windows, data = shard_segments.values.flatten()
            transform = Transform.of(data.to_pylist())
            segments = pa.StructArray.from_arrays(
                [key, start, windows, pa.array(transform.heads)],
                ["key", "start", "windows", "head"],
            )
            columns = {
                "group": batch["group"].slice(row_index, 1),
                "last": pa.array([transform.last.tobytes()]),
                "segments": pa.ListArray.from_arrays([0, len(segments)], segments),
            }
            yield pa.record_batch(columns)


def _merge_shards(batches: Batches, width: int) -> Batches:
    for batch in batches:
        for shards in batch["shards"]:
            last_columns, segments = shards.values.flatten()
            transforms = [
                Transform(
                    np.frombuffer(last_column.as_buffer(), np.uint8),
                    shard_segments.values.field("head").to_numpy(),
                )
                for last_column, shard_segments in zip(
                    last_columns, segments, strict=True
                )
            ]
            key, start, windows, _ = segments.flatten().flatten()
            merge = TransformMerge(transforms)
            blocks = merge.blocks(width)[merge.leading_rows(windows.to_numpy())]
            is_repeated = np.bincount(blocks)[blocks] > 1

            segment_ids = lengths_to_segment_ids(windows.to_numpy())[is_repeated]
            positions = concat_ranges(start.to_numpy(), windows.to_numpy())[is_repeated]
            run_starts = np.flatnonzero(
                (np.diff(segment_ids, prepend=-1) != 0)
                | (np.diff(positions, prepend=-1) != 1)
            )
            run_lengths = np.diff(run_starts, append=len(positions))
            columns = {
                "start": positions[run_starts].astype(np.int32),
                "windows": run_lengths.astype(np.int32),
            }
            yield pa.record_batch({"key": key.take(segment_ids[run_starts]), **columns})

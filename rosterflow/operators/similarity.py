"""Exact similarity self-join for strings within edit distance 2, without comparing all pairs.

Each string is split into four segments. Two edits leave at least two segments unchanged, and these appear in the
other string at nearly the same offsets (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each string is therefore
indexed in one bucket per pair of unchanged segments, and is compared only with the strings in its buckets.

Buckets can be skewed when many strings share two segments, such as a common name at one address. Oversized
buckets are split recursively on the remaining segments until they are small enough, or until the remainder is
so short that all their strings match. The cost thus scales with the number of strings and matches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.constants import nested_literal
from rosterflow.operators.joins import LookupTable
from rosterflow.storage import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 4
_EDITED_SEGMENTS = list(combinations(range(_NUM_SEGMENTS), 2))


def find_similar_pairs(
    df: DataFrame, blocking_keys: Sequence[str], column: str, max_bucket_size: int = 64
) -> DataFrame:
    """Return the unique pairs of strings that share their blocking keys and have an edit distance of 1 or 2.

    ``df`` must hold distinct, non-null values of ``blocking_keys`` and ``column``, and is scanned several times. The
    result has the ``blocking_keys`` columns, ``text_a``, ``text_b`` and ``distance``, measured in code points.
    Buckets of more than ``max_bucket_size`` strings are split, which affects performance but never the result.
    """
    # Hash the IDs and bucket keys to keep shuffled rows small. A collision can only add a candidate.
    records = df.select(
        *blocking_keys,
        F.col(column).alias("text"),
        F.xxhash64(*blocking_keys, column).alias("id"),
    )
    pairs = _find_candidate_pairs(
        records.select(
            "id",
            F.xxhash64(*blocking_keys).alias("bucket"),
            F.col("text").alias("rest"),
        ),
        max_bucket_size,
    )
    for side in "ab":
        record = F.struct(F.struct(*blocking_keys).alias("block"), "text")
        pairs = pairs.join(
            records.select(F.col("id").alias(f"id_{side}"), record.alias(side)),
            f"id_{side}",
        )

    is_canonical_order = (F.col("id_a") < F.col("id_b")) | (
        F.col("a.text") < F.col("b.text")
    )
    with_distance = pairs.where(
        is_canonical_order & (F.col("a.block") == F.col("b.block"))
    ).select(
        "a.block.*",
        F.col("a.text").alias("text_a"),
        F.col("b.text").alias("text_b"),
        F.levenshtein("a.text", "b.text", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return with_distance.where(F.col("distance") > 0)


def _find_candidate_pairs(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the distinct ``(id_a, id_b)`` pairs of matching entries.

    Each string appears on both sides of the join: on the index side as the shorter string of a pair, and on
    the probe side as the one that is longer by ``growth``.
    """
    indexed = entries.withColumn("growth", F.lit(0))
    probes = entries.withColumn(
        "growth",
        F.explode(
            F.sequence(F.lit(0), F.least(F.length("rest"), F.lit(MAX_EDIT_DISTANCE)))
        ),
    )
    matches = []
    while True:
        indexed = _split_buckets(indexed, with_shifts=False)
        probes = _split_buckets(probes, with_shifts=True)
        bucket_sizes = indexed.where(F.col("can_split")).groupBy("bucket").count()
        skewed_buckets = materialize(
            bucket_sizes.where(F.col("count") > max_bucket_size).select("bucket"),
            "crowded-buckets",
        )
        if skewed_buckets.isEmpty():
            return reduce(
                DataFrame.union, matches, _match_entries(indexed, probes)
            ).distinct()
        skew_lookup = LookupTable(skewed_buckets, ["bucket"])
        matches.append(
            _match_entries(
                skew_lookup.join(indexed, "left_anti"),
                skew_lookup.join(probes, "left_anti"),
            )
        )
        indexed = materialize(skew_lookup.join(indexed, "left_semi"), "crowded-texts")
        probes = materialize(skew_lookup.join(probes, "left_semi"), "crowded-probes")


def _split_buckets(entries: DataFrame, with_shifts: bool) -> DataFrame:
    """Explode entries by edit pattern, hashing unchanged segments into ``bucket`` and keeping edited ones as ``rest``."""
    patterns = nested_literal(
        [
            _enumerate_edit_patterns(length_diff, with_shifts)
            for length_diff in range(MAX_EDIT_DISTANCE + 1)
        ],
        "array<array<array<int>>>",
    )
    length_diff = F.col("growth")
    length = F.col("shorter_length")
    first, second, shift = (F.col("way")[i] for i in range(3))

    def segment_start(segment: Column) -> Column:
        return (length * segment / _NUM_SEGMENTS).cast("int")

    boundaries = [
        F.lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + length_diff,
        length + length_diff,
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        F.substr("rest", start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    )
    with_length = entries.withColumn("shorter_length", F.length("rest") - length_diff)
    return with_length.withColumn("way", F.explode(patterns[length_diff])).select(
        "id",
        F.xxhash64("bucket", length, first, second, prefix, middle, suffix).alias(
            "bucket"
        ),
        F.concat(first_edited, second_edited).alias("rest"),
        "growth",
        (
            boundaries[2] - boundaries[1] + boundaries[4] - boundaries[3]
            > MAX_EDIT_DISTANCE
        ).alias("can_split"),
    )


def _enumerate_edit_patterns(
    length_diff: int, with_shifts: bool
) -> list[tuple[int, int, int]]:
    """List the ``(first, second, shift)`` patterns by which two edits can lengthen a string by ``length_diff``.

    ``first`` and ``second`` are the edited segments, and the text between them is offset by ``shift``. Two
    edits in one segment are covered by pairing it with an adjacent segment.
    """
    shifts = [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
    return [
        (first, second, shift)
        for first, second in _EDITED_SEGMENTS
        for shift in (shifts if with_shifts and second > first + 1 else [0])
    ]


def _match_entries(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Join entries on ``bucket`` and return the ID pairs whose ``rest`` values differ by one or two edits."""
    left = indexed.select(
        "bucket", F.col("id").alias("id_a"), F.col("rest").alias("rest_a")
    )
    right = probes.select(
        "bucket", "growth", F.col("id").alias("id_b"), F.col("rest").alias("rest_b")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode fan-out, so it would broadcast too much data.
    candidates = left.hint("merge").join(right, "bucket")
    # Equal-length strings match in both directions, so keep only one ordering.
    is_canonical_order = (F.col("growth") > 0) | (F.col("id_a") <= F.col("id_b"))
    matches = candidates.where(
        is_canonical_order & (F.levenshtein("rest_a", "rest_b", MAX_EDIT_DISTANCE) > 0)
    )
    return matches.select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")
    )

"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations (see ``prefixes``).

Documents with identical shingle sets form an equivalence *class*, represented by one node. Classes that share a
signature form a *bucket*, and only classes sharing a bucket can match. Candidate pairs are verified on their full sets.

Clustering near-duplicates does not require every matching pair. Bucket members are first verified against one pivot,
which connects a cluster of any size in linear time. Only pairs that still span different components are then verified
individually, so no edge between two components is missed.
"""

import math
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.batches import Batches, split_batches_by_size, map_batches
from rosterflow.llm.prefixes import (
    SimilarityRule,
    get_counter_indices,
    compute_frequency_levels,
    compute_signatures,
    build_token_sets,
)
from rosterflow.llm.rows import row_key, text_or_empty
from rosterflow.operators.components import connected_components
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.storage import materialize

# Counters are shuffled and summed in pages of this size.
_COUNTERS_PER_PAGE = 1 << 14
# Large buckets are compared in tiles of roughly this many members per side.
_TILE = 1024
# At or below this many remaining pairs per posting, direct comparison is cheaper than another pivot pass.
_PAIRS_PER_POSTING = 256
# Approximate limit on the shingles held in memory while verifying one grid cell.
_CELL_SHINGLES = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized corpus index for finding near-duplicate clusters or all matching pairs.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle size yields one shingle.
    Null or blank text has an empty set and matches nothing. Identical rows are treated like any other duplicates.
    Rows with a null ``doc_id`` are included, but a cluster's ID is null only if it has no other ID. Extra columns are
    ignored.
    """

    rule: SimilarityRule
    members: DataFrame
    classes: DataFrame
    texts: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        rule: SimilarityRule = SimilarityRule(),
        counter_bits: int = 22,
    ) -> "JaccardJoin":
        """Build the index for ``docs``.

        Shingle frequencies across classes are tracked in ``2 ** counter_bits`` counters, broadcast at one byte each.
        The counts only determine shingle order: more counters reduce the candidates but never change the result.
        """
        rows = docs.select(
            row_key().alias("key"),
            F.col("doc_id").cast("long"),
            text_or_empty().alias("text"),
        )
        summaries = map_batches(
            rows,
            _describe,
            "key binary, doc_id long, n_shingles long, content binary",
            rule=rule,
        )
        members = materialize(summaries, "members")
        first_rows = (
            members.where(F.col("n_shingles") > 0)
            .groupBy("content")
            .agg(F.min(_dedup_order()).alias("first"))
        )
        nodes = first_rows.select(
            "content",
            "first.key",
            "first.doc_id",
            F.monotonically_increasing_id().alias("node"),
        )
        classes = materialize(nodes, "classes")

        representatives = LookupTable(classes.select("key", "node"), ["key"])
        texts = representatives.join(rows, "inner").select("node", "text")
        if not representatives.is_small:
            texts = materialize(texts, "texts")
        postings = _build_shared_postings(
            texts, _broadcast_frequency_levels(texts, rule, 1 << counter_bits), rule
        )
        eligible_nodes = (
            postings.groupBy("node", "required")
            .count()
            .where(F.col("count") >= F.col("required"))
        )
        candidates = LookupTable(
            materialize(eligible_nodes.select("node"), "suspects"), ["node"]
        )
        texts = materialize(
            candidates.join(texts, "left_semi").dropDuplicates(["node"]), "texts"
        )
        prefix_postings = postings.where(
            100 * F.col("reach").cast("long")
            >= rule.min_percent * F.col("size").cast("long")
        )
        return cls(
            rule,
            members,
            classes,
            texts,
            candidates.join(prefix_postings.drop("required"), "left_semi"),
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

        The last two are the minimum ``doc_id`` in the row's connected component and equivalence class, respectively.
        """
        return self._grouped().select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            "class_id",
        )

    def links(self) -> DataFrame:
        """Return every matching pair of classes as ``doc_id`` and ``other_id``, with its ``jaccard`` similarity.

        The pair count is quadratic in a cluster's distinct near-duplicates; :meth:`groups` avoids enumerating them.
        """
        postings = _filter_unresolved_buckets(
            self.postings.withColumn("label", F.col("node"))
        )
        edges = materialize(
            self._verified(_pair_across_labels(postings, self.rule)), "links"
        )
        for endpoint in ("a", "b"):
            id_lookup = self.classes.select(
                F.col("node").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_id")
            )
            edges = salted_join(edges, id_lookup, [endpoint], "inner")
        ids = F.sort_array(F.array("a_id", "b_id"))
        return edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")

    def surplus(self) -> DataFrame:
        """Return the ``key`` of each duplicate row; ``repeats_first`` flags exact copies of the cluster's first row."""
        grouped = self._grouped().where(F.col("n_shingles") > 0)
        key_counts = grouped.groupBy(
            "key", (F.col("key") == F.col("first.key")).alias("repeats_first")
        ).count()
        return key_counts.where(~F.col("repeats_first") | (F.col("count") > 1)).drop(
            "count"
        )

    def _grouped(self) -> DataFrame:
        """Return each member with its ``class_id`` and its cluster's representative row in ``first``."""
        labelled = self.classes.join(self._labels(), "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        labelled = materialize(labelled, "labelled")
        first_rows = labelled.groupBy("label").agg(F.min(_dedup_order()).alias("first"))
        class_lookup = salted_join(labelled, first_rows, ["label"]).select(
            "content", F.col("doc_id").alias("class_id"), "first"
        )
        defaults = {
            "class_id": F.coalesce("class_id", "doc_id"),
            "first": F.coalesce("first", _dedup_order()),
        }
        return salted_join(self.members, class_lookup, ["content"]).withColumns(
            defaults
        )

    def _labels(self) -> DataFrame:
        """Return the connected-component ``label`` of each ``node`` that has at least one match."""
        postings = self.postings.withColumns(
            {"label": F.col("node"), "outside": F.lit(True)}
        )
        edge_dfs, remaining_pairs = [], math.inf

        def update_components(pairs: DataFrame) -> DataFrame:
            edge_dfs.append(materialize(self._verified(pairs), "links"))
            components = connected_components(reduce(DataFrame.union, edge_dfs))
            return materialize(
                components.select("node", F.col("component").alias("label")), "labels"
            )

        while True:
            labels = update_components(_pair_with_pivots(postings, self.rule))
            relabelled = LookupTable(labels, ["node"]).join(
                postings.select(*self.postings.columns)
            )
            postings = _filter_unresolved_buckets(
                relabelled.withColumn("label", F.coalesce("label", "node"))
            )
            prev_remaining_pairs = remaining_pairs
            num_postings, remaining_pairs = postings.select(
                F.count("*"), F.sum("outsiders")
            ).first()
            if not num_postings:
                return labels
            # Pivot passes only pay off while the remaining work is quadratic and each pass at least halves it.
            if (
                remaining_pairs <= _PAIRS_PER_POSTING * num_postings
                or 2 * remaining_pairs > prev_remaining_pairs
            ):
                return update_components(_pair_across_labels(postings, self.rule))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that meet the threshold, with their ``jaccard`` similarity.

        Pairs are hash-partitioned into a square grid by their endpoints, and each text is sent once to every cell
        that needs it. This limits replication of a high-degree node's text to one grid row and one grid column.
        """
        pairs = materialize(candidates.distinct(), "candidates")
        grid_size = (
            math.isqrt(
                (pairs.select(F.sum("shingles")).first()[0] or 0) // _CELL_SHINGLES
            )
            + 1
        )
        grid_size = max(
            grid_size,
            math.isqrt(4 * pairs.sparkSession.sparkContext.defaultParallelism),
        )
        row, column = (
            F.pmod(F.xxhash64(endpoint), F.lit(grid_size)) for endpoint in ("a", "b")
        )
        cell_nodes = pairs.select(
            (row * grid_size + column).alias("cell"),
            F.explode(F.array("a", "b")).alias("node"),
        )
        cells_by_node = LookupTable(
            cell_nodes.groupBy("node").agg(F.collect_set("cell").alias("cells")),
            ["node"],
        )
        texts = cells_by_node.join(self.texts, "inner").select(
            F.explode("cells").alias("cell"), "node", "text"
        )
        rule = self.rule

        def verify_cell(cell_pairs: pa.Table, cell_texts: pa.Table) -> pa.Table:
            return _verify_pairs(cell_pairs, cell_texts, rule)

        pairs_by_cell = pairs.select(
            (row * grid_size + column).alias("cell"), "a", "b"
        ).groupBy("cell")
        return pairs_by_cell.cogroup(texts.groupBy("cell")).applyInArrow(
            verify_cell, "a long, b long, jaccard double"
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each :class:`JaccardJoin` cluster, preserving all columns.

    Ties are broken by row hash. Rows without words match nothing and are always kept.
    """
    duplicate_keys = materialize(JaccardJoin.of(docs, rule).surplus(), "surplus")
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("document"))
    deduped = LookupTable(duplicate_keys, ["key"]).join(rows, "left_anti")
    repeated_keys = duplicate_keys.where("repeats_first")
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            LookupTable(repeated_keys, ["key"])
            .join(rows, "left_semi")
            .dropDuplicates(["key"])
        )
    return deduped.select("document.*")


def _dedup_order() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")


def _broadcast_frequency_levels(
    texts: DataFrame, rule: SimilarityRule, counters: int
) -> Broadcast:
    """Count shingles across all texts and broadcast the frequency level of each counter."""
    schema = "page int, counts binary"
    pages = map_batches(
        texts.select("text"), _count_tokens, schema, rule=rule, counters=counters
    )
    counts = np.zeros(counters, np.int64)
    for page, compressed in map_batches(
        pages.repartition("page"), _sum_pages, schema
    ).collect():
        counts[page : page + _COUNTERS_PER_PAGE] = _decompress_counts(compressed)
    return texts.sparkSession.sparkContext.broadcast(compute_frequency_levels(counts))


def _build_shared_postings(
    texts: DataFrame, levels: Broadcast, rule: SimilarityRule
) -> DataFrame:
    """Build postings (``signature``, ``node``, ``size``, ``reach``), dropping rare tokens unique to one class.

    Each posting also has ``required``, the minimum number of signatures its node must share.
    A rare token's bucket size is bounded by its counter. Combination buckets are unbounded, so they are spread across
    partitions to avoid skew.
    """
    schema = (
        "signature long, node long, size int, reach int, required int, is_rare boolean"
    )
    postings = map_batches(texts, _sign, schema, levels=levels, rule=rule)
    partition_key = F.when(F.col("is_rare"), F.col("signature")).otherwise(
        F.xxhash64("signature", "node")
    )
    bucket_window = Window.partitionBy(partition_key)
    is_shared = ~F.col("is_rare") | (
        F.min("node").over(bucket_window) < F.max("node").over(bucket_window)
    )
    shared_postings = postings.withColumn("is_shared", is_shared).where("is_shared")
    return materialize(shared_postings.drop("is_rare", "is_shared"), "postings")


def _filter_candidate_pairs(pairs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep (posting, ``other``) pairs that are not yet connected and whose overlap bound (``reach``) allows a match."""
    max_overlap = F.least("reach", "other.reach").cast("long")
    size = F.col("size").cast("long")
    other_size = F.col("other.size")
    candidates = pairs.where(
        (F.col("label") != F.col("other.label"))
        & rule.links(max_overlap, size, other_size)
    )
    endpoints = ["node", "other.node"]
    return candidates.select(
        F.least(*endpoints), F.greatest(*endpoints), size + other_size
    ).toDF("a", "b", "shingles")


def _pair_with_pivots(postings: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each member with its bucket's pivot.

    The pivot has the highest ``reach / size`` among the members outside the bucket's largest component.
    """
    pivot = F.struct(
        (1 - F.col("reach") / F.col("size")).alias("own_share"),
        "node",
        "size",
        "reach",
        "label",
    )
    pivots = (
        postings.where("outside").groupBy("signature").agg(F.min(pivot).alias("other"))
    )
    return _filter_candidate_pairs(
        salted_join(postings, pivots, ["signature"], "inner"), rule
    )


def _filter_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Materialize the postings of buckets that contain more than one label.

    Adds ``members`` (bucket size), ``outsiders`` (number of members without the bucket's most frequent label) and
    ``outside`` (whether this posting is one of them).
    """
    label_counts = postings.groupBy("signature", "label").count()
    buckets = label_counts.groupBy("signature").agg(
        F.sum("count").alias("members"),
        F.max(F.struct("count", "label")).alias("largest"),
    )
    buckets = buckets.withColumn(
        "outsiders", F.col("members") - F.col("largest.count")
    ).where(F.col("outsiders") > 0)
    unresolved = LookupTable(materialize(buckets, "buckets"), ["signature"]).join(
        postings, "inner"
    )
    flagged = unresolved.withColumn("outside", F.col("label") != F.col("largest.label"))
    return materialize(flagged.drop("largest"), "postings")


def _pair_across_labels(postings: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each ``outside`` posting with its bucket's members, tiling the join to avoid skew from large buckets."""

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / _TILE))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count_col) / _TILE) - 1)
        )

    outside_postings = postings.where("outside").select(
        "signature",
        "node",
        "size",
        "reach",
        "label",
        assign_tile("outsiders").alias("row"),
        explode_tiles("members").alias("column"),
    )
    other = F.struct("node", "size", "reach", "label", "outside").alias("other")
    members = postings.select(
        "signature",
        other,
        explode_tiles("outsiders").alias("row"),
        assign_tile("members").alias("column"),
    )
    pairs = outside_postings.join(members, ["signature", "row", "column"])
    return _filter_candidate_pairs(
        pairs.where(~F.col("other.outside") | (F.col("node") < F.col("other.node"))),
        rule,
    )


def _describe(batches: Batches, rule: SimilarityRule) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        token_sets = build_token_sets(batch["text"], rule.shingle_words)
        sizes = pa.array(map(len, token_sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, token_sets), pa.binary())
        yield batch.drop_columns("text").append_column(
            "n_shingles", sizes
        ).append_column("content", digests)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-shuffle and compress counts. Most are small, so grouping bytes by significance improves compression."""
    return zlib.compress(
        counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_counts(content: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(content), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def _pages_to_batch(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = pa.array(map(_compress_counts, counts.values()), pa.binary())
    return pa.record_batch(
        {"page": pa.array(list(counts), pa.int32()), "counts": compressed}
    )


def _count_tokens(batches: Batches, rule: SimilarityRule, counters: int) -> Batches:
    counts = np.zeros(counters, np.int32)
    for batch in split_batches_by_size(batches, "text"):
        tokens = np.concatenate(build_token_sets(batch["text"], rule.shingle_words))
        np.add.at(counts, get_counter_indices(tokens, counters), np.int32(1))
    if counts.any():
        yield _pages_to_batch(
            {
                page: counts[page : page + _COUNTERS_PER_PAGE]
                for page in range(0, counters, _COUNTERS_PER_PAGE)
            }
        )


def _sum_pages(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, compressed in zip(
            batch["page"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            totals[page] = totals.get(page, 0) + _decompress_counts(compressed)
    yield _pages_to_batch(totals)


def _sign(batches: Batches, levels: Broadcast, rule: SimilarityRule) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        token_sets = build_token_sets(batch["text"], rule.shingle_words)
        results = [
            compute_signatures(
                tokens,
                levels.value[get_counter_indices(tokens, len(levels.value))],
                rule,
            )
            for tokens in token_sets
        ]
        signatures, overlap_bounds, rare_counts = zip(*results, strict=True)
        counts = np.array(list(map(len, signatures)))
        run_lengths = np.column_stack([rare_counts, counts - rare_counts]).ravel()
        columns = {
            "signature": np.concatenate(signatures).view(np.int64),
            "node": np.repeat(batch["node"].to_numpy(), counts),
            "size": np.repeat(list(map(len, token_sets)), counts).astype(np.int32),
            "reach": np.concatenate(overlap_bounds).astype(np.int32),
            "required": np.repeat(
                [rule.least_signatures(len(tokens)) for tokens in token_sets], counts
            ).astype(np.int32),
            "is_rare": np.repeat([True, False] * len(token_sets), run_lengths),
        }
        yield pa.record_batch(columns)


def _verify_pairs(pairs: pa.Table, texts: pa.Table, rule: SimilarityRule) -> pa.Table:
    token_sets = {}
    for batch in split_batches_by_size(texts.to_batches(), "text"):
        token_sets.update(
            zip(
                batch["node"].to_pylist(),
                build_token_sets(batch["text"], rule.shingle_words),
                strict=True,
            )
        )
    counts = np.zeros((len(pairs), 3), np.int64)
    for row, (a, b) in enumerate(
        zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)
    ):
        merged = np.sort(np.concatenate([token_sets[a], token_sets[b]]), kind="stable")
        counts[row] = (
            np.count_nonzero(merged[1:] == merged[:-1]),
            len(token_sets[a]),
            len(token_sets[b]),
        )
    overlap, size, other_size = counts.T
    scored = pairs.select(["a", "b"]).append_column(
        "jaccard", pa.array(overlap / (size + other_size - overlap))
    )
    return scored.filter(rule.links(overlap, size, other_size))

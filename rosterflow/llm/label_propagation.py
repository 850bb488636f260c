"""Balanced label propagation: partition a graph into evenly sized shards with a small edge cut.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Connected nodes are
initially grouped by the minimum hash in their neighbourhood and spread evenly across shards. In each pass, nodes
propose a move to the shard with most of their neighbours, and each shard accepts the best moves that fit its capacity.
Isolated nodes skip propagation and balance the shards at the end. The driver only ever collects one value per shard.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.rows import (
    hash_range_bucket,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.ordered import count_at_most
from rosterflow.storage import materialize

# An isolated node is used for final balancing only if this many nodes of its size fit in an average shard.
_FILLERS_PER_SHARD = 32


@dataclass(frozen=True)
class BalanceConfig:
    """Partitioning settings: shard count, imbalance tolerance and maximum number of passes.

    ``tolerance`` is the fraction by which a move may push a shard above the mean size. Shards are balanced after any
    number of passes; fewer passes only leave a larger edge cut.
    """

    shards: int = 24
    tolerance: float = 0.01
    max_passes: int = 10
    seed: int = 0


def partition_graph(
    nodes: DataFrame, edges: DataFrame, config: BalanceConfig
) -> DataFrame:
    """Assign each ``node`` to a ``shard``.

    ``nodes`` has a unique ``node`` and a positive ``size``. ``edges`` is undirected, with endpoints ``a`` and ``b``.
    Duplicate edges count once. Self-loops and edges to null or unknown nodes are ignored.
    """
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    adjacency = materialize(
        edges.where(F.col("a") != F.col("b")).select(both_directions).distinct(), "arcs"
    )

    def hash_column(col_name: str) -> Column:
        return F.xxhash64(F.lit(config.seed), col_name)

    min_hash = F.min(F.least(hash_column("node"), hash_column("neighbour")))
    node_stats = adjacency.groupBy("node").agg(
        min_hash.alias("centre"), F.count("*").alias("degree")
    )
    hashed_nodes = materialize(
        nodes.select("node", "size", hash_column("node").alias("draw")).join(
            node_stats, "node", "left"
        ),
        "nodes",
    )
    total_size = hashed_nodes.select(F.sum("size")).first()[0] or 0
    is_filler = F.isnull("centre") & (
        F.col("size") * _FILLERS_PER_SHARD * config.shards <= total_size
    )

    initial_nodes = hashed_nodes.where(~is_filler)
    initial_size = initial_nodes.select(F.sum("size")).first()[0] or 0
    neighbourhood_hash = F.xxhash64(F.coalesce("centre", "draw"))
    num_buckets = get_shuffle_partitions(nodes)
    hash_bucket = hash_range_bucket(F.col("draw"), num_buckets)
    bucket_cols = [
        hash_range_bucket(neighbourhood_hash, num_buckets),
        F.struct(neighbourhood_hash, hash_bucket),
    ]
    labels = materialize(
        _pack_nodes(
            initial_nodes, bucket_cols, [initial_size / config.shards] * config.shards
        ),
        "labels",
    )

    capacity = math.floor(total_size / config.shards * (1 + config.tolerance))
    loads = _compute_shard_loads(labels, config.shards)
    for _ in range(config.max_passes):
        free_capacity = F.get(F.lit([capacity - load for load in loads]), "wanted")
        proposals = materialize(
            _propose_moves(adjacency, labels, free_capacity), "requests"
        )
        if proposals.isEmpty():
            break
        with_moves = labels.join(
            _accept_moves(_drop_conflicting_moves(proposals, adjacency), free_capacity),
            "node",
            "left",
        )
        labels = materialize(
            with_moves.withColumn("shard", F.coalesce("wanted", "shard")).drop(
                "wanted"
            ),
            "labels",
        )
        loads = _compute_shard_loads(labels, config.shards)

    filler_labels = _pack_nodes(
        hashed_nodes.where(is_filler),
        [hash_bucket],
        _compute_fill_amounts(loads, total_size - initial_size),
    )
    return labels.unionByName(filler_labels).select("node", "shard")


def _pack_nodes(
    nodes: DataFrame, bucket_cols: list[Column], quotas: list[float]
) -> DataFrame:
    """Range-partition nodes by cumulative size to fill each shard's quota. A node's midpoint determines its shard."""
    with_offsets = with_exclusive_prefix_sum(
        nodes, "offset", F.col("size"), [], bucket_cols, ["draw", "node"]
    )
    boundaries = F.lit([float(boundary) for boundary in accumulate(quotas)])
    shard = F.least(
        count_at_most(F.col("offset") + F.col("size") / 2, boundaries, len(quotas)),
        F.lit(len(quotas) - 1),
    )
    return with_offsets.select("node", "size", "draw", "degree", shard.alias("shard"))


def _compute_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    sizes = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(num_shards)]


def _compute_fill_amounts(loads: list[int], amount: int) -> list[float]:
    """Distribute ``amount`` across shards by water-filling, so the least loaded shards end up equal."""
    target_load = min(
        (amount + cumulative_load) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _propose_moves(
    adjacency: DataFrame, labels: DataFrame, free_capacity: Column
) -> DataFrame:
    """Propose moves to a shard (``wanted``) that fits the node and has more of its neighbours than its current one."""
    neighbours = LookupTable(
        labels.select("node", "shard", "degree").toDF("neighbour", "wanted", "crowd"),
        ["neighbour"],
    )
    grouped = neighbours.join(adjacency, "inner").groupBy("node", "wanted")
    neighbour_counts = grouped.agg(
        F.count("*").alias("count"), F.min("crowd").alias("crowd")
    ).join(labels, "node")
    is_current_shard = F.col("wanted") == F.col("shard")
    candidate = F.struct(
        "count", F.xxhash64("draw", "wanted").alias("luck"), "wanted", "crowd"
    )
    best_candidates = neighbour_counts.groupBy(*labels.columns).agg(
        F.max(
            F.when(~is_current_shard & (F.col("size") <= free_capacity), candidate)
        ).alias("best"),
        F.sum(F.when(is_current_shard, F.col("count")).otherwise(0)).alias("at_home"),
    )
    gain = F.col("best.count") - F.col("at_home")
    priority = F.struct((gain / F.col("degree")).alias("share"), "draw")
    proposals = best_candidates.where(gain > 0)
    return proposals.select(
        *labels.columns,
        "best.wanted",
        "best.crowd",
        gain.alias("gain"),
        priority.alias("urge")
    )


def _drop_conflicting_moves(proposals: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Drop a move if a neighbour in the target shard has a higher-priority move, so the two don't swap shards."""
    outgoing_moves = proposals.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("wanted"), "urge"
    )
    neighbour_moves = LookupTable(outgoing_moves, ["neighbour"]).join(
        adjacency, "inner"
    )
    max_priorities = neighbour_moves.groupBy("node", "wanted").agg(
        F.max("urge").alias("rival")
    )
    with_conflicts = proposals.join(max_priorities, ["node", "wanted"], "left")
    return with_conflicts.where(F.isnull("rival") | (F.col("urge") >= F.col("rival")))


def _accept_moves(proposals: DataFrame, free_capacity: Column) -> DataFrame:
    """Accept moves up to each shard's free capacity, in descending order of log2-bucketed gain.

    Ties favour nodes joining a low-degree neighbour. This stops the neighbours of a high-degree hub, which can't all
    fit in one shard anyway, from using up the capacity needed to co-locate small clusters.
    """
    hash_bucket = hash_range_bucket(F.col("draw"), get_shuffle_partitions(proposals))
    priority_bucket = F.struct(
        -F.floor(F.log2("gain")), F.floor(F.log2("crowd")), hash_bucket
    )
    ranked = with_exclusive_prefix_sum(
        proposals,
        "ahead",
        F.col("size"),
        ["wanted"],
        [priority_bucket],
        ["draw", "node"],
    )
    return ranked.where(F.col("ahead") + F.col("size") <= free_capacity).select(
        "node", "wanted"
    )

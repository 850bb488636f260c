"""Split a corpus into size-balanced shards that co-locate duplicates, using only built-in expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.label_propagation import BalanceConfig, partition_graph
from rosterflow.llm.rows import (
    digest,
    join_documents,
    hash_range_bucket,
    get_shuffle_partitions,
    assign_row_ids,
    with_exclusive_prefix_sum,
    text_or_empty,
)
from rosterflow.operators.joins import salted_join
from rosterflow.storage import materialize

# Bytes needed to store a document's id, in addition to its text.
_RECORD_OVERHEAD = 8


def assign_shards(
    docs: DataFrame, config: BalanceConfig = BalanceConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are balanced by document size, which is the text's UTF-8 byte length plus 8. Documents with identical texts
    are linked, so they share a shard unless that would exceed its capacity. Slots are contiguous from 0, in a seeded
    order. Null text is treated as empty, with size 8 and checksum 0. Rows with null ids and duplicate rows each get their
    own slot, and extra columns are ignored. The result depends on the seed and the rows, not on their partitioning.
    """
    return _compute_shard_assignments(docs, config).drop("key")


def shard_documents(
    docs: DataFrame,
    config: BalanceConfig = BalanceConfig(),
    slots_per_run: int = 50_000,
) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`assign_shards`, overwriting existing columns with those names.

    Rows are repartitioned into sorted runs of consecutive slots, ready for ``write.partitionBy("shard")``.
    """
    assignments = materialize(
        _compute_shard_assignments(docs, config).select("key", "shard", "slot"),
        "places",
    )
    assigned_document = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    sharded_df = (
        join_documents(assignments, docs)
        .select(assigned_document.alias("document"))
        .select("document.*")
    )
    return sharded_df.repartition(
        "shard", F.floor(F.col("slot") / slots_per_run)
    ).sortWithinPartitions("shard", "slot")


def _compute_shard_assignments(docs: DataFrame, config: BalanceConfig) -> DataFrame:
    text_bytes = text_or_empty().cast("binary")
    size = F.octet_length(text_bytes).cast("long") + _RECORD_OVERHEAD
    nodes = assign_row_ids(
        docs,
        doc_id=F.col("doc_id"),
        size=size,
        text_crc32=F.crc32(text_bytes),
        content=digest(text_bytes),
    )
    nodes = nodes.drop("copy").withColumnRenamed("row_id", "node")

    # Link each duplicate to one representative, so a group has only as many edges as members.
    groups = nodes.groupBy("content").agg(
        F.min("node").alias("b"), F.count("*").alias("copies")
    )
    members = nodes.select("content", F.col("node").alias("a"))
    edges = salted_join(
        members, groups.where(F.col("copies") > 1), ["content"], "inner"
    )

    assignments = materialize(
        nodes.drop("content").join(partition_graph(nodes, edges, config), "node"),
        "placed",
    )
    hashed_df = assignments.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "shard", "node")
    )
    bucket = hash_range_bucket(
        F.col("draw"), 8 * get_shuffle_partitions(nodes) // config.shards + 1
    )
    slots_df = with_exclusive_prefix_sum(
        hashed_df, "slot", F.lit(1), ["shard"], [bucket], ["draw", "node"]
    )
    return slots_df.select("key", "doc_id", "size", "text_crc32", "shard", "slot")

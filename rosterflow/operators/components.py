"""Compute connected components by iterative graph contraction.

Each iteration maps every node to the node with the lowest random priority within two hops, then rebuilds
the graph on those targets (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). A star collapses in one iteration and a path shrinks to about a third, so the
iteration count is logarithmic in the longest path and each iteration processes a smaller graph. Once
the remaining edge count is small enough, the rest is solved in a single task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import salted_join
from rosterflow.schemas import make_struct
from rosterflow.storage import materialize

# Maximum number of edges solved in a single task, regardless of configuration or graph size.
MOST_EDGES_IN_A_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges ``a``-``b``, ignoring self-loops.

    Returns each ``node`` with its ``component`` (the smallest node ID in it) and the component's ``size``.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")).select("a", "b"), "edges")
    mappings = []
    while edges.count() > MOST_EDGES_IN_A_TASK:
        mappings.append(
            materialize(_find_contraction_targets(edges, seed=len(mappings)), "moves")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    node_type = edges.schema["a"].dataType
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _make_local_solver(), make_struct(node=node_type, target=node_type)
        ),
        "labels",
    )
    for mapping in reversed(mappings):
        propagated = salted_join(mapping, labels.toDF("target", "final"), ["target"])
        labels = materialize(
            propagated.select("node", F.coalesce("final", "target").alias("target")),
            "labels",
        )

    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(labels, components, ["target"], "inner").select(
        "node", "component", "size"
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-priority ``target`` within two hops."""

    def priority_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("priority"), F.col(column).alias("id")
        )

    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    one_hop = directed_edges.groupBy(F.col("node").alias("neighbour")).agg(
        F.min(F.least(priority_key("node"), priority_key("neighbour"))).alias("best")
    )
    two_hop = salted_join(directed_edges, one_hop, ["neighbour"], "inner")
    return two_hop.groupBy("node").agg(F.min("best")["id"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its contraction target, then drop self-loops and duplicate edges."""
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = salted_join(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
            sample=edges,
        )
    contracted = remapped.where(F.col("new_a") != F.col("new_b"))
    return contracted.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def _make_local_solver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that assigns the same target to all connected nodes.

    The function is a closure so that it is serialized to executors by value.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [batch.columns for batch in batches]
        if not columns:
            return
        endpoints = pa.concat_arrays(
            [a for a, _ in columns] + [b for _, b in columns]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "target": endpoints.dictionary.take(root)}
        )

    return label_components

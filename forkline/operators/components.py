"""Connected components by iterative graph contraction.

In each iteration, every task finds the components within its partition of the edges and picks a root
for each. If tasks assign different roots to the same node, those roots are connected, and these
connections become the edges of the next iteration. Roots are chosen by a hash that is reseeded on every
iteration, so the graph shrinks geometrically for any topology, including long chains. No task
has to hold an entire component or all edges of a node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

BATCHES_PER_BLOCK = 200


def link_by_shared_key(
    memberships: DataFrame, node_col: str, keys: list[str]
) -> DataFrame:
    """Connect nodes that share a key, using one edge per member rather than one per pair."""
    groups = memberships.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_last")
    )
    multi_node_groups = groups.where("b <> _last").drop("_last")
    edges = lookup(memberships, multi_node_groups, keys).select(
        F.col(node_col).alias("a"), "b"
    )
    return edges.where("a <> b").distinct()


def with_component_aggregates(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    *,
    join: Callable[..., DataFrame] = lookup,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates to each row of `nodes`, computed over all rows in its connected component.

    `edges` has two columns of non-null integer or string node IDs. An isolated node forms
    its own component. `join` must be `lookup` or a variant of it.
    """
    roots = _find_component_roots(edges.toDF("a", "b"), join).toDF(node_col, "_root")
    nodes_with_roots = join(nodes, roots, node_col, "left").withColumn(
        "_root", F.coalesce("_root", node_col)
    )
    members = materialize(nodes_with_roots)
    component_aggregates = members.groupBy("_root").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join(members, component_aggregates, "_root").drop("_root")


def _find_component_roots(
    edges: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    schema = edges.toDF("node", "root").schema
    root_mappings = []
    for seed in count():
        rebalanced_edges = edges.hint("rebalance", "b")
        local_roots = materialize(
            rebalanced_edges.mapInArrow(partial(_elect_roots, seed=seed), schema)
        )
        candidate_roots = local_roots.groupBy("node").agg(
            F.min("root").alias("b"), F.max("root").alias("rival")
        )
        root_mappings.append(candidate_roots.selectExpr("node", "b AS root"))
        conflicts = candidate_roots.where("b <> rival")
        if conflicts.isEmpty():
            break
        contracted_edges = join(local_roots, conflicts, "node").selectExpr(
            "root AS a", "b"
        )
        edges = contracted_edges.where("a <> b").distinct()

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = join(mapping, roots.toDF("root", "final"), "root", "left")
        roots = materialize(
            resolved.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def _elect_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for block in batched(batches, BATCHES_PER_BLOCK):
        endpoints = pa.concat_arrays([batch[side] for side in "ab" for batch in block])
        encoded = endpoints.dictionary_encode()
        hashes = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False))
        priority_order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
        nodes = encoded.dictionary.take(priority_order)
        src, dst = np.argsort(priority_order)[encoded.indices.to_numpy()].reshape(2, -1)
        roots = nodes.take(_label_components(src, dst, len(nodes)))
        yield pa.RecordBatch.from_arrays([nodes, roots], ["node", "root"])


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to `num_nodes - 1` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels

"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from mirqam.operators.skew import join_skewed
from mirqam.sources.scratch import materialize

_MAX_EDGES_IN_MEMORY = 1 << 20


class DisjointSets:
    """Vectorised union-find over ``range(size)``. Each set's root is its smallest element."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, items: np.ndarray) -> np.ndarray:
        """Return the root of each item."""
        while True:
            parents = self._parent[items]
            grandparents = self._parent[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parent[items] = grandparents

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of corresponding items in ``left`` and ``right``."""
        while len(left):
            left, right = self.find(left), self.find(right)
            disjoint = left != right
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            np.minimum.at(self._parent, left, right)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, ``first_node`` and ``component_size`` to a materialized node table.

    Each ``node`` represents ``copies`` duplicate rows whose minimum id is ``first_id``.
    ``component_id`` is the minimum id in the component, ``first_node`` is the node with that id,
    and ``component_size`` is the component's row count. Null ids sort last.
    Isolated nodes are their own components, so they skip the aggregation and the join back.
    """
    roots = materialize(find_component_roots(edges), "roots")
    members = roots.union(roots.select("root", "root").distinct())
    nodes_with_roots = materialize(nodes.join(members, "node", "left"), "rooted-nodes")
    connected = nodes_with_roots.filter(isnotnull("root"))
    isolated = nodes_with_roots.filter(isnull("root")).selectExpr(
        "*",
        "first_id AS component_id",
        "node AS first_node",
        "copies AS component_size",
    )
    sort_key = struct(isnull("first_id"), "first_id", "node")
    components = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.min(sort_key)["node"].alias("first_node"),
        F.sum("copies").alias("component_size"),
    )
    components = materialize(components, "components")
    connected = join_skewed(connected, components, "root", weight="component_size")
    return connected.unionByName(isolated).drop("root")


def find_component_roots(
    edges: DataFrame, links_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum.

    ``edges`` has the long columns ``node`` and ``other``; direction, self-loops and duplicates are
    ignored. Each iteration hooks every node to its smallest neighbour and halves the depth of the
    resulting trees, so the iteration count is logarithmic in the length of the longest path (Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Between
    iterations, edges are merged within each partition, ``links_in_memory`` at a time. The edge
    count never grows, and no step needs all edges of a node or component in a single task.
    """
    while True:
        star_edges = edges.hint("rebalance", "node").mapInArrow(
            lambda batches: _merge_locally(batches, links_in_memory),
            "node long, other long",
        )
        star_edges = materialize(star_edges, "links")
        hooks = materialize(_compute_hooks(star_edges), "hooks")
        if hooks.dropna(subset="hook").isEmpty():
            return star_edges.groupBy("node").agg(F.min("other").alias("root"))
        edges = _apply_hooks(star_edges, hooks)


def _merge_locally(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            num_buffered += len(buffer[-1])
            if num_buffered >= limit:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so each node points directly to the smallest node in its component."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    sets = DisjointSets(len(nodes))
    sets.union(*np.split(node_indices, 2))
    roots = nodes[sets.find(np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
    )


def _compute_hooks(edges: DataFrame) -> DataFrame:
    """Return ``(end, hook, degree)`` for each node with more than one edge.

    ``hook`` is the node's smallest neighbour if it has two smaller neighbours, or a smaller and a
    larger one. It is null for nodes that have converged.
    """
    adjacency = edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("end", "beside")
    )
    min_neighbour = F.min("beside")
    hook = when(min_neighbour < least(col("end"), F.max("beside")), min_neighbour)
    nodes = adjacency.groupBy("end").agg(hook.alias("hook"), count("*").alias("degree"))
    return nodes.filter(col("degree") > 1)


def _apply_hooks(edges: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace each endpoint with its hook, keeping ``node`` if the edge connects it to its hook."""
    # Skewed join: a star's centre may have a third of all edges; a leaf has one per local merge.
    centres = hooks.toDF("other", "other_hook", "degree")
    edges = join_skewed(edges, centres, "other", weight="degree", keep_unmatched=True)
    leaves = hooks.dropna(subset="hook").drop("degree").toDF("node", "node_hook")
    edges = edges.join(leaves, "node", "left")
    node = when(col("node_hook") != col("other"), col("node_hook")).otherwise(
        col("node")
    )
    other = coalesce("other_hook", "other")
    return edges.select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )

"""Connected components by iterative graph contraction.

In each iteration, every node merges into the neighbor that ranks first in a new random order. This
removes a constant fraction of the nodes, even from a long chain, so the number of iterations is
logarithmic. Once the remaining edges fit in one slice, a single-task union-find labels them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import skew_join, get_slice_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the graph with edges ``a``-``b``.

    Returns each ``node`` with its component's minimum node id (``least``) and ``size``.
    """
    edges, metrics = materialize_measured(edges)
    n_edges = metrics["n_rows"]
    n_nodes = 2 * n_edges
    merge_history = []
    for iteration in count():
        node_labels = materialize(_merge_into_neighbors(edges, iteration))
        merge_history.append((node_labels, 2 * n_edges))
        edges, metrics = materialize_measured(
            _contract_edges(edges, node_labels, n_edges)
        )
        n_edges = metrics["n_rows"]
        if n_edges <= get_slice_rows(edges.sparkSession):
            break

    labels = _union_find(edges)
    for node_labels, max_nodes in reversed(merge_history):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = skew_join(
            node_labels, final_labels, ["label"], ["node"], "left", max_nodes
        )
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    stats = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return skew_join(labels, stats, ["label"], ["node"], n_rows=n_nodes).drop("label")


def _merge_into_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbors.

    The first iteration ranks by id, which collapses a star centered on its minimum node in one step.
    """

    def sort_key(endpoint: str) -> Column:
        order = xxhash64(endpoint, lit(iteration)) if iteration else col(endpoint)
        return struct(order.alias("order"), col(endpoint).alias("id"))

    min_key = least(sort_key("a"), sort_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_key.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("label"))


def _contract_edges(
    edges: DataFrame, node_labels: DataFrame, n_edges: int
) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        labels = node_labels.toDF(endpoint, f"label_{endpoint}")
        edges = skew_join(edges, labels, [endpoint], [other_endpoint], n_rows=n_edges)
    labels = ("label_a", "label_b")
    cross_edges = edges.where(col("label_a") != col("label_b"))
    return cross_edges.select(
        least(*labels).alias("a"), greatest(*labels).alias("b")
    ).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    """Label each node with its component. Runs in a single task, so the graph must be small."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        columns = {"node": list(parent), "label": [find_root(node) for node in parent]}
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(label_nodes, "node bigint, label bigint")

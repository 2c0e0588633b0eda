"""Distributed connected components for graphs of any size and topology.

Each task runs union-find on a bounded partition of the edges. Every node is then replaced by the
highest-priority root that any task assigned to it, and the contracted graph is processed
recursively. After the first pass, priorities are pseudorandom so that even long chains shrink by
a constant factor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from slatecraft.llm.text import splitmix64
from slatecraft.llm.workspace import MaterializeFn, count_required_parts

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    checkpoint: MaterializeFn,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Label each `node` in the materialized edges (`a`, `b`) with its `component`.

    The label is the component's minimum node id. Recursive passes may use any of its nodes.
    """
    n_partitions = count_required_parts(edges.count(), edges_per_task)
    partitions = edges.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(n_partitions))
    ).groupBy("part")
    merge = partial(_merge, depth=depth)
    local_roots = checkpoint(
        partitions.applyInArrow(
            lambda table: merge(table), "node long, root long, lot long"
        )
    )
    if n_partitions == 1:
        return local_roots.select("node", col("root").alias("component"))

    roots = checkpoint(
        local_roots.groupBy("node").agg(min_by("root", "lot").alias("root"))
    )
    contracted_edges = (
        local_roots.join(roots.toDF("node", "a"), "node")
        .join(roots.toDF("root", "b"), "root")
        .filter(col("a") != col("b"))
        .select("a", "b")
    )
    root_components = connected_components(
        checkpoint(contracted_edges.distinct()), checkpoint, edges_per_task, depth + 1
    )
    min_nodes = checkpoint(
        root_components.groupBy("component").agg(F.min("node").alias("least"))
    )
    root_labels = root_components.join(min_nodes, "component").select(
        col("node").alias("root"), "least"
    )
    component = coalesce("least", "root").alias("component")
    return checkpoint(roots.join(root_labels, "root", "left").select("node", component))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `doc_id`, defaulting to the id itself for isolated nodes."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _merge(edges: pa.Table, depth: int) -> pa.Table:
    """Map each node to its root, the connected node with the smallest priority key (`lot`)."""
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priority_keys = splitmix64(endpoints, depth).view(np.int64) if depth else endpoints
    unique_keys, first_indices, (a, b) = np.unique(
        priority_keys, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    parent = np.arange(len(unique_keys))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.table({"node": nodes, "root": nodes[parent], "lot": unique_keys[parent]})

"""Distributed connected components for graphs that may not fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from starlex.operators.rows import salted_join
from starlex.runtime import ScratchSpace

EDGES_SCHEMA = "node bigint, parent bigint"


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given undirected edges between ``src`` and ``dst``."""
    labels = np.arange(n_nodes)
    while len(src):
        src, dst = labels[src], labels[dst]
        labels_differ = src != dst
        src, dst = (
            np.minimum(src, dst)[labels_differ],
            np.maximum(src, dst)[labels_differ],
        )
        np.minimum.at(labels, dst, src)
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge (``EDGES_SCHEMA``) from each non-root id to its root, the smallest id in its component."""
    ids, nodes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[label_components(len(ids), nodes[: len(src)], nodes[len(src) :])]
    return pa.table({"node": ids[roots != ids], "parent": roots[roots != ids]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    return build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, group_edges: int = 1_000_000
) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots themselves get no row.

    Input and output both follow ``EDGES_SCHEMA``, and input edges are treated as undirected.

    Alternates two steps, following Kiveris et al. (2014). Groups of about ``group_edges`` edges are contracted to stars
    inside tasks, then pointer jumping redirects every edge to its parent's smallest parent. The first round is
    partitioned by edge and the pointer-jumping join is salted, so no task receives all edges of a high-degree node.
    """
    edges = scratch.store(edges)
    partition_cols = ["node", "parent"]
    while True:
        n_groups = max(math.ceil(edges.count() / group_edges), 1)
        group_id = pmod(xxhash64(*partition_cols), lit(n_groups))
        edges = scratch.store(
            edges.groupBy(group_id).applyInArrow(_contract_edges, EDGES_SCHEMA)
        )
        if n_groups == 1:
            return edges
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("grandparent"), count("*").alias("count")
        )
        parents = scratch.store(parents.withColumnRenamed("node", "parent"))
        joined = scratch.store(
            salted_join(edges, parents.drop("count"), "parent", "node", "left")
        )
        if (
            parents.filter("count > 1").isEmpty()
            and joined.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return edges
        scratch.release(edges, parents)
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))
        partition_cols = ["node"]


def with_component_id(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``key``, defaulting to the key itself for roots and isolated nodes."""
    parents = components.select(
        col("node").alias(key), col("parent").alias("component_id")
    )
    return df.join(parents, key, "left").withColumn(
        "component_id", coalesce("component_id", key)
    )

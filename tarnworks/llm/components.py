"""Local (single-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.operators.joins import lookup_join
from tarnworks.session import materialize_with_metrics


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union edges into ``roots`` in place, mapping each node to its component's smallest node."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, as ``root``.

    Expects edges (node, root) with root < node. Component roots have no output row. Each iteration
    links a node to its minimum neighbour's minimum neighbour and moves its other edges to those
    two, which halves path lengths (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). Adjacency lists are never collected in a single task, and each
    iteration is materialized to shared storage.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("near"))
        joined = lookup_join(
            lookup_join(edges, parents, ["node"]), parents.toDF("root", "far"), ["root"]
        )
        updated_edges = joined.selectExpr(
            "if(root = near, node, near) AS one",
            "coalesce(far, root) AS other",
            "root != near OR far IS NOT NULL AS changed",
        )
        edges, (changed,) = materialize_with_metrics(
            updated_edges.groupBy(
                F.greatest("one", "other").alias("node"),
                F.least("one", "other").alias("root"),
            ).agg(F.bool_or("changed").alias("changed")),
            F.bool_or("changed"),
        )
        edges = edges.filter("node != root").drop("changed")
        if not changed:
            return edges

"""Local and distributed connected components for clustering near-duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import skew_join


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node ID in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of ``(src, dst)`` edges between 64-bit hashes.

    Each iteration contracts the graph by replacing every node with the minimum of itself and its
    neighbours, then dropping self-loops and duplicate edges. Most near-duplicate clusters collapse
    in one iteration. Hashes are randomly ordered, so even a long chain takes only O(log n).
    """
    contractions = []
    while True:
        pairs = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
            "src", "dst"
        )
        edges, metrics = store_with_metrics(
            spill, pairs.filter("src != dst").distinct(), links=F.count("*")
        )
        if not metrics["links"]:
            break
        endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"), "src")
        leaders = spill(endpoints.groupBy("node").agg(F.min("src").alias("leader")))
        contractions.append(leaders)
        for join_key in "src", "dst":
            edges = skew_join(
                edges, leaders.withColumnRenamed("node", join_key), [join_key], "left"
            )
            edges = edges.drop(join_key).withColumnRenamed("leader", join_key)

    components = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined = skew_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return spill(components)

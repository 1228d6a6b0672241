"""Graph reachability: minimum-value propagation and approximate reach counts."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.operators.lineage import spill

_STEPS_PER_CHECKPOINT = 6
# Shortcutting pays off only on long paths, so it starts after this many checkpoints.
_CHECKPOINTS_BEFORE_SHORTCUTS = 3
# 2^11 registers give the reach estimates a standard error of 2.3%.
_REACH_SKETCH_BITS = 11
# Sketches take up to 2 KB each, so they need smaller partitions than numeric values do.
_SKETCH_PARTITION_EDGES = 250_000

Shortcut = Callable[[DataFrame, DataFrame], DataFrame]


def propagate_min(graph: Graph, values: DataFrame, shortcut: Shortcut) -> DataFrame:
    """Assign each page the minimum ``value`` among the pages that can reach it.

    Runs until convergence, propagating only from pages that changed in the previous step. Pages
    that no value reaches are omitted. ``shortcut(before, after)`` receives the values before and
    after a batch of steps, and may return lower values that propagation would eventually produce.
    """
    is_self = F.col("target") == F.col("page")
    targets = F.when(F.col("changed"), F.col("outlinks")).otherwise(F.array())
    targets = F.explode(F.concat(F.array("page"), targets)).alias("target")
    min_value = F.min("value")
    changed = ~min_value.eqNullSafe(F.min(F.when(is_self, F.col("value"))))

    state = values.withColumn("changed", F.lit(True))
    for n_checkpoints in count(1):
        previous_state = state
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                graph.attach(state)
                .select("page", "value", targets)
                .groupBy("target")
                .agg(min_value, changed)
                .toDF("page", "value", "changed")
            )
        state, metrics = graph.measure(state, changes=F.count_if("changed"))
        if not metrics["changes"]:
            return state.drop("changed")
        if n_checkpoints >= _CHECKPOINTS_BEFORE_SHORTCUTS:
            shortcut_values = shortcut(
                previous_state.drop("changed"), state.drop("changed")
            )
            updated = F.col("changed") | (F.col("lower") < F.col("value"))
            joined = state.join(shortcut_values.toDF("page", "lower"), "page")
            state = spill(
                joined.select("page", "lower", updated).toDF("page", "value", "changed")
            )


def estimate_reach(edges: DataFrame, clicks: int = 3) -> DataFrame:
    """Estimate how many pages can reach each page within ``clicks`` hops, including itself.

    Near a hub the exact sets contain most of the graph, so each page propagates a fixed-size
    HyperLogLog sketch instead (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    if clicks < 1:
        raise ValueError(f"clicks must be at least 1, not {clicks}.")
    page_and_targets = F.explode(F.concat(F.array("page"), "outlinks")).alias("page")
    with Graph(edges, max_partition_edges=_SKETCH_PARTITION_EDGES) as graph:
        state = graph.vertices.select("page", F.col("page").alias("sources"))
        sketch_agg = F.hll_sketch_agg("sources", _REACH_SKETCH_BITS)
        for _ in range(clicks):
            messages = graph.attach(state).select(page_and_targets, "sources")
            state = graph.checkpoint(
                messages.groupBy("page").agg(sketch_agg.alias("sources"))
            )
            sketch_agg = F.hll_union_agg("sources")
        estimate = F.greatest(F.hll_sketch_estimate("sources"), F.col("in_degree") + 1)
        reach = graph.vertices.join(state, "page").withColumn(
            "reach_estimate", estimate
        )
        return graph.checkpoint(reach.select("page", "in_degree", "reach_estimate"))

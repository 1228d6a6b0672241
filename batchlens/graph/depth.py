"""Click depth as a multi-source shortest-path search that prunes the graph as it runs.

Only the frontier (pages whose depth just decreased) is expanded. After 12 steps, enough to settle
most of a web graph, settled pages and their edges are pruned. In the remaining graph, each one-way
or two-way chain of degree-2 pages is contracted into weighted edges from its endpoints. Long chains
therefore need neither a full graph scan nor one step per page.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.graph.structure import (
    edge_endpoints,
    graph_vertices,
    filter_links,
    undirected_edges,
)
from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import skew_join

_STEPS_PER_CHECKPOINT = 6
_CHECKPOINTS_PER_GRAPH = 2


def click_depth(edges: DataFrame, start_pages: DataFrame) -> DataFrame:
    """Return each ``page`` with its minimum ``depth`` from any start page (null if unreachable)."""
    links = edges.select("src", "dst", F.lit(1).alias("clicks"))
    visited = start_pages.select("page", F.lit(0), F.lit(True)).toDF(
        "page", "depth", "changed"
    )
    visited = visited.distinct()
    pages = None
    settled_dfs = []
    while True:
        with Graph(links, weight="clicks") as graph:
            visited, min_frontier_depth = _expand_frontier(graph, visited)
        pages = graph_vertices(graph.edges).select("page") if pages is None else pages
        if min_frontier_depth is None:
            depths = reduce(DataFrame.unionByName, settled_dfs, visited)
            return pages.join(depths.select("page", "depth"), "page", "left")
        # Any path found later will exceed the minimum frontier depth, so these depths are final.
        is_settled = ~F.col("changed") & (F.col("depth") <= min_frontier_depth)
        settled_dfs.append(visited.filter(is_settled))
        visited = spill(visited.filter(~is_settled))
        links = filter_links(graph.edges)
        for endpoint in "dst", "src":
            links = links.join(
                settled_dfs[-1].withColumnRenamed("page", endpoint),
                endpoint,
                "left_anti",
            )
        # A visited page must remain a vertex even if all its edges were pruned.
        vertices = visited.select(F.col("page").alias("src"))
        links = _contract_chains(spill(links), visited).unionByName(
            vertices, allowMissingColumns=True
        )


def _expand_frontier(graph: Graph, visited: DataFrame) -> tuple[DataFrame, int | None]:
    """Expand the frontier for a bounded number of steps.

    Return the visited pages and the minimum frontier depth, which is None if the frontier is empty.
    """
    self_loop = F.struct(F.col("page").alias("dst"), F.lit(0).alias("clicks"))
    frontier_links = F.when(F.col("changed"), F.col("outlinks")).otherwise(F.array())
    min_depth = F.min(F.col("depth") + F.col("clicks"))
    changed = ~min_depth.eqNullSafe(F.min(F.when(F.col("clicks") == 0, F.col("depth"))))
    targets = F.inline(F.concat(F.array(self_loop), frontier_links))
    min_frontier_depth = F.min(F.when(F.col("changed"), F.col("depth")))
    for _ in range(_CHECKPOINTS_PER_GRAPH):
        for _ in range(_STEPS_PER_CHECKPOINT):
            messages = graph.attach(visited).select("depth", targets)
            visited = (
                messages.groupBy("dst")
                .agg(min_depth, changed)
                .toDF("page", "depth", "changed")
            )
        visited, metrics = graph.measure(
            visited, size=F.count_if("changed"), horizon=min_frontier_depth
        )
        if not metrics["size"]:
            return visited, None
    return visited, metrics["horizon"]


def _contract_chains(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Replace each edge leaving a chain page with a weighted edge from the head of the chain.

    A shortest path through a degree-2 page enters from one neighbour and exits to the other, so
    each such edge has at most one predecessor (``before``). Pointer jumping then finds the head of
    the chain. Pages in ``visited`` terminate a chain because paths start there.
    """
    degrees = edge_endpoints(undirected_edges(links)).groupBy("page").count()
    chain_pages = degrees.filter("count = 2").join(visited, "page", "left_anti")
    inbound_links = links.join(
        chain_pages.withColumnRenamed("page", "dst"), "dst", "left_semi"
    )
    in_neighbours = (
        inbound_links.filter("src != dst").groupBy("dst").agg(F.collect_set("src"))
    )
    predecessor = F.get(F.array_remove("entries", F.col("dst")), 0).alias("before")
    shortest_links = (
        links.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("clicks").alias("clicks"))
    )
    paths = skew_join(
        shortest_links, in_neighbours.toDF("src", "entries"), ["src"], "left"
    ).select("src", "dst", F.col("src").alias("origin"), "clicks", predecessor)
    resolved_paths = paths.limit(0)
    n_unresolved = None
    while True:
        paths, metrics = store_with_metrics(spill, paths, open=F.count("before"))
        all_paths = resolved_paths.union(paths)
        unresolved_paths = paths.filter(F.isnotnull("before"))
        resolved_paths = all_paths.filter(F.isnull("before"))
        # If this iteration resolved no paths, the remaining ones are in unreachable cycles.
        if metrics["open"] in (0, n_unresolved):
            return resolved_paths.select(F.col("origin").alias("src"), "dst", "clicks")
        n_unresolved = metrics["open"]
        predecessor_paths = all_paths.select("src", "dst", F.struct("*")).toDF(
            "before", "origin", "lead"
        )
        clicks = (F.col("lead.clicks") + F.col("clicks")).alias("clicks")
        joined = unresolved_paths.join(predecessor_paths, ["before", "origin"])
        paths = joined.select("src", "dst", "lead.origin", clicks, "lead.before")

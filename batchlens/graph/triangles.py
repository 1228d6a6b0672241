"""Exact triangle counting that avoids enumerating a hub's neighbour pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.graph.structure import (
    assign_vertex_ids,
    undirected_edges,
    join_vertex_attributes,
)
from batchlens.operators.lineage import spill
from batchlens.operators.skew import skew_join


def page_triangles(edges: DataFrame) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient, ignoring direction.

    ``clustering`` is ``n_triangles`` divided by the number of pairs among the ``n_neighbours``.

    Edges are oriented from lower to higher degree. With M edges no adjacency list is then longer
    than sqrt(2M), and a hub's is nearly empty. Each triangle is found once, by intersecting the
    lists of an edge's two endpoints (Suri and Vassilvitskii, 2011).
    """
    pairs = spill(undirected_edges(edges))
    degree = F.col("out_degree") + F.col("in_degree")
    vertices = assign_vertex_ids(pairs).select(
        "page", "id", degree.alias("n_neighbours")
    )
    endpoints = join_vertex_attributes(
        pairs, vertices.select("page", F.struct("n_neighbours", "id").alias("order"))
    )
    oriented_lists = spill(
        endpoints.select(
            F.least("src_order", "dst_order")["id"].alias("low"),
            F.greatest("src_order", "dst_order")["id"].alias("high"),
        )
        .groupBy("low")
        .agg(F.collect_list("high").alias("above"))
    )
    candidates = oriented_lists.filter(F.size("above") > 1).withColumn(
        "middle", F.explode("above")
    )
    counts = (
        skew_join(candidates, oriented_lists.toDF("middle", "above_middle"), ["middle"])
        .withColumn("high", F.explode(F.array_intersect("above", "above_middle")))
        .select(F.explode(F.array("low", "middle", "high")).alias("id"))
        .groupBy("id")
        .count()
    )
    n = F.col("n_neighbours")
    n_triangles = F.zeroifnull("count")
    return vertices.join(counts, "id", "left").select(
        "page",
        n,
        n_triangles.alias("n_triangles"),
        F.zeroifnull(F.try_divide(n_triangles, n / 2 * (n - 1))).alias("clustering"),
    )

"""HITS hub and authority scores (Kleinberg, 1999), an alternative ranking to PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.graph.structure import reverse_edges

# Normalisation preserves score ratios, so checkpoint and normalise only every few iterations.
_ITERATIONS_PER_CHECKPOINT = 3


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the HITS ``hub`` and ``authority`` scores for every ``page``.

    Hub scores start at 1. In each iteration a page's authority is the sum of the hub scores of
    pages linking to it, and its hub score is the sum of the authority scores of pages it links to.
    Each column sums to 1, or is all zeros if there are no links.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}.")
    with Graph(edges) as graph, Graph(reverse_edges(graph.edges)) as reversed_graph:
        authorities = _propagate_scores(
            graph, graph.vertices.select("page", F.lit(1.0).alias("score"))
        )
        for iteration in range(2, iterations + 1):
            if iteration % _ITERATIONS_PER_CHECKPOINT == 1:
                authorities = _normalise_scores(graph, authorities)
            authorities = _propagate_scores(
                graph, _propagate_scores(reversed_graph, authorities)
            )
        authorities = _normalise_scores(graph, authorities)
        hubs = _normalise_scores(
            reversed_graph, _propagate_scores(reversed_graph, authorities)
        )
        hubs = graph.fill(hubs.toDF("page", "hub"))
        authorities = graph.fill(authorities.toDF("page", "authority"))
        return graph.checkpoint(hubs.join(authorities, "page"))


def _propagate_scores(graph: Graph, scores: DataFrame) -> DataFrame:
    return graph.send(scores).groupBy("page").agg(F.sum("score").alias("score"))


def _normalise_scores(graph: Graph, scores: DataFrame) -> DataFrame:
    scores, metrics = graph.measure(scores, total=F.sum("score"))
    return scores.withColumn("score", F.try_divide("score", F.lit(metrics["total"])))

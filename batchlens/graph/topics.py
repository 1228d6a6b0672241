"""Topic-sensitive PageRank (Haveliwala, 2002), which teleports to each topic's seed pages."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.graph.pagerank import (
    DEFAULT_ITERATIONS,
    DEFAULT_TELEPORT,
    validate_teleport,
)


def topic_pagerank(
    edges: DataFrame,
    topics: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
    topics_per_pass: int = 16,
) -> DataFrame:
    """Return ``(topic, page, rank)`` for every page with a positive rank for a topic.

    ``topics`` lists the seed pages as ``(topic, page)``; those outside the graph are ignored. Rank
    starts uniformly on a topic's seeds, and both teleported and dangling rank return to them.
    Topics are processed in batches, with one rank column per topic.
    """
    validate_teleport(teleport)
    ranks = topics.select("topic", "page", F.lit(0.0).alias("rank")).limit(0)
    with Graph(edges) as graph:
        topic_pages = topics.select("topic", "page").dropna().distinct()
        seeds = graph.checkpoint(
            topic_pages.join(graph.vertices.select("page"), "page")
        )
        for seed_counts in _topic_batches(seeds, topics_per_pass):
            ranks = ranks.unionByName(
                _rank_topics(graph, seeds, seed_counts, iterations, teleport)
            )
    return ranks


def _topic_batches(seeds: DataFrame, batch_size: int) -> Iterator[dict[str, int]]:
    """Yield seed page counts by topic, in batches of up to ``batch_size`` topics."""
    remaining = seed_counts = seeds.groupBy("topic").count()
    while batch := dict(remaining.orderBy("topic").take(batch_size)):
        yield batch
        if len(batch) < batch_size:
            return
        remaining = seed_counts.filter(F.col("topic") > max(batch))


def _rank_topics(
    graph: Graph,
    seeds: DataFrame,
    seed_counts: dict[str, int],
    iterations: int,
    teleport: float,
) -> DataFrame:
    rank_cols = {f"rank{index}": topic for index, topic in enumerate(seed_counts)}
    seed_weights = [
        (F.count_if(F.col("topic") == topic) / seed_counts[topic]).alias(
            f"{name}_start"
        )
        for name, topic in rank_cols.items()
    ]
    start_ranks = graph.checkpoint(graph.fill(seeds.groupBy("page").agg(*seed_weights)))
    ranks = start_ranks.toDF("page", *rank_cols)
    contributions = [F.try_divide(name, "out_degree").alias(name) for name in rank_cols]
    sum_exprs = {name: F.sum(name) for name in rank_cols}
    for _ in range(iterations):
        received = (
            graph.attach(ranks)
            .select(F.explode("outlinks").alias("page"), *contributions)
            .groupBy("page")
            .agg(*sum_exprs.values())
            .toDF("page", *rank_cols)
        )
        incoming = start_ranks.join(
            received.hint("shuffle_hash"), "page", "left"
        ).fillna(0.0)
        incoming, totals = graph.measure(incoming, **sum_exprs)
        ranks = incoming.select(
            "page",
            *(
                _next_rank(name, totals[name], teleport).alias(name)
                for name in rank_cols
            ),
        )
    topic_ranks = [
        F.struct(F.lit(topic).alias("topic"), F.col(name).alias("rank"))
        for name, topic in rank_cols.items()
    ]
    return ranks.select("page", F.inline(F.array(*topic_ranks))).filter(
        F.col("rank") > 0
    )


def _next_rank(rank_col: str, total_incoming: float, teleport: float) -> Column:
    """Compute the next rank, redistributing teleported and dangling rank to the seed pages."""
    damping = 1 - teleport
    return F.col(rank_col) * damping + F.col(f"{rank_col}_start") * (
        1 - damping * total_incoming
    )

"""Mass-conserving PageRank, iterated until convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.graph.pagerank import (
    DEFAULT_TELEPORT,
    propagate_ranks,
    uniform_ranks,
    update_ranks,
)

# Iterations are planned, executed and checked for convergence in blocks of this size.
_ITERATIONS_PER_BLOCK = 6
# Extrapolate after this block, when only the ranks in closed cycles are still converging.
_EXTRAPOLATE_AFTER = 4


def converged_pagerank(
    edges: DataFrame,
    teleport: float = DEFAULT_TELEPORT,
    tolerance: float = 1e-9,
    start: DataFrame | None = None,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return ``(page, rank)`` rows, each converged to within the relative ``tolerance``.

    Pass ranks from a previous version of the graph as ``start`` to save iterations with a warm
    start. The error decays by a factor of ``1 - teleport`` per iteration, so the remaining error
    is estimated from a block's maximum change as the tail of a geometric series, then doubled as
    a safety margin.
    """
    if not 0 < teleport <= 1:
        raise ValueError(f"teleport must be above 0 and at most 1, not {teleport}.")
    decay = (1 - teleport) ** _ITERATIONS_PER_BLOCK
    with Graph(edges) as graph:
        initial_ranks = (
            uniform_ranks(graph)
            if start is None
            else _warm_start(graph, start, teleport)
        )
        ranks, dangling_mass = _normalise(graph, initial_ranks)
        history = [ranks]
        for block in range(1, max_iterations // _ITERATIONS_PER_BLOCK + 1):
            # The dangling mass scales all ranks equally, so it can stay fixed within a block.
            for _ in range(_ITERATIONS_PER_BLOCK):
                contributions = graph.fill(propagate_ranks(graph, ranks))
                ranks = update_ranks(
                    contributions, graph.n_vertices, teleport, dangling_mass
                )
            ranks, dangling_mass = _normalise(graph, ranks)
            if 2 * _max_rank_change(history[-1], ranks) * decay <= tolerance * (
                1 - decay
            ):
                return ranks
            if block == _EXTRAPOLATE_AFTER:
                ranks, dangling_mass = _normalise(
                    graph, _extrapolate(history[-2], ranks, decay**2)
                )
            history = [history[-1], ranks]
    raise RuntimeError(
        f"The ranks have not settled within {max_iterations} iterations."
    )


def _warm_start(graph: Graph, start: DataFrame, teleport: float) -> DataFrame:
    """Initialise from previous ranks, assigning new pages the minimum possible rank."""
    min_rank = F.lit(teleport / max(graph.n_vertices, 1))
    previous_ranks = graph.fill(start.select("page", "rank"))
    return previous_ranks.withColumn("rank", F.greatest("rank", min_rank))


def _normalise(graph: Graph, ranks: DataFrame) -> tuple[DataFrame, float]:
    """Checkpoint the ranks and return them normalised to sum to 1, with the dangling mass."""
    checkpointed, metrics = graph.measure(
        graph.vertices.join(ranks.hint("shuffle_hash"), "page"),
        total=F.sum("rank"),
        dangling=F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))),
    )
    total = metrics["total"] or 1.0
    return (
        checkpointed.select("page", (F.col("rank") / total).alias("rank")),
        metrics["dangling"] / total,
    )


def _max_rank_change(previous_ranks: DataFrame, ranks: DataFrame) -> float:
    relative_change = F.abs(F.try_divide("earlier", "rank") - 1)
    return (
        _join_previous_ranks(previous_ranks, ranks)
        .agg(F.max(relative_change))
        .first()[0]
        or 0.0
    )


def _extrapolate(
    previous_ranks: DataFrame, ranks: DataFrame, decay: float
) -> DataFrame:
    """Cancel the slowest-decaying error terms, from closed cycles of 2, 3, 4, 6 or 12 pages.

    These terms repeat after two blocks, scaled by exactly ``decay`` (Haveliwala et al.,
    "Computing PageRank using Power Extrapolation", 2003).
    """
    rank = (F.col("rank") - decay * F.col("earlier")) / (1 - decay)
    return _join_previous_ranks(previous_ranks, ranks).select(
        "page", rank.alias("rank")
    )


def _join_previous_ranks(previous_ranks: DataFrame, ranks: DataFrame) -> DataFrame:
    return ranks.join(
        previous_ranks.withColumnRenamed("rank", "earlier").hint("shuffle_hash"), "page"
    )

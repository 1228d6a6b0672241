"""PageRank: the steps of a single iteration and the driver loops that run them.

Ranks start at 1/N. In an iteration every page splits its rank evenly over its out-links, then gets
``teleport / N + (1 - teleport) * (incoming + dangling / N)``. Note two defaults:

* ``teleport`` is the probability of jumping to a random page. It defaults to 0.85, which gives
  links a weight of 0.15. Brin and Page (1998) give links 0.85, which is ``teleport=0.15``.
* By default rank is not conserved. The rank of dangling pages (those without out-links) is lost,
  and a page with no incoming rank is dropped from later iterations. With ``conserve=True``
  dangling rank is redistributed over all pages, every page is retained, and the ranks sum to 1.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.graph.layout import Graph
from batchlens.operators.ordering import top_k, top_k_per_group

DEFAULT_ITERATIONS = 10
DEFAULT_TELEPORT = 0.85

# Checkpoint interval for iterations that need no global aggregate from the previous iteration.
_ITERATIONS_PER_CHECKPOINT = 5


def initial_ranks(vertices: DataFrame, n: int) -> DataFrame:
    """Initialize the ``rank`` of each of the ``n`` vertices to 1/n."""
    return vertices.select("page", F.try_divide(F.lit(1.0), F.lit(n)).alias("rank"))


def join_ranks(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Join each page's ``rank`` to its ``outlinks`` and ``out_degree``."""
    return graph.attach(ranks.select("page", "rank"))


def rank_contributions(joined: DataFrame) -> DataFrame:
    """Return one row per link with the ``share`` of rank that ``page`` contributes to ``dst``."""
    share = F.try_divide("rank", "out_degree")
    return joined.select(
        "page", F.explode("outlinks").alias("dst"), share.alias("share")
    )


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """Sum the contributions into an ``incoming`` rank for each ``page`` that receives any."""
    return contributions.groupBy(F.col("dst").alias("page")).agg(
        F.sum("share").alias("incoming")
    )


def update_ranks(
    incoming: DataFrame,
    n: int,
    teleport: float = DEFAULT_TELEPORT,
    dangling_rank: float = 0.0,
) -> DataFrame:
    """Compute the new ``rank`` from ``incoming``, spreading ``dangling_rank`` over ``n`` pages."""
    validate_teleport(teleport)
    base_rank = (teleport + (1 - teleport) * dangling_rank) / max(n, 1)
    return incoming.select(
        "page", (F.col("incoming") * (1 - teleport) + base_rank).alias("rank")
    )


def dangling_mass(
    vertices: DataFrame, ranks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of ranked pages, their total rank, and the rank on dangling pages."""
    dangling_rank = F.when(F.col("out_degree") == 0, F.col("rank"))
    return (
        ranks.join(vertices, "page")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_ranked"),
            F.zeroifnull(F.sum("rank")).alias("total_rank"),
            F.zeroifnull(F.sum(dangling_rank)).alias("dangling_mass"),
        )
    )


def propagate_ranks(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Propagate ``ranks`` by one hop and sum the contributions to each page."""
    return incoming_rank(rank_contributions(join_ranks(graph, ranks)))


def conserving_iterations(
    graph: Graph, ranks: DataFrame, teleport: float
) -> Iterator[DataFrame]:
    """Yield ``ranks``, which must sum to 1, then the ranks after each rank-conserving iteration.

    Any rank not propagated along a link belongs to dangling pages, so the pass that checkpoints
    the incoming rank also gives the dangling rank.
    """
    while True:
        yield ranks
        incoming = graph.fill(propagate_ranks(graph, ranks))
        incoming, metrics = graph.measure(incoming, sent=F.sum("incoming"))
        dangling_rank = max(1 - metrics["sent"], 0.0)
        ranks = update_ranks(incoming, graph.n_vertices, teleport, dangling_rank)


def lossy_iterations(
    graph: Graph,
    ranks: DataFrame,
    teleport: float,
    store_every: int = _ITERATIONS_PER_CHECKPOINT,
) -> Iterator[DataFrame]:
    """Yield ``ranks``, then the ranks after each non-conserving iteration."""
    for iteration in count(1):
        yield ranks
        ranks = update_ranks(propagate_ranks(graph, ranks), graph.n_vertices, teleport)
        if iteration % store_every == 0:
            ranks = graph.checkpoint(ranks)


def pagerank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
    conserve: bool = False,
) -> DataFrame:
    """Return ``(page, rank)`` after a fixed number of iterations.

    Without ``conserve``, only pages at the end of a walk of ``iterations`` links remain, so a
    shallow acyclic graph returns no rows.
    """
    validate_teleport(teleport)
    with Graph(edges) as graph:
        return _ranks_after(graph, iterations, teleport, conserve)


def rank_trace(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
) -> DataFrame:
    """Trace page and rank loss without conservation, as :func:`dangling_mass` per ``round_no``.

    Round 0 is the state before the first iteration.
    """
    with Graph(edges) as graph:
        vertices = graph.checkpoint(graph.vertices)
        start_ranks = initial_ranks(vertices, graph.n_vertices)
        states = lossy_iterations(graph, start_ranks, teleport, store_every=1)
        history = _union_with_index(islice(states, iterations + 1), "round_no")
    rounds = graph.spark.range(iterations + 1).select(
        F.col("id").cast("int").alias("round_no")
    )
    totals = dangling_mass(vertices, history, by=["round_no"])
    return rounds.join(totals, "round_no", "left").fillna(0)


def teleport_sweep(
    edges: DataFrame, teleports: Sequence[float], iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(teleport, page, rank)`` for all ``teleports`` from a single rank-conserving run.

    If ``x[j]`` are the ranks after j iterations without teleporting, those after k iterations with
    teleport t are ``t * sum((1-t)^j * x[j] for j < k) + (1-t)^k * x[k]`` (Boldi, Santini and Vigna,
    "PageRank as a Function of the Damping Factor", 2005).
    """
    for teleport in teleports:
        validate_teleport(teleport)
    with Graph(edges) as graph:
        states = conserving_iterations(
            graph, graph.checkpoint(uniform_ranks(graph)), teleport=0.0
        )
        walks = _union_with_index(islice(states, iterations + 1), "length")

    def aggregate_rank(teleport: float) -> Column:
        length = F.col("length")
        stop_probability = F.when(length < iterations, teleport).otherwise(1)
        weight = F.pow(F.lit(1 - teleport), length) * stop_probability
        rank = F.sum(weight * F.col("rank"))
        return F.struct(F.lit(float(teleport)).alias("teleport"), rank.alias("rank"))

    by_page = walks.groupBy("page").agg(
        F.array(*map(aggregate_rank, teleports)).alias("settings")
    )
    return by_page.select("page", F.inline("settings")).select(
        "teleport", "page", "rank"
    )


def rank_sources(
    edges: DataFrame,
    n_pages: int = 100,
    n_sources: int = 5,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
) -> DataFrame:
    """Return the largest contributors (``src``) to each top page of a rank-conserving run."""
    with Graph(edges) as graph:
        ranks = _ranks_after(graph, iterations, teleport, conserve=True)
        top_pages = F.broadcast(top_k(ranks, "rank", "page", n_pages))
        sources = (
            rank_contributions(join_ranks(graph, ranks))
            .toDF("src", "page", "share")
            .join(top_pages, "page")
            .groupBy("page", "rank", "src")
            .agg(F.sum("share").alias("contribution"))
        )
        return graph.checkpoint(
            top_k_per_group(sources, "page", "contribution", "src", n_sources)
        )


def uniform_ranks(graph: Graph) -> DataFrame:
    """Return the uniform ranks used as the default initial state."""
    return initial_ranks(graph.vertices, graph.n_vertices)


def validate_teleport(teleport: float) -> None:
    if not 0 <= teleport <= 1:
        raise ValueError(f"teleport must be between 0 and 1, not {teleport}.")


def _ranks_after(
    graph: Graph, iterations: int, teleport: float, conserve: bool
) -> DataFrame:
    iterate = conserving_iterations if conserve else lossy_iterations
    return next(
        islice(iterate(graph, uniform_ranks(graph), teleport), iterations, None)
    )


def _union_with_index(states: Iterator[DataFrame], index_col: str) -> DataFrame:
    indexed = (
        ranks.withColumn(index_col, F.lit(index)) for index, ranks in enumerate(states)
    )
    return reduce(DataFrame.unionByName, indexed)

"""Incremental jobs that persist the link graph and PageRank state between runs."""

from itertools import islice

from pyspark.sql import DataFrame

from batchlens.graph.convergence import converged_pagerank
from batchlens.graph.crawls import record_lists, record_rows
from batchlens.graph.layout import Graph
from batchlens.graph.pagerank import (
    DEFAULT_ITERATIONS,
    DEFAULT_TELEPORT,
    conserving_iterations,
    uniform_ranks,
)
from batchlens.operators.lineage import spill
from batchlens.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket_expr
from batchlens.sources.versions import VersionedFolder


def merge_crawls(
    crawls: DataFrame, table_path: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert crawled rows into a table of each page's current outlinks and return the table.

    A newer record replaces all of a page's outlinks; older or duplicate records have no effect.
    A record's rows may arrive across multiple batches, so the outlinks of every record are
    retained in ``<table_path>/records``, where each batch is merged with the earlier ones.
    """
    spark = crawls.sparkSession
    bucket_expr = hash_bucket_expr(["src"], n_buckets)
    records = KeyedTable(
        spark, f"{table_path}/records", ["src", "record_id"], bucket_expr
    )
    outlinks = spill(record_lists(crawls))
    if (
        records.exists()
        and not (existing := spill(records.matching(outlinks))).isEmpty()
    ):
        outlinks = spill(record_lists(record_rows(outlinks.unionByName(existing))))
    records.merge(outlinks, precedence=["crawled_at"])
    current = KeyedTable(spark, table_path, ["src"], bucket_expr)
    current.merge(outlinks.drop("positions"), precedence=["crawled_at", "record_id"])
    return current.read()


def resumable_pagerank(
    edges: DataFrame,
    state_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
) -> DataFrame:
    """Run mass-conserving PageRank, checkpointing each iteration and resuming from the latest.

    Partially written checkpoints are ignored. Raises ``ValueError`` if the latest checkpoint has
    a different teleport probability or graph size, or is already past ``iterations``.
    """
    checkpoints = VersionedFolder(edges.sparkSession, state_path)
    latest = checkpoints.latest()
    with Graph(edges) as graph:
        metadata = {
            "teleport": teleport,
            "n_vertices": graph.n_vertices,
            "n_links": graph.n_links,
        }
        if latest and (latest.notes != metadata or latest.number > iterations):
            raise ValueError(
                f"{state_path} holds iteration {latest.number} for {latest.notes}."
            )
        done, ranks = (
            (latest.number, checkpoints.read()) if latest else (0, uniform_ranks(graph))
        )
        remaining = islice(
            conserving_iterations(graph, ranks, teleport), 1, 1 + iterations - done
        )
        for iteration, ranks in enumerate(remaining, start=done + 1):
            with checkpoints.commit(iteration, **metadata) as checkpoint_dir:
                ranks.write.parquet(checkpoint_dir)
            checkpoints.discard_before(iteration - 1)
    return ranks


def refresh_ranks(
    edges: DataFrame, table_path: str, teleport: float = DEFAULT_TELEPORT
) -> DataFrame:
    """Run PageRank to convergence, warm-starting from the stored ranks, and publish the result.

    Returns each ``page`` with its ``old_rank`` (null for new pages) and its new ``rank``.
    """
    spark = edges.sparkSession
    rank_store = VersionedFolder(spark, table_path)
    previous = rank_store.read() if rank_store.latest() else None
    rank_store.publish(converged_pagerank(edges, teleport, start=previous))
    ranks = rank_store.read()
    old_ranks = (ranks.limit(0) if previous is None else previous).withColumnRenamed(
        "rank", "old_rank"
    )
    return ranks.join(old_ranks, "page", "left").select("page", "old_rank", "rank")

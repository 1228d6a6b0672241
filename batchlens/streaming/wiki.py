"""Streams over live crawl records and wiki page revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.graph.pagerank import pagerank
from batchlens.operators.lineage import spill
from batchlens.operators.links import (
    drop_self_links,
    explode_outlinks,
    extract_outlinks,
)
from batchlens.operators.ordering import deduplicate_by_key, top_k
from batchlens.operators.pages import parse_articles
from batchlens.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket_expr
from batchlens.sources.tables import ensure_min_partitions
from batchlens.sources.versions import VersionedFolder
from batchlens.streaming.plumbing import (
    current_batch_id,
    for_each_batch,
    upsert_stream_to_table,
)

_REVISION = ["saved_at", "line_id"]


def stream_inlink_counts(
    crawls: DataFrame,
    output_path: str,
    until_caught_up: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of each page's distinct inlink count and the date an inlink was last seen.

    State is keyed by ``(src, dst)``, which avoids skew by spreading a popular target over all tasks.
    An aggregation is used instead of ``dropDuplicates`` so that duplicates are combined before the
    shuffle and still update ``last_seen``. A pair is new if it has appeared under only one batch id.
    """
    pairs = (
        drop_self_links(crawls)
        .withColumn("batch", current_batch_id())
        .groupBy("src", "dst")
        .agg(
            (F.min("batch") == F.max("batch")).alias("is_new"),
            F.max("crawled_at").cast("date").alias("last_seen"),
        )
    )
    return upsert_stream_to_table(
        pairs, ["page"], output_path, until_caught_up, _add_to_counts, buckets
    )


def stream_top_pages(
    lines: DataFrame,
    output_path: str,
    until_caught_up: bool = False,
    k: int = 100,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Republish the top ``k`` wiki pages by mass-conserving PageRank as revisions change links.

    Only each page's latest revision, by ``saved_at`` and then ``line_id``, is parsed. Its outlinks
    are stored in a table at ``<output_path>/links``. The published ranking records the version of
    that table it reflects, so a batch that changes no links skips PageRank, and a batch replayed
    after a crash completes any unfinished work.
    """
    spark = lines.sparkSession
    links_table = KeyedTable(
        spark, f"{output_path}/links", ["page"], hash_bucket_expr(["page"], buckets)
    )
    rankings = VersionedFolder(spark, output_path)

    def is_ranking_current() -> bool:
        latest = rankings.latest()
        return latest is not None and latest.notes == {
            "links": links_table.version(),
            "k": k,
        }

    def update_ranking(revisions_df: DataFrame, _: int) -> None:
        changes_df = links_table.changes(
            revisions_df.select("page", *_REVISION), _REVISION
        )
        latest_df = revisions_df.join(changes_df, ["page", "line_id"], "left_semi")
        latest_df = spill(deduplicate_by_key(latest_df, ["page"], _REVISION))
        outlinks_df = spill(extract_outlinks(ensure_min_partitions(latest_df)))
        is_graph_unchanged = (
            is_ranking_current()
            and outlinks_df.join(
                links_table.matching(outlinks_df), ["page", "outlinks"], "left_anti"
            ).isEmpty()
        )
        links_table.upsert(outlinks_df)
        if not is_ranking_current():
            top_pages_df = (
                rankings.read()
                if is_graph_unchanged
                else _get_top_ranked_pages(links_table.read(), k)
            )
            rankings.publish(top_pages_df, links=links_table.version(), k=k)

    articles_df = parse_articles(lines.select(*_REVISION, "line"), on_malformed="drop")
    return for_each_batch(articles_df, update_ranking, output_path, until_caught_up)


def _get_top_ranked_pages(outlinks_df: DataFrame, k: int) -> DataFrame:
    return top_k(
        pagerank(explode_outlinks(outlinks_df), conserve=True), "rank", "page", k
    )


def _add_to_counts(pairs: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the updated inlink count and ``last_seen`` for each target page in a batch's pairs."""
    increments_df = pairs.groupBy(F.col("dst").alias("page")).agg(
        F.count_if("is_new").alias("n_linking_pages"),
        F.max("last_seen").alias("last_seen"),
    )
    if not table.exists():
        return increments_df
    increments_df = spill(increments_df)
    return (
        table.matching(increments_df)
        .unionByName(increments_df)
        .groupBy("page")
        .agg(
            F.sum("n_linking_pages").alias("n_linking_pages"),
            F.max("last_seen").alias("last_seen"),
        )
    )

"""Queries over the structure of the crawled link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.graph import (
    communities,
    components,
    crawls,
    depth,
    reach,
    related,
    structure,
    triangles,
)
from batchlens.jobs.ranking import merge_crawls
from batchlens.models.links import suggest_links
from batchlens.operators.links import distinct_links, drop_self_links
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table, write_table


def _load_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_links")


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.page_edges(_load_crawls(spark, data_dir))


# Shared CTEs: ``vertices``, ``links`` (distinct edges per record) and ``pairs`` (distinct edges).
GRAPH_VIEWS = """
vertices AS (
    SELECT src AS page FROM wiki_links UNION SELECT dst FROM wiki_links WHERE dst IS NOT NULL
),
links AS (SELECT DISTINCT record_id, src, dst FROM wiki_links WHERE dst <> src),
pairs AS (SELECT DISTINCT src, dst FROM links)
"""


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links by crawl record and target, keeping the first occurrence."""
    return distinct_links(structure.filter_links(_load_crawls(spark, data_dir)))


FIRST_LINKS_SQL = """
SELECT record_id, src, dst, min(pos) AS pos FROM wiki_links WHERE dst IS NOT NULL GROUP BY ALL
"""


def outward_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled links, excluding self-links."""
    return drop_self_links(_load_crawls(spark, data_dir)).drop("crawled_at")


OUTWARD_LINKS_SQL = "SELECT record_id, src, dst, pos FROM wiki_links WHERE dst <> src"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page and link target with its degrees, deduplicating links per record."""
    return structure.graph_vertices(crawls.record_edges(_load_crawls(spark, data_dir)))


GRAPH_VERTICES_SQL = f"""
WITH {GRAPH_VIEWS}
SELECT page, page IN (SELECT src FROM wiki_links) AS has_record,
       (SELECT count(*) FROM links WHERE src = page) AS out_degree,
       (SELECT count(*) FROM links WHERE dst = page) AS in_degree
FROM vertices
"""


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices, links, dangling pages, orphan pages and link-only targets."""
    return structure.graph_stats(crawls.record_edges(_load_crawls(spark, data_dir)))


GRAPH_STATS_SQL = f"""
SELECT count(*) AS n_vertices, coalesce(sum(in_degree), 0)::BIGINT AS n_links,
       count(*) FILTER (out_degree = 0) AS n_dangling,
       count(*) FILTER (in_degree = 0) AS n_unlinked,
       count(*) FILTER (NOT has_record) AS n_link_only
FROM ({GRAPH_VERTICES_SQL})
"""


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's out-degree, in-degree and mutual link count."""
    return structure.page_degrees(crawls.link_rows(_load_crawls(spark, data_dir)))


PAGE_DEGREES_SQL = f"""
WITH {GRAPH_VIEWS},
mutual AS (SELECT src, dst FROM pairs INTERSECT SELECT dst, src FROM pairs)
SELECT page, page IN (SELECT src FROM wiki_links) AS has_record,
       (SELECT count(*) FROM pairs WHERE src = page) AS out_degree,
       (SELECT count(*) FROM pairs WHERE dst = page) AS in_degree,
       (SELECT count(*) FROM mutual WHERE src = page) AS n_mutual
FROM vertices
"""


def backlink_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a backlink index, with rows numbered per target for pagination."""
    backlinks_df = crawls.backlinks(_load_crawls(spark, data_dir))
    return write_table(backlinks_df, output or new_scratch_path(spark, "backlinks"))


BACKLINK_INDEX_SQL = """
SELECT dst, src, row_number() OVER (PARTITION BY dst ORDER BY src) AS place,
       count(*) OVER (PARTITION BY dst) AS n_backlinks, min(crawled_at)::DATE AS first_seen
FROM wiki_links
WHERE dst <> src
GROUP BY dst, src
"""


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed between consecutive crawls of each page."""
    return crawls.link_changes(_load_crawls(spark, data_dir))


LINK_CHANGES_SQL = f"""
WITH {GRAPH_VIEWS},
steps AS (
    SELECT src, record_id,
           lag(record_id) OVER (PARTITION BY src ORDER BY max(crawled_at), record_id) AS previous
    FROM wiki_links
    GROUP BY src, record_id
    QUALIFY previous IS NOT NULL
),
later AS (SELECT src, record_id, dst FROM steps JOIN links USING (src, record_id)),
earlier AS (
    SELECT steps.src, steps.record_id, dst
    FROM steps JOIN links ON links.src = steps.src AND links.record_id = previous
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def wiki_links_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Write each page's outlinks as of ``cutoff``, then upsert the remaining crawls."""
    crawls_df = _load_crawls(spark, data_dir)
    is_before_cutoff = F.coalesce(F.col("crawled_at") < cutoff, F.lit(False))
    table_path = output or new_scratch_path(spark, "current_links")
    merge_crawls(crawls_df.filter(is_before_cutoff), table_path)
    return merge_crawls(crawls_df.filter(~is_before_cutoff), table_path).drop(
        "crawled_at"
    )


WIKI_LINKS_UPSERT_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (src) src, record_id FROM wiki_links ORDER BY crawled_at DESC, record_id DESC
)
SELECT src, record_id, coalesce(list(dst ORDER BY pos) FILTER (dst <> src), []) AS outlinks
FROM (SELECT src, record_id, dst, min(pos) AS pos FROM wiki_links GROUP BY ALL)
JOIN latest USING (src, record_id)
GROUP BY src, record_id
"""


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs co-cited by at least three pages, with their Jaccard similarity."""
    return related.related_pages(_load_edges(spark, data_dir))


RELATED_PAGES_SQL = f"""
WITH {GRAPH_VIEWS},
sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM pairs)
SELECT a.dst AS page_a, b.dst AS page_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.n, b.n
HAVING count(*) >= 3
"""


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return triangles.page_triangles(crawls.link_rows(_load_crawls(spark, data_dir)))


PAGE_TRIANGLES_SQL = f"""
WITH {GRAPH_VIEWS},
sides AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM pairs),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS corner
    FROM sides x JOIN sides y ON y.a = x.b JOIN sides z ON z.a = x.a AND z.b = y.b
),
counted AS (
    SELECT page,
           (SELECT count(*) FROM (SELECT unnest([a, b]) AS tip FROM sides) WHERE tip = page) AS n,
           (SELECT count(*) FROM corners WHERE corner = page) AS n_triangles
    FROM vertices
)
SELECT page, n AS n_neighbours, n_triangles,
       CASE WHEN n < 2 THEN 0 ELSE 2 * n_triangles / (n * (n - 1)) END AS clustering
FROM counted
"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components to identify isolated groups of pages."""
    return components.connected_components(_load_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and identify rank sinks."""
    return components.strong_components(_load_edges(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the front page; null if unreachable."""
    seeds_df = read_table(spark, data_dir, "wiki_topics").filter(
        F.col("topic") == "front"
    )
    return depth.click_depth(_load_edges(spark, data_dir), seeds_df)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within three hops."""
    return reach.estimate_reach(_load_edges(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked pages."""
    return communities.link_communities(crawls.link_rows(_load_crawls(spark, data_dir)))


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten new links per page, based on pages about the same topic."""
    return suggest_links(_load_edges(spark, data_dir))

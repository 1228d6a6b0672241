"""Queries that parse HTML from the wiki dump and web pages. Malformed dump lines are dropped."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.graph import structure
from batchlens.jobs.wiki import build_search_index
from batchlens.operators import links, pages
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table, ensure_min_partitions, write_table


def wiki_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the page name and HTML of each article in the dump."""
    lines_df = read_table(spark, data_dir, "wiki_dump").select("line_id", "line")
    return ensure_min_partitions(pages.parse_articles(lines_df, on_malformed="drop"))


WIKI_ARTICLES_SQL = """
SELECT line_id, split_part(line, ':', 1) AS page, substr(line, instr(line, ':') + 1) AS html
FROM wiki_dump
WHERE regexp_matches(line, '^[^:~]+:')
"""


def page_markup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each article for malformed markup that would make a strict parser miss links."""
    return pages.check_markup(wiki_articles(spark, data_dir))


def body_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all hrefs from the article bodies, in document order."""
    return links.extract_hrefs(wiki_articles(spark, data_dir))


def decoded_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each href in the article bodies with its URL-decoded form."""
    return links.decode_hrefs(body_hrefs(spark, data_dir))


def article_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hrefs that point to an article, with the target page name."""
    return links.link_targets(decoded_hrefs(spark, data_dir))


def href_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct href with its decoded form and target page, if any."""
    return links.audit_hrefs(wiki_articles(spark, data_dir))


def nav_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hrefs from the ``nav`` elements of web pages, in document order."""
    pages_df = ensure_min_partitions(read_table(spark, data_dir, "pages"))
    return links.extract_hrefs(pages_df, tag="nav", element_id=None)


def wiki_link_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge list extracted from the article bodies."""
    edges_df = structure.filter_links(_load_edges(spark, data_dir)).select(
        "line_id", "src", "dst", "pos"
    )
    return write_table(edges_df, output or new_scratch_path(spark, "links"))


def wiki_adjacency(
    spark: SparkSession, data_dir: str, slice_links: int = 10_000
) -> DataFrame:
    """Build the adjacency list in numbered slices, including dangling and link-only pages."""
    return structure.adjacency_slices(
        _load_edges(spark, data_dir), "line_id", slice_links
    )


def stored_adjacency_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the adjacency list in slices of 100 links to bound the row size."""
    slices_df = wiki_adjacency(spark, data_dir, slice_links=100)
    return write_table(slices_df, output or new_scratch_path(spark, "slices"))


def stored_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the adjacency list, with one row per vertex, for downstream ranking jobs."""
    adjacency_df = structure.adjacency_list(
        links.extract_outlinks(wiki_articles(spark, data_dir)), "line_id"
    )
    return write_table(adjacency_df, output or new_scratch_path(spark, "adjacency"))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets missing from the dump and count the articles that link to each."""
    return structure.wanted_pages(_load_edges(spark, data_dir))


def anchor_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anchor texts that other articles use to link to each page."""
    return links.count_anchor_texts(wiki_articles(spark, data_dir))


def wiki_body_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the article bodies, excluding markup and navigation."""
    return pages.count_body_words(wiki_articles(spark, data_dir))


def ranked_word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index mapping each word to the ten top-ranked articles containing it."""
    table_path = output or new_scratch_path(spark, "index")
    return build_search_index(wiki_articles(spark, data_dir), table_path)


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.explode_outlinks(
        links.extract_outlinks(wiki_articles(spark, data_dir))
    )

"""Jobs that process a wiki dump of ``name:html`` lines. All of them tolerate malformed HTML."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.graph.pagerank import DEFAULT_ITERATIONS, DEFAULT_TELEPORT, pagerank
from batchlens.operators.links import explode_outlinks, extract_outlinks
from batchlens.operators.malformed import OnMalformed
from batchlens.operators.ordering import top_k, top_k_per_group
from batchlens.operators.pages import filter_page_names, count_words_per_page
from batchlens.operators.skew import skew_join
from batchlens.sources.files import require_path_absent
from batchlens.sources.tables import ensure_min_partitions, write_table
from batchlens.sources.text import read_pages
from batchlens.sources.tuples import write_tuples


def top_pages_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 100,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
    conserve: bool = False,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Run PageRank on a wiki dump and write the top ``k`` pages as ``(page,rank)`` lines.

    Output is sorted by descending rank. See :mod:`batchlens.graph.pagerank` for the parameters.
    """
    require_path_absent(spark, output_path)
    pages = ensure_min_partitions(
        filter_page_names(read_pages(spark, input_path, on_malformed))
    )
    ranks = pagerank(
        explode_outlinks(extract_outlinks(pages)), iterations, teleport, conserve
    )
    write_tuples(top_k(ranks, "rank", "page", k), output_path)


def load_pages_job(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Load the articles of a wiki dump, compressed or not, into a table of ``page`` and ``html``.

    Lines without a colon are skipped. Unlike gzip, bzip2 is splittable and can be read in parallel.
    """
    return write_table(
        filter_page_names(read_pages(spark, input_path, "drop")), table_path
    )


def build_search_index(
    pages: DataFrame, table_path: str, pages_per_word: int = 10
) -> DataFrame:
    """Write an inverted index of the top pages for each word, by mass-conserving PageRank."""
    require_path_absent(pages.sparkSession, table_path)
    ranks = pagerank(explode_outlinks(extract_outlinks(pages)), conserve=True)
    postings = skew_join(count_words_per_page(pages), ranks, ["page"])
    index = top_k_per_group(postings, "word", "rank", "page", pages_per_word)
    return write_table(index.select("word", "page", "count", "rank"), table_path)

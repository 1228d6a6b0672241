"""Extract page-to-page links from HTML.

Each step is available separately, with one row per link: :func:`extract_hrefs`,
:func:`decode_hrefs`, :func:`link_targets`, :func:`distinct_links` and :func:`drop_self_links`.
:func:`extract_outlinks` performs all five within each page's row, which avoids a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.evaluation import evaluate_once
from batchlens.functions.markup import (
    parse_anchor_segment,
    split_anchor_segments,
    extract_container_html,
    hrefs_of,
)
from batchlens.functions.urls import ARTICLE_LINK, decode_href, extract_link_target
from batchlens.operators.pages import BODY_ID, BODY_TAG


def extract_hrefs(
    pages: DataFrame, tag: str = BODY_TAG, element_id: str | None = BODY_ID
) -> DataFrame:
    """Explode ``html`` into one ``(pos, href)`` row per link inside a container, in document order.

    With ``element_id=None``, every ``tag`` element is a container.
    """
    hrefs = hrefs_of(extract_container_html(F.col("html"), tag, element_id))
    return pages.select("*", F.posexplode(hrefs).alias("pos", "href")).drop("html")


def decode_hrefs(links: DataFrame) -> DataFrame:
    """Add ``decoded``: the URL-decoded ``href``, or the original if it has an invalid escape."""
    return links.withColumn("decoded", decode_href(F.col("href")))


def link_targets(links: DataFrame, pattern: str = ARTICLE_LINK) -> DataFrame:
    """Keep links whose ``decoded`` href points to a page, and add the page name as ``dst``."""
    resolved = links.withColumn(
        "dst", evaluate_once(extract_link_target(F.col("decoded"), pattern))
    )
    return resolved.filter(F.col("dst") != "")


def distinct_links(edges: DataFrame, record: str = "record_id") -> DataFrame:
    """Deduplicate links within each record (one page snapshot), keeping the first per target."""
    return edges.groupBy(record, "src", "dst").agg(F.min("pos").alias("pos"))


def drop_self_links(edges: DataFrame) -> DataFrame:
    """Keep only edges that point to a different page."""
    return edges.filter(F.col("src") != F.col("dst"))


def extract_outlinks(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``outlinks``, the distinct pages that the article links to.

    Targets are ordered by first occurrence, and self-links are excluded.
    """
    hrefs = hrefs_of(extract_container_html(F.col("html"), BODY_TAG, BODY_ID))
    targets = F.array_distinct(
        F.transform(hrefs, lambda href: extract_link_target(decode_href(href)))
    )
    outlinks = F.array_remove(F.array_remove(targets, ""), F.col("page"))
    return pages.withColumn("outlinks", F.coalesce(outlinks, F.array())).drop("html")


def explode_outlinks(outlinks: DataFrame) -> DataFrame:
    """Explode ``page`` and ``outlinks`` into one ``(src, pos, dst)`` row per link.

    A page without links keeps one row with a null ``dst``, so that it is still a vertex.
    """
    return (
        outlinks.select("*", F.posexplode_outer("outlinks").alias("pos", "dst"))
        .withColumnRenamed("page", "src")
        .drop("outlinks")
    )


def audit_hrefs(pages: DataFrame) -> DataFrame:
    """Return each distinct ``href`` in the articles with its count, decoded form and target."""
    href_counts = (
        extract_hrefs(pages).groupBy("href").agg(F.count("*").alias("n_anchors"))
    )
    target = F.nullif(extract_link_target(F.col("decoded")), F.lit(""))
    return decode_hrefs(href_counts).withColumn("target", target)


def count_anchor_texts(pages: DataFrame) -> DataFrame:
    """Count links and distinct source pages per target and anchor text, excluding self-links."""

    def with_targets(part: Column) -> Column:
        targets = F.transform(
            part["hrefs"], lambda href: extract_link_target(decode_href(href))
        )
        return part.withField(
            "targets", F.array_remove(F.array_remove(targets, ""), F.col("page"))
        )

    segments = F.explode(split_anchor_segments(F.col("html"), BODY_TAG, BODY_ID)).alias(
        "stretch"
    )
    parts = evaluate_once(
        F.transform(parse_anchor_segment(F.col("stretch")), with_targets)
    ).alias("parts")
    anchor_words = F.slice("words", F.col("index") + 1, F.size("words"))
    # Build anchor text only for links with a valid target. Whole-stage codegen fuses the steps
    # from `parts` onward into one loop, so a segment's words are not copied for each of its links.
    return (
        pages.select("page", segments)
        .select("page", parts)
        .select("page", "parts.words", "parts.targets")
        .select("page", "words", F.posexplode("targets").alias("index", "own_targets"))
        .filter(F.size("own_targets") > 0)
        .select(
            "page", F.array_join(anchor_words, " ").alias("anchor_text"), "own_targets"
        )
        .select("page", "anchor_text", F.explode("own_targets").alias("dst"))
        .groupBy("dst", "anchor_text")
        .agg(F.count("*").alias("n_anchors"), F.count_distinct("page").alias("n_pages"))
    )

"""Transformations for crawler link exports with schema ``(record_id, src, dst, pos, crawled_at)``.

A record is one crawl of one page. It may contain duplicate targets and self-links. A record
without links has a single row with a null ``dst``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.links import drop_self_links
from batchlens.operators.skew import skew_join, add_row_numbers

_RECORD = ["src", "record_id"]


def link_rows(crawls: DataFrame) -> DataFrame:
    """Return edges including duplicates, for operators that do their own deduplication."""
    return crawls.select("src", _dst_unless_self_link())


def record_edges(crawls: DataFrame) -> DataFrame:
    """Return edges deduplicated within each crawl record."""
    return (
        crawls.select("record_id", "src", _dst_unless_self_link())
        .distinct()
        .drop("record_id")
    )


def page_edges(crawls: DataFrame) -> DataFrame:
    """Return edges deduplicated across all crawl records."""
    return link_rows(crawls).distinct()


def record_lists(crawls: DataFrame) -> DataFrame:
    """Collect each record's distinct ``outlinks``, ordered by their minimum ``positions``."""
    links = crawls.groupBy(*_RECORD, _dst_unless_self_link()).agg(
        F.min("pos").alias("pos"), F.max("crawled_at").alias("crawled_at")
    )
    sorted_links = F.sort_array(
        F.collect_list(F.when(F.isnotnull("dst"), F.struct("pos", "dst")))
    )
    return links.groupBy(_RECORD).agg(
        F.max("crawled_at").alias("crawled_at"),
        sorted_links["dst"].alias("outlinks"),
        sorted_links["pos"].alias("positions"),
    )


def record_rows(adjacency_lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`record_lists` back into link export rows."""
    links = F.inline_outer(F.arrays_zip("outlinks", "positions")).alias("dst", "pos")
    return adjacency_lists.select(*_RECORD, "crawled_at", links)


def link_changes(crawls: DataFrame) -> DataFrame:
    """Return the links ``added`` or ``removed`` between consecutive crawl records of each page.

    Each link counts +1 in its own record and -1 in the page's next, so unchanged links sum to zero.
    """
    records = add_row_numbers(
        _distinct_records(crawls), ["src"], ["crawled_at", "record_id"]
    )
    recrawled = records.filter(F.col("group_size") > 1).select(*_RECORD, "place")
    next_records = recrawled.select(
        "src", (F.col("place") - 1).alias("place"), F.col("record_id").alias("next_id")
    )
    links = drop_self_links(crawls).select(*_RECORD, "dst").distinct()
    recrawl_id = F.when(F.col("place") > 1, F.col("record_id"))
    deltas = F.array(
        F.struct(recrawl_id.alias("record_id"), F.lit(1).alias("vote")),
        F.struct(F.col("next_id").alias("record_id"), F.lit(-1).alias("vote")),
    )
    net_change = F.sum("vote")
    return (
        skew_join(
            links, recrawled.join(next_records, ["src", "place"], "left"), _RECORD
        )
        .select("src", "dst", F.inline(deltas))
        .filter(F.isnotnull("record_id"))
        .groupBy(*_RECORD, "dst")
        .agg(
            F.when(net_change > 0, "added")
            .when(net_change < 0, "removed")
            .alias("change_type")
        )
        .filter(F.isnotnull("change_type"))
    )


def backlinks(crawls: DataFrame) -> DataFrame:
    """Return the backlinks of each ``dst``, numbered by source name, with first-seen dates."""
    links = (
        drop_self_links(crawls)
        .groupBy("dst", "src")
        .agg(F.min("crawled_at").cast("date").alias("first_seen"))
    )
    return add_row_numbers(links, ["dst"], ["src"]).select(
        "dst", "src", "place", F.col("group_size").alias("n_backlinks"), "first_seen"
    )


def _distinct_records(crawls: DataFrame) -> DataFrame:
    return crawls.groupBy(_RECORD).agg(F.max("crawled_at").alias("crawled_at"))


def _dst_unless_self_link() -> Column:
    """Return ``dst``, or null for a self-link so the row still declares the page as a vertex."""
    return F.nullif("dst", "src").alias("dst")

"""Exact detection of page pairs with common sources, avoiding self-joins of long adjacency lists.

This is a prefix-filtered overlap join (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006):

1. Sources are ordered by out-degree, and each page excludes its top ``min_common - 1`` from its
   prefix. Sources with short lists are never excluded, as pairing is cheaper than verification.
2. A related pair must still share a source that neither page has excluded. Only these sources
   generate candidate pairs, so the longest lists generate none.
3. For each pair, take the page whose excluded sources start lower in the ordering. Every common
   source below that bound has generated the pair, and all others are among its excluded sources,
   so verifying whether those few link to the other page completes the count.

If a page has no excluded sources, candidate generation already yields exact counts for its pairs,
so they skip verification.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.graph.structure import assign_vertex_ids, join_vertex_attributes
from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.ordering import top_k_per_group
from batchlens.operators.skew import skew_join
from batchlens.session import bind_to_session, clone_session

# Approximate targets per block in candidate generation; each pair of blocks has its own join key.
# An adjacency list is considered short if it fits in one block.
_BLOCK_TARGETS = 256
# Approximate maximum number of pairs to generate and count per task; determines the task count.
_TASK_PAIRS = 1_000_000


def related_pages(edges: DataFrame, min_common: int = 3) -> DataFrame:
    """Return all pairs ``(page_a, page_b)`` with at least ``min_common`` source pages in common.

    ``edges`` must not contain duplicates. ``similarity`` is the Jaccard index: ``n_common`` divided
    by the number of pages that link to either page.
    """
    if min_common < 2:
        raise ValueError(f"min_common must be at least 2, not {min_common}.")
    edges = spill(edges)
    vertices = assign_vertex_ids(edges)
    links = spill(
        join_vertex_attributes(edges, vertices)
        .filter((F.col("src_out_degree") > 1) & (F.col("dst_in_degree") >= min_common))
        .select("src_id", "dst_id", "src_out_degree")
        .toDF("src", "dst", "size")
    )
    targets = _select_excluded_sources(links, min_common - 1)
    candidates = _candidates(links, targets, min_common)
    confirmed = candidates.filter(F.col("most_aside") == 0).select(
        "low", "high", "proposals"
    )
    unverified = candidates.filter(F.col("most_aside") > 0)
    link_probes = skew_join(
        unverified, targets.withColumnRenamed("dst", "low"), ["low"]
    ).select(
        "low", F.col("high").alias("dst"), "proposals", F.explode("aside").alias("src")
    )
    related_pairs = (
        skew_join(link_probes, links.filter(_in_long_list()), ["src", "dst"], "left")
        .groupBy(F.col("low").alias("src"), "dst")
        .agg((F.max("proposals") + F.count("size")).alias("n_common"))
        .filter(F.col("n_common") >= min_common)
        .union(confirmed)
    )
    names = vertices.select(
        F.col("id").alias("page"), F.col("page").alias("name"), "in_degree"
    )
    union_size = F.col("src_in_degree") + F.col("dst_in_degree") - F.col("n_common")
    return join_vertex_attributes(related_pairs, names).select(
        F.least("src_name", "dst_name").alias("page_a"),
        F.greatest("src_name", "dst_name").alias("page_b"),
        "n_common",
        (F.col("n_common") / union_size).alias("similarity"),
    )


def _in_long_list() -> Column:
    return F.col("size") > _BLOCK_TARGETS


def _source_order() -> Column:
    return F.struct("size", "src")


def _select_excluded_sources(links: DataFrame, max_excluded: int) -> DataFrame:
    """Return the excluded sources (``aside``) and their minimum sort key (``bound``) per ``dst``.

    ``aside_bits`` and ``source_bits`` are 64-bit hash bitmaps of the excluded sources and of all
    ``n_sources`` sources. A page with no excluded sources has a null bound, which sorts first.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("src"), F.lit(64))
    )
    long_list_links = links.filter(_in_long_list()).withColumn("order", _source_order())
    top_sources = top_k_per_group(long_list_links, "dst", "order", "src", max_excluded)
    excluded_sources = top_sources.groupBy("dst").agg(
        F.collect_list("src").alias("aside"),
        F.min("order").alias("bound"),
        F.count("*").alias("n_aside"),
        F.bit_or(bit).alias("aside_bits"),
    )
    source_stats = links.groupBy("dst").agg(
        F.count("*").alias("n_sources"), F.bit_or(bit).alias("source_bits")
    )
    return spill(source_stats.join(excluded_sources, "dst", "left"))


def _candidates(links: DataFrame, targets: DataFrame, min_common: int) -> DataFrame:
    """Return candidate pairs where ``proposals + most_aside`` is at least ``min_common``."""
    target = F.struct(
        "bound.*", "n_aside", "aside_bits", "dst", "n_sources", "source_bits"
    )
    prefix_links = spill(
        skew_join(links, targets.drop("aside"), ["dst"])
        .filter(~_in_long_list() | (_source_order() < F.col("bound")))
        .select("src", _in_long_list().alias("is_long"), target.alias("target"))
    )
    n_pairs = F.sum(F.col("length") * (F.col("length") - 1) / 2)
    lists, metrics = store_with_metrics(
        spill, _deduplicate_lists(prefix_links), n_pairs=n_pairs
    )
    spark = links.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_tasks = max(
        int(spark.conf.get(conf_key)), math.ceil(metrics["n_pairs"] / _TASK_PAIRS)
    )
    candidates = (
        _candidate_pairs(prefix_links, lists, min_common, n_tasks)
        .groupBy("low", "high", "most_aside")
        .agg(F.sum("copies").alias("proposals"))
        .filter(F.col("proposals") + F.col("most_aside") >= min_common)
    )
    aggregation_session = clone_session(spark, {conf_key: n_tasks})
    return bind_to_session(
        spill(bind_to_session(candidates, aggregation_session)), spark
    )


def _candidate_pairs(
    prefix_links: DataFrame, lists: DataFrame, min_common: int, n_tasks: int
) -> DataFrame:
    """Generate each list's candidate pairs, weighted by ``copies``; ``low`` has the lower bound.

    Each bit set in only one page's bitmap rules out a common source. Pairs that cannot reach
    ``min_common`` are pruned here, before being shuffled. ``most_aside`` is an upper bound on the
    number of sources excluded by ``low`` that link to ``high``.
    """
    is_long = F.col("is_long")
    short_pairs = _short_list_pairs(
        prefix_links.filter(~is_long), lists.filter(~is_long), n_tasks
    )
    long_pairs = _long_list_pairs(prefix_links.filter(is_long), lists.filter(is_long))
    max_excluded_overlap = _overlap_upper_bound(
        "low.n_aside", "low.aside_bits", "high.source_bits"
    )
    return (
        short_pairs.unionByName(long_pairs)
        .filter(
            _overlap_upper_bound("low.n_sources", "low.source_bits", "high.source_bits")
            >= min_common
        )
        .filter(
            _overlap_upper_bound(
                "high.n_sources", "high.source_bits", "low.source_bits"
            )
            >= min_common
        )
        .filter(F.col("low") < F.col("high"))
        .select("low.dst", "high.dst", "copies", F.zeroifnull(max_excluded_overlap))
        .toDF("low", "high", "copies", "most_aside")
    )


def _overlap_upper_bound(n_sources: str, bits: str, other_bits: str) -> Column:
    return F.col(n_sources) - F.bit_count(
        F.col(bits).bitwiseAND(F.bitwise_not(other_bits))
    )


def _short_list_pairs(
    prefix_links: DataFrame, lists: DataFrame, n_tasks: int
) -> DataFrame:
    """Generate all target pairs per short list, grouping targets and ``copies`` in one shuffle."""
    return (
        prefix_links.unionByName(lists, allowMissingColumns=True)
        .repartition(n_tasks, "src")
        .groupBy("src")
        .agg(F.collect_list("target").alias("targets"), F.max("copies").alias("copies"))
        .filter(F.isnotnull("copies"))
        .select(F.explode("targets").alias("low"), "targets", "copies")
        .select("low", F.explode("targets").alias("high"), "copies")
    )


def _long_list_pairs(prefix_links: DataFrame, lists: DataFrame) -> DataFrame:
    """Generate all target pairs per long list, tiling the self-join to spread it across tasks."""
    n_blocks = F.ceil(F.col("length") / _BLOCK_TARGETS)
    tiled = skew_join(prefix_links, lists, ["src"]).select(
        "src",
        "copies",
        "target",
        F.pmod(F.xxhash64("target.dst"), n_blocks),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)),
    )
    low_targets = tiled.toDF("src", "copies", "low", "low_block", "high_block")
    high_targets = tiled.drop("copies").toDF("src", "high", "high_block", "low_block")
    pairs = low_targets.join(
        high_targets.hint("merge"), ["src", "low_block", "high_block"]
    )
    return pairs.select("low", "high", "copies")


def _deduplicate_lists(prefix_links: DataFrame) -> DataFrame:
    """Return one ``src`` per distinct adjacency list, with its occurrence count in ``copies``.

    Duplicates arise when, for example, many pages share a navigation box. Lists are compared by
    ``length`` and an order-independent 128-bit hash.
    """
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "target.dst")) for seed in (1, 2)]
    return (
        prefix_links.groupBy("src", "is_long")
        .agg(F.count("*").alias("length"), F.array(*hash_parts).alias("hash"))
        .groupBy("is_long", "length", "hash")
        .agg(F.min("src").alias("src"), F.count("*").alias("copies"))
        .drop("hash")
    )

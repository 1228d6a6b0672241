"""Vertices, degrees and adjacency lists of a link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.lineage import spill
from batchlens.operators.skew import skew_join, add_row_numbers


def filter_links(edges: DataFrame) -> DataFrame:
    """Drop rows with a null ``dst``, which only record that a page exists."""
    return edges.filter(F.isnotnull("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the links with ``src`` and ``dst`` swapped."""
    return filter_links(edges).withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the edges and their reverses in a single pass."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    symmetric = edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )
    return symmetric.filter(F.isnotnull("src"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per pair linked in either direction, with the lesser name as ``src``."""
    max_endpoint = F.when(F.isnotnull("dst"), F.greatest("src", "dst"))
    return edges.select(
        F.least("src", "dst").alias("src"), max_endpoint.alias("dst")
    ).distinct()


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, adding ``page`` and ``is_src``."""
    endpoints = F.array(
        F.struct(F.col("src").alias("page"), F.lit(True).alias("is_src")),
        F.struct(F.col("dst").alias("page"), F.lit(False).alias("is_src")),
    )
    return edges.select("*", F.inline(endpoints)).filter(F.isnotnull("page"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Return every source or target ``page`` with its ``out_degree`` and ``in_degree``.

    ``has_record`` is false for a page that appears only as a link target.
    """
    is_src = F.col("is_src")
    return (
        edge_endpoints(edges)
        .groupBy("page")
        .agg(
            F.bool_or(is_src).alias("has_record"),
            F.count_if(is_src & F.isnotnull("dst")).alias("out_degree"),
            F.count_if(~is_src).alias("in_degree"),
        )
    )


def graph_stats(edges: DataFrame) -> DataFrame:
    """Count vertices, links, and pages without out-links, in-links or a record, in one row."""
    return graph_vertices(edges).agg(
        F.count("*").alias("n_vertices"),
        F.zeroifnull(F.sum("out_degree")).alias("n_links"),
        F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
        F.count_if(F.col("in_degree") == 0).alias("n_unlinked"),
        F.count_if(~F.col("has_record")).alias("n_link_only"),
    )


def page_degrees(edges: DataFrame) -> DataFrame:
    """Count each page's distinct outgoing, incoming and mutual neighbours."""
    pairs = edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(
        F.bool_or(F.isnull("dst") | (F.col("src") < F.col("dst"))).alias("forward"),
        F.bool_or(F.isnotnull("dst") & (F.col("src") > F.col("dst"))).alias("backward"),
    )
    is_link = F.col("src") != F.col("dst")
    is_outgoing = F.when(F.col("is_src"), F.col("forward")).otherwise(F.col("backward"))
    is_incoming = F.when(F.col("is_src"), F.col("backward")).otherwise(F.col("forward"))
    return (
        edge_endpoints(pairs)
        .groupBy("page")
        .agg(
            F.bool_or(is_outgoing).alias("has_record"),
            F.count_if(is_link & is_outgoing).alias("out_degree"),
            F.count_if(is_link & is_incoming).alias("in_degree"),
            F.count_if(is_link & is_outgoing & is_incoming).alias("n_mutual"),
        )
    )


def wanted_pages(edges: DataFrame) -> DataFrame:
    """Return link targets with no page record, with their source count and first source by name."""
    return (
        edge_endpoints(edges.select("src", "dst").distinct())
        .groupBy("page")
        .agg(
            F.bool_or("is_src").alias("has_record"),
            F.count("*").alias("n_linking_pages"),
            F.min("src").alias("first_src"),
        )
        .filter(~F.col("has_record"))
        .drop("has_record")
    )


def adjacency_list(outlinks: DataFrame, record_col: str) -> DataFrame:
    """Return one row per vertex with its full list of ``outlinks``, empty for a dangling page.

    The input has one row per record of a ``page``. Lists from duplicate records are concatenated
    in ``record_col`` order, so a shared target appears once per record. A page's list must fit in
    one row; :func:`adjacency_slices` has no such limit.
    :func:`batchlens.operators.links.explode_outlinks` converts a stored list back into edges.
    """
    page_and_targets = F.posexplode(F.concat(F.array("page"), "outlinks"))
    record_outlinks = F.when(F.col("index") == 0, F.struct(record_col, "outlinks"))
    return (
        outlinks.select(record_col, "outlinks", page_and_targets.alias("index", "page"))
        .select("page", record_outlinks.alias("copy"))
        .groupBy("page")
        .agg(
            F.flatten(F.sort_array(F.collect_list("copy"))["outlinks"]).alias(
                "outlinks"
            )
        )
        .withColumn("out_degree", F.size("outlinks").cast("bigint"))
    )


def adjacency_slices(edges: DataFrame, record_col: str, slice_links: int) -> DataFrame:
    """Split adjacency lists into bounded slices: ``(page, slice_no, outlinks, out_degree)``.

    Concatenating a page's slices by ``slice_no`` (zero-based) gives its targets ordered by
    ``record_col`` and then ``pos``. A page without links has one empty slice. Row numbering for a
    long list is distributed across tasks, and no task collects more than one slice into an array.
    """
    edges = spill(edges.select("src", "dst", record_col, "pos"))
    slices = (
        add_row_numbers(filter_links(edges), ["src"], [record_col, "pos"])
        .groupBy("src", F.floor((F.col("place") - 1) / slice_links).cast("int"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "dst")))["dst"],
            F.max("group_size"),
        )
    )
    dangling = graph_vertices(edges).filter("out_degree = 0")
    empty_slices = dangling.select("page", F.lit(0), F.array(), "out_degree")
    return slices.union(empty_slices).toDF("page", "slice_no", "outlinks", "out_degree")


def assign_vertex_ids(edges: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``id`` to :func:`graph_vertices`, materialized to stay stable."""
    return spill(
        graph_vertices(edges).withColumn("id", F.monotonically_increasing_id())
    )


def join_vertex_attributes(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes``, keyed by ``page``, to both endpoints of each link.

    A column ``x`` becomes ``src_x`` and ``dst_x``. Links with an unmatched endpoint are dropped.
    """
    links = filter_links(edges)
    for endpoint in ("src", "dst"):
        cols = [
            endpoint if name == "page" else f"{endpoint}_{name}"
            for name in attributes.columns
        ]
        links = skew_join(links, attributes.toDF(*cols), [endpoint])
    return links


def relabel(edges: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Replace each link endpoint with that ``page``'s value of ``label_col``."""
    renames = {f"src_{label_col}": "src", f"dst_{label_col}": "dst"}
    labelled = join_vertex_attributes(edges, labels.select("page", label_col))
    return labelled.drop("src", "dst").withColumnsRenamed(renames).select(edges.columns)

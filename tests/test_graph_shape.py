"""Tests for connected components, reachability, co-citation, communities and link suggestions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from batchlens.graph import related
from batchlens.graph.crawls import page_edges
from batchlens.graph.depth import click_depth
from batchlens.graph.related import related_pages
from batchlens.graph.triangles import page_triangles
from batchlens.plans import graph
from tests import brute_force
from tests.support import assert_rows, make_edges_df, rows, sql_rows
from tests.traffic import measure_shuffle_bytes


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_chain_edges(prefix: str, length: int) -> list[tuple]:
    return list(pairwise(f"{prefix}{i:05d}" for i in range(length)))


def test_connected_components(spark, data_dir):
    expected = brute_force.connected_components(brute_force.load_crawl_edges(data_dir))
    assert_rows(graph.link_components(spark, data_dir), expected)


def test_strong_components(spark, data_dir):
    expected = brute_force.strong_components(brute_force.load_crawl_edges(data_dir))
    assert_rows(graph.strong_components(spark, data_dir), expected)


def test_click_depth(spark, data_dir):
    adjacency = brute_force.build_adjacency_list(brute_force.load_crawl_edges(data_dir))
    front_pages = sql_rows(
        data_dir, "SELECT page FROM wiki_topics WHERE topic = 'front'"
    )
    depths = brute_force.bfs_depths(adjacency, [page for (page,) in front_pages])
    assert_rows(
        graph.click_depth(spark, data_dir),
        [(page, depths.get(page)) for page in adjacency],
    )


def test_click_depth_has_no_upper_limit(spark):
    """Cover a long cycle with a shortcut, a branch and an inbound edge, and an unreachable cycle."""
    edges = [
        *make_chain_edges("P", 1500),
        ("P01499", "P00000"),
        ("P00040", "P00300"),
        ("outside", "P00900"),
    ]
    edges += [("P00700", "B00000"), *make_chain_edges("B", 200), ("X", "Y"), ("Y", "X")]
    adjacency = brute_force.build_adjacency_list(edges)
    depths = brute_force.bfs_depths(adjacency, ["P00001"])
    seeds_df = spark.createDataFrame([("P00001",)], "page string")
    actual_df = click_depth(make_edges_df(spark, edges), seeds_df)
    assert_rows(actual_df, [(page, depths.get(page)) for page in adjacency])


def test_click_depth_on_bidirectional_chain(spark):
    """Cover a one-way edge, a shortcut, self-loops, duplicate edges and an unreachable cycle."""
    forward_edges = [
        *make_chain_edges("P", 1500),
        *make_chain_edges("R", 20),
        ("R00019", "R00000"),
        ("P00500", "P00800"),
    ]
    edges = [
        edge
        for edge in forward_edges + brute_force.reverse_edges(forward_edges)
        if edge != ("P00100", "P00099")
    ]
    edges += [("P01200", "P01200"), ("P01300", "P01301"), ("P01499", "P01499")]
    adjacency = brute_force.build_adjacency_list(edges)
    depths = brute_force.bfs_depths(adjacency, ["P00200"])
    seeds_df = spark.createDataFrame([("P00200",), ("absent",)], "page string")
    actual_df = click_depth(make_edges_df(spark, edges), seeds_df)
    assert_rows(actual_df, [(page, depths.get(page)) for page in adjacency])


def test_reach_estimates(spark, data_dir):
    backlinks = brute_force.build_adjacency_list(
        brute_force.reverse_edges(brute_force.load_crawl_edges(data_dir))
    )
    actual = rows(graph.approx_page_reach(spark, data_dir))
    assert Counter(row[0] for row in actual) == Counter(backlinks.keys())
    for page, in_degree, estimate in actual:
        exact_reach = sum(
            depth <= 3 for depth in brute_force.bfs_depths(backlinks, [page]).values()
        )
        assert in_degree == len(backlinks[page])
        assert abs(estimate - exact_reach) <= 0.1 * exact_reach


@pytest.mark.parametrize("min_common", [2, 3, 4])
def test_related_pages_includes_high_degree_sources(spark, min_common):
    rng = random.Random(4)
    targets = [f"T{i}" for i in range(700)]
    sizes = [600, 600, 550, 500, *[6] * 300]
    adjacency = {f"S{i}": rng.sample(targets, size) for i, size in enumerate(sizes)}
    pair_counts = Counter(
        pair for dsts in adjacency.values() for pair in combinations(sorted(dsts), 2)
    )
    in_degree = Counter(dst for dsts in adjacency.values() for dst in dsts)
    expected = [
        (a, b, n, n / (in_degree[a] + in_degree[b] - n))
        for (a, b), n in pair_counts.items()
        if n >= min_common
    ]
    edges_df = make_edges_df(
        spark, [(src, dst) for src, dsts in adjacency.items() for dst in dsts]
    )
    assert_rows(related_pages(edges_df, min_common), expected)


def brute_force_related_pages(adjacency: dict[str, list[str]]) -> list[tuple]:
    pair_counts = Counter(
        pair for dsts in adjacency.values() for pair in combinations(sorted(dsts), 2)
    )
    in_degree = Counter(dst for dsts in adjacency.values() for dst in dsts)
    return [
        (a, b, n, n / (in_degree[a] + in_degree[b] - n))
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]


def test_related_pages_shuffle_is_bounded_for_low_degree_sources(spark):
    rng = random.Random(5)
    targets = [f"T{i}" for i in range(3000)]
    adjacency = {f"S{i}": [*rng.sample(targets, 8), "hub"] for i in range(2000)}
    edges = [(src, dst) for src, dsts in adjacency.items() for dst in dsts]
    actual_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: related_pages(make_edges_df(spark, edges))
    )
    assert_rows(actual_df, brute_force_related_pages(adjacency))
    assert shuffle_bytes < 500 * len(edges)


def test_related_pages_combines_short_long_and_duplicate_adjacency_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(related, "_BLOCK_TARGETS", 8)
    monkeypatch.setattr(related, "_TASK_PAIRS", 200)
    rng = random.Random(6)
    targets = [f"T{i}" for i in range(80)]
    target_lists = [
        rng.sample(targets, size) for size in [30, 20, 9, 9, 9, 9, *[8, 5, 2, 1] * 30]
    ]
    adjacency = {
        f"S{i}": dsts for i, dsts in enumerate(target_lists + target_lists[1:12])
    }
    edges_df = make_edges_df(
        spark, [(src, dst) for src, dsts in adjacency.items() for dst in dsts]
    )
    original_conf = spark.conf.getAll
    actual_df = related_pages(edges_df)
    assert_rows(actual_df, brute_force_related_pages(adjacency))
    assert actual_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_null_duplicate_and_self_links_add_no_related_pairs(spark):
    """A null source counts toward each page's in-degree, but never as a common source."""
    edges = [
        (src, dst)
        for src in ("A", "B", "C", None)
        for dst in ("A", "X", "Y", "Y", None)
    ]
    assert rows(related_pages(page_edges(make_edges_df(spark, edges)))) == [
        ("X", "Y", 3, 0.6)
    ]
    assert rows(related_pages(make_edges_df(spark, []))) == []


def test_supernode_does_not_cause_pair_explosion(spark):
    """Generating all pairs of the supernode's 100,000 targets would produce five billion rows."""
    supernode_edges = [("list", f"T{i}") for i in range(100_000)]
    edges_df = make_edges_df(
        spark,
        [
            *supernode_edges,
            *((src, dst) for src in ("T8", "X") for dst in ("T1", "T2")),
        ],
    )
    assert rows(related_pages(edges_df)) == [("T1", "T2", 3, 1.0)]
    triangles_df = (
        page_triangles(edges_df).filter("n_triangles > 0").select("page", "n_triangles")
    )
    assert dict(rows(triangles_df)) == {"list": 2, "T8": 2, "T1": 1, "T2": 1}


def test_adjacency_lists_are_deduplicated_before_pair_generation(spark):
    """Generating pairs for every duplicate list would produce 600 million rows."""
    edges_df = spark.range(5000 * 500).selectExpr(
        "'S' || id div 500 AS src", "'T' || id % 500 AS dst"
    )
    actual_df = related_pages(edges_df).groupBy("n_common", "similarity").count()
    assert rows(actual_df) == [(5000, 1.0, 500 * 499 // 2)]


def test_communities_have_high_modularity(spark, medium_data):
    edges = brute_force.load_crawl_edges(medium_data)
    assignments = rows(graph.link_communities(spark, medium_data))
    members = defaultdict(list)
    for page, community in assignments:
        members[community].append(page)
    assert Counter(page for page, _ in assignments) == Counter(
        brute_force.build_adjacency_list(edges).keys()
    )
    assert all(community == min(pages) for community, pages in members.items())
    assert brute_force.modularity(edges, dict(assignments)) > 0.5

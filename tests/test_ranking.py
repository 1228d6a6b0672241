"""Tests for PageRank variants, HITS, and the underlying graph partitioning."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchlens.graph.convergence import converged_pagerank
from batchlens.graph.hits import hubs_and_authorities
from batchlens.graph.layout import Graph
from batchlens.graph.pagerank import (
    pagerank,
    propagate_ranks,
    uniform_ranks,
    update_ranks,
)
from batchlens.graph.topics import topic_pagerank
from batchlens.jobs.ranking import refresh_ranks, resumable_pagerank
from batchlens.plans import ranking
from batchlens.session import session_settings
from batchlens.sources.keyed_table import read_current_snapshot
from batchlens.sources.versions import VersionedFolder
from tests import brute_force
from tests.support import assert_rows, assert_top_k, make_edges_df, rows, sql_rows

EDGES = [("A", "B"), ("A", "C"), ("B", "A"), ("D", "A"), ("E", None)]


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("teleport", "conserve", "iterations", "a", "b_and_c", "d_and_e"),
    [
        (0.85, False, 0, 0.2, 0.2, 0.2),
        (0.85, False, 1, 0.23, 0.185, None),
        (0.85, False, 2, 0.19775, 0.18725, None),
        (0.85, False, 10, 0.197724399495, 0.184829330001, None),
        (0.85, True, 1, 0.242, 0.197, 0.182),
        (0.85, True, 10, 0.238532110090, 0.199311926606, 0.181422018348),
        (0.15, True, 1, 0.438, 0.183, 0.098),
        (0.15, True, 10, 0.357428264259, 0.236714490494, 0.084571377377),
    ],
)
def test_pagerank_matches_hand_computed_ranks(
    spark, teleport, conserve, iterations, a, b_and_c, d_and_e
):
    expected = zip("ABCDE", [a, b_and_c, b_and_c, d_and_e, d_and_e])
    ranks_df = pagerank(make_edges_df(spark, EDGES), iterations, teleport, conserve)
    assert_rows(ranks_df, [(page, rank) for page, rank in expected if rank])


def test_short_chain_drops_all_pages_without_rank_conservation(spark):
    assert (
        rows(pagerank(make_edges_df(spark, [("A", "B"), ("B", "C")]), iterations=3))
        == []
    )


def test_duplicate_edge_contributes_twice(spark):
    edges_df = make_edges_df(spark, [("A", "B"), ("A", "B"), ("A", "C")])
    assert_rows(
        pagerank(edges_df, iterations=1, teleport=0), [("B", 2 / 9), ("C", 1 / 9)]
    )


def test_teleport_must_be_a_probability(spark):
    with pytest.raises(ValueError, match="teleport"):
        pagerank(make_edges_df(spark, EDGES), teleport=85)


def test_hub_adjacency_list_is_split_across_partitions(spark):
    edges = [("hub", f"P{i % 3}") for i in range(400)] + EDGES
    with Graph(make_edges_df(spark, edges), slice_links=20) as graph:
        adjacency_df = graph.checkpoint(graph.attach(uniform_ranks(graph)))
        slices = (
            adjacency_df.withColumn("task", F.spark_partition_id())
            .filter("page = 'hub'")
            .collect()
        )
    assert sum(len(row.outlinks) for row in slices) == 400
    assert max(len(row.outlinks) for row in slices) < 40
    assert {row.out_degree for row in slices} == {400}
    assert len({row.task for row in slices}) > 1


@pytest.mark.parametrize("conserve", [False, True])
def test_pagerank_matches_brute_force_on_skewed_graph(spark, conserve):
    pages = [f"P{i}" for i in range(8000)]
    edges = [
        *zip(pages, pages[1:]),
        *((p, "hub") for p in pages),
        *(("hub", p) for p in pages),
    ]
    ranks_df = pagerank(make_edges_df(spark, edges + EDGES), 3, conserve=conserve)
    assert_rows(
        ranks_df, brute_force.pagerank(edges + EDGES, 3, conserve=conserve).items()
    )


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize(("slice_links", "shuffles_per_iteration"), [(None, 1), (1, 2)])
def test_iterations_do_not_reshuffle_edges(
    spark, adaptive, slice_links, shuffles_per_iteration
):
    sc = spark.sparkContext
    job_group = f"iterations {adaptive} {slice_links}"
    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}),
        Graph(make_edges_df(spark, EDGES).distinct(), slice_links) as graph,
    ):

        def iterate(ranks_df):
            return update_ranks(
                graph.fill(propagate_ranks(graph, ranks_df)), graph.n_vertices
            )

        ranks_df = graph.checkpoint(iterate(uniform_ranks(graph)))
        sc.setJobGroup(job_group, "three more iterations")
        graph.checkpoint(iterate(iterate(iterate(ranks_df))))
        sc.setJobGroup("other", "other work")
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group)))
    stages = map(tracker.getStageInfo, last_job.stageIds)
    n_executed_stages = sum(
        stage.numActiveTasks + stage.numCompletedTasks > 0 for stage in stages
    )
    assert n_executed_stages == 3 * shuffles_per_iteration + 1


def test_pagerank_does_not_leak_cached_data_or_config(spark):
    spark.catalog.clearCache()
    original_conf = spark.conf.getAll
    pagerank(make_edges_df(spark, EDGES), iterations=2).collect()
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_converged_pagerank_matches_brute_force(spark, data_dir):
    expected = brute_force.pagerank(
        brute_force.load_crawl_edges(data_dir, True), 300, 0.15, True
    )
    assert_rows(
        ranking.pagerank_converged(spark, data_dir), expected.items(), tolerance=5e-4
    )


def test_pagerank_converges_on_cycles_not_cancelled_by_extrapolation(spark):
    cycle_edges = [
        (f"L{size}_{i}", f"L{size}_{(i + 1) % size}")
        for size in (5, 7)
        for i in range(size)
    ]
    edges = (
        cycle_edges + [(f"P{i}", "L5_0") for i in range(40)] + [("A", "L7_0"), *EDGES]
    )
    ranks_df = converged_pagerank(
        make_edges_df(spark, edges), teleport=0.15, tolerance=1e-3
    )
    assert_rows(
        ranks_df, brute_force.pagerank(edges, 300, 0.15, True).items(), tolerance=1e-3
    )


def test_warm_start_converges_in_fewer_iterations(spark):
    edges_df = make_edges_df(spark, EDGES)
    with pytest.raises(RuntimeError, match="not settled"):
        converged_pagerank(edges_df, max_iterations=6)
    converged_df = converged_pagerank(edges_df)
    assert_rows(
        converged_pagerank(edges_df, start=converged_df, max_iterations=6),
        rows(converged_df),
    )


def test_refresh_matches_brute_force(spark, data_dir, tmp_path):
    old_ranks, new_ranks = (
        brute_force.pagerank(
            brute_force.load_crawl_edges(data_dir, True, condition), 30, conserve=True
        )
        for condition in ("crawled_at < '2024-12-01'", "true")
    )
    refreshed_df = ranking.pagerank_refresh(spark, data_dir, str(tmp_path))
    assert_rows(
        refreshed_df,
        [(page, old_ranks.get(page), rank) for page, rank in new_ranks.items()],
    )
    assert_rows(read_current_snapshot(spark, str(tmp_path)), new_ranks.items())


def test_refresh_drops_deleted_pages(spark, tmp_path):
    refresh_ranks(make_edges_df(spark, [("A", "B"), ("B", "A")]), str(tmp_path))
    refreshed_df = refresh_ranks(
        make_edges_df(spark, [("A", "C"), ("C", "A")]), str(tmp_path)
    )
    assert_rows(refreshed_df, [("A", 0.5, 0.5), ("C", None, 0.5)])


def test_pagerank_resumes_from_last_committed_iteration(spark, tmp_path):
    edges_df = make_edges_df(spark, [("A", "B"), ("B", "A")])
    checkpoints = VersionedFolder(spark, str(tmp_path))
    resumable_pagerank(edges_df, checkpoints.path, iterations=1, teleport=0.5)
    # Inject ranks that no real run would produce to verify that the checkpoint is used.
    injected_df = spark.createDataFrame(
        [("A", 1.0), ("B", 0.0)], "page string, rank double"
    )
    checkpoints.publish(injected_df, **checkpoints.latest().notes)
    with pytest.raises(InterruptedError), checkpoints.commit(3) as uncommitted_path:
        injected_df.limit(1).write.parquet(uncommitted_path)
        raise InterruptedError

    ranks_df = resumable_pagerank(
        edges_df, checkpoints.path, iterations=3, teleport=0.5
    )
    assert_rows(ranks_df, [("A", 0.25), ("B", 0.75)])
    assert_rows(
        resumable_pagerank(edges_df, checkpoints.path, iterations=3, teleport=0.5),
        rows(ranks_df),
    )
    with pytest.raises(ValueError, match="holds iteration 3"):
        resumable_pagerank(edges_df, checkpoints.path, iterations=5, teleport=0.15)


def test_topic_pagerank_matches_brute_force(spark, data_dir):
    edges = brute_force.load_crawl_edges(data_dir, per_record=True)
    vertices = brute_force.build_adjacency_list(edges)
    seeds_by_topic = defaultdict(set)
    actual = defaultdict(dict)
    for topic, page in sql_rows(
        data_dir, "SELECT * FROM wiki_topics WHERE topic IS NOT NULL"
    ):
        if page in vertices:
            seeds_by_topic[topic].add(page)
    for topic, page, rank in ranking.topic_pagerank(spark, data_dir).collect():
        actual[topic][page] = rank
    assert actual.keys() == seeds_by_topic.keys()
    for topic, seed_pages in seeds_by_topic.items():
        expected = brute_force.pagerank(edges, conserve=True, entries=seed_pages)
        assert_top_k(
            actual[topic],
            {page: rank for page, rank in expected.items() if rank > 0},
            100,
        )


def test_topic_pagerank_ranks_all_topics_across_multiple_passes(spark):
    topics_df = spark.createDataFrame(
        list(zip("abcde", "ABCDE")), "topic string, page string"
    )
    expected = [
        (seed_page.lower(), page, rank)
        for seed_page in "ABCDE"
        for page, rank in brute_force.pagerank(
            EDGES, 2, conserve=True, entries=[seed_page]
        ).items()
        if rank > 0
    ]
    assert_rows(
        topic_pagerank(make_edges_df(spark, EDGES), topics_df, 2, topics_per_pass=2),
        expected,
    )


def test_hits_scores_match_brute_force(spark, data_dir):
    expected = brute_force.compute_hits_scores(brute_force.load_crawl_edges(data_dir))
    assert_rows(ranking.hubs_and_authorities(spark, data_dir), expected)


def test_hits_scores_are_zero_without_edges(spark):
    scores_df = hubs_and_authorities(make_edges_df(spark, [("A", None)]), iterations=4)
    assert rows(scores_df) == [("A", 0.0, 0.0)]

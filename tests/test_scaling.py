"""Tests for the behavior the library relies on to handle data skew and executor loss."""

import re
import sys
from datetime import datetime
from types import SimpleNamespace
from zipfile import ZipFile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from batchlens.graph import layout
from batchlens.graph.layout import Graph
from batchlens.graph.pagerank import conserving_iterations, pagerank, uniform_ranks
from batchlens.graph.structure import adjacency_slices
from batchlens.operators.climate import pivot_daily_readings
from batchlens.operators.lineage import checkpoint, spill
from batchlens.operators.ordering import deduplicate_by_key, top_k, top_k_per_group
from batchlens.operators.skew import skew_join, add_row_numbers, add_running_totals
from batchlens.plans import climate
from batchlens.session import (
    get_checkpoint_dir,
    scratch_scope,
    session_settings,
    ship_package,
)
from batchlens.sources import files
from tests import brute_force
from tests.support import assert_rows, make_edges_df, get_executed_plan, rows

# Lower the thresholds so Spark plans small test data as it would terabyte-scale input.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 accounts for a third of the rows."""
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    ids_df = spark.range(60_000, numPartitions=8)
    return ids_df.select(key_col.alias("key"), F.xxhash64("id").alias("x"))


def test_skew_join_with_own_aggregate_splits_hot_key(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with session_settings(spark, LARGE_SCALE_CONFIG):
        plans = [
            get_executed_plan(
                joined_df.groupBy("key").agg(F.max(F.col("x") % F.col("count")))
            )
            for joined_df in (
                skew_join(skewed, counts_df, ["key"]),
                skewed.join(counts_df, "key"),
            )
        ]
    assert ["skew=true" in plan for plan in plans] == [True, False]


def test_skew_join_broadcasts_only_lookup_side(spark, skewed):
    spilled_df = spill(skewed)
    plan = get_executed_plan(
        skew_join(spilled_df, spilled_df.groupBy("key").count(), ["key"])
    )
    assert "BuildRight" in plan and "BuildLeft" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right_df = spark.createDataFrame(
        [("a", None), ("c", 5), (None, 6)], "key string, y int"
    )
    assert rows(skew_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_row_numbering_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.adaptive.enabled": False}
    ):
        numbered_df = add_row_numbers(skewed, ["key"], [F.desc("x")])
        numbered_df = checkpoint(numbered_df.withColumn("task", F.spark_partition_id()))
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(F.desc("x")))
    assert rows(numbered_df.drop("task")) == rows(
        skewed.select("*", row_number, F.count("*").over(window))
    )
    assert numbered_df.filter("key = 0").select("task").distinct().count() >= 8


def test_running_totals_match_window_sums(spark, skewed):
    value_col = F.col("x") % 10
    window = Window.partitionBy("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        actual = rows(add_running_totals(skewed, ["key"], ["x"], value_col))
    window_sums = F.sum(value_col).over(window.orderBy("x")), F.sum(value_col).over(
        window
    )
    assert actual == rows(skewed.select("*", *window_sums))


def test_adjacency_slices_span_partitions_and_preserve_order(spark):
    link_exprs = (
        "if(id % 3 = 0, 'hub', 'P' || id) src",
        "'T' || id dst",
        "id div 50 copy",
        "id % 50 pos",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        slices_df = adjacency_slices(
            spark.range(3000).selectExpr(*link_exprs), "copy", slice_links=30
        )
        slices = slices_df.withColumn("task", F.spark_partition_id()).collect()
    hub_slices = sorted(row for row in slices if row.page == "hub")
    assert [row.slice_no for row in hub_slices] == list(range(34)) and len(
        {row.task for row in hub_slices}
    ) > 2
    assert [dst for row in hub_slices for dst in row.outlinks] == [
        f"T{n}" for n in range(0, 3000, 3)
    ]


def test_hubs_are_not_broadcast_when_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(layout, "_MAX_BROADCAST_HUBS", 1)
    edges = [(src, dst) for src in "AB" for dst in "XYZ"]
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        Graph(make_edges_df(spark, edges), slice_links=2) as graph,
    ):
        messages_df = graph.send(
            graph.vertices.select("page", F.col("page").alias("src"))
        )
        assert "Broadcast" not in get_executed_plan(messages_df)
        assert rows(messages_df.select("src", "page")) == edges


def test_top_k_and_deduplication_limit_rows_before_shuffle(skewed):
    top_ten_df = top_k_per_group(skewed, "key", "x", "x", 10)
    for result_df in (top_ten_df, deduplicate_by_key(skewed, ["key"], ["x"])):
        assert re.search(
            r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", get_executed_plan(result_df)
        )
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(skewed, "x", "key"))


def test_top_k_breaks_ties_by_key_in_ascending_code_point_order(spark):
    scores = [
        ("\U0001d533", 1),
        ("\uffee", 1),
        ("a", 1),
        ("Z", 1),
        ("none", None),
        ("top", 2),
    ]
    top_df = top_k(
        spark.createDataFrame(scores, "key string, score int"), "score", "key", 4
    )
    assert [row.key for row in top_df.collect()] == ["top", "Z", "a", "\uffee"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(climate.station_heat_waves(spark, small_data))
    assert "EqualTo(element,TMAX)" in plan and "q_flag" not in plan


def test_daily_pivot_selects_latest_value_without_sorting(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    early = datetime(1820, 1, 1)
    late = datetime(1820, 1, 1, microsecond=1)
    readings = [
        ("later", int_min, late),
        ("later", int_max, early),
        ("untimed", 3, None),
    ]
    readings += [
        ("timed", -1, early),
        ("timed", 0, None),
        ("tie", -1, late),
        ("tie", int_max, late),
    ]
    schema = "station_id string, obs_value int, received_at timestamp_ntz"
    constant_cols = {"obs_date": F.lit(early.date()), "element": F.lit("TMAX")}
    daily_df = pivot_daily_readings(
        spark.createDataFrame(readings, schema).withColumns(constant_cols), "TMAX"
    )
    assert "Sort" not in get_executed_plan(daily_df)
    expected = {"later": int_min, "untimed": 3, "timed": -1, "tie": int_max}
    assert dict(rows(daily_df.drop("obs_date"))) == expected


def test_pagerank_recovers_from_graph_cache_loss(spark):
    edges = [("hub", f"P{i % 7}") for i in range(50)] + [("P1", "hub")]
    with Graph(make_edges_df(spark, edges), slice_links=10) as graph:
        rank_iterator = conserving_iterations(
            graph, uniform_ranks(graph), teleport=0.15
        )
        for _ in range(3):
            next(rank_iterator)
            spark.catalog.clearCache()
        assert_rows(
            next(rank_iterator),
            brute_force.pagerank(edges, 3, 0.15, conserve=True).items(),
        )


def test_package_is_shipped_to_python_workers(spark):
    for _ in range(2):
        ship_package(spark)
    sys_path_udf = F.udf(lambda: sys.path, "array<string>")
    (worker_paths,) = spark.range(1).select(sys_path_udf()).first()
    (archive_path,) = (
        path for path in worker_paths if path.endswith("batchlens-code.zip")
    )
    with ZipFile(archive_path) as package:
        assert "batchlens/session.py" in package.namelist()


def test_spill_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    spill_files = spill(spark.range(3)).inputFiles()
    assert spill_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in spill_files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = spill(spark.range(3))
    with scratch_scope(spark):
        scoped_files = spill(spark.range(3)).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_scratch_scope_deletes_checkpoints_on_exit(spark):
    initial_listing = files.list_names(spark, get_checkpoint_dir(spark))
    with scratch_scope(spark):
        pagerank(
            make_edges_df(spark, [("A", "B")]), iterations=2, conserve=True
        ).collect()
        assert files.list_names(spark, get_checkpoint_dir(spark)) != initial_listing
    assert files.list_names(spark, get_checkpoint_dir(spark)) == initial_listing


def test_caller_session_config_is_unchanged_during_pagerank(spark, monkeypatch):
    original_conf = spark.conf.getAll
    captured_confs = []

    def checkpoint_spy(df):
        captured_confs.append(spark.conf.getAll)
        return checkpoint(df)

    monkeypatch.setattr(layout, "checkpoint", checkpoint_spy)
    ranks_df = pagerank(make_edges_df(spark, [("A", "B"), ("B", "A")]), iterations=5)
    assert captured_confs == [original_conf] and ranks_df.sparkSession is spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))

"""Streaming results are independent of batch boundaries, restarts and replays."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from batchlens.session import session_settings
from batchlens.sources.keyed_table import read_current_snapshot
from batchlens.sources.tables import SCHEMAS
from batchlens.streaming import wiki
from batchlens.streaming.catalog import STREAMS
from batchlens.streaming.plumbing import read_table_stream
from tests import brute_force
from tests.awkward_tables import write_rows
from tests.support import assert_rows, rows


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a stream once per batch, deleting each commit to force a replay on the next restart.

    Each file's mtime is 60 days before the previous one's, simulating a backfill that
    preserves timestamps.
    """
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    input_dir.mkdir()

    def run_stream(stream_name: str, *batches: list[tuple]) -> str:
        table, start_query = STREAMS[stream_name]
        for batch_id, batch in enumerate(batches):
            write_rows(input_dir / f"{batch_id}.parquet", SCHEMAS[table], batch)
            mtime = (datetime.now() - timedelta(days=60 * batch_id)).timestamp()
            os.utime(input_dir / f"{batch_id}.parquet", (mtime, mtime))
            start_query(
                read_table_stream(spark, str(input_dir), table, 1), output_path, True
            ).awaitTermination()
            for commit_file in (str(batch_id), f".{batch_id}.crc"):
                Path(output_path, "_checkpoint", "commits", commit_file).unlink()
        return output_path

    return run_stream


def make_feed_rows(
    first_id: int, *timestamped_lines: tuple[datetime, str]
) -> list[tuple]:
    return [
        (line_id, "feed.csv", *record)
        for line_id, record in enumerate(timestamped_lines, first_id)
    ]


def test_word_counts(spark, deliver):
    output_path = deliver(
        "word-counts", [(1, "f", "a b a")], [(2, "f", "  ")], [(3, "g", " a")]
    )
    assert rows(read_current_snapshot(spark, output_path)) == [
        ("", 1),
        ("a", 3),
        ("b", 1),
    ]


def test_running_stream_processes_new_files(spark, tmp_path):
    table, start_query = STREAMS["word-counts"]
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    input_dir.mkdir()
    query = start_query(read_table_stream(spark, str(input_dir), table), output_path)
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
        for i in range(1, 11):
            write_rows(tmp_path / "draft", SCHEMAS[table], [(i, "f", f"a w{i}")])
            (tmp_path / "draft").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    expected = {"a": 10} | {f"w{i}": 1 for i in range(1, 11)}
    assert rows(read_current_snapshot(spark, output_path)) == sorted(expected.items())


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_overridden(spark, deliver, chosen):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    overrides = (
        {conf_key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"}
        if chosen
        else {}
    )
    with session_settings(spark, overrides):
        output_path = deliver("word-counts", [(1, "f", "a")])
        assert spark.conf.get(conf_key, None) == overrides.get(conf_key)
    offset_log = Path(output_path, "_checkpoint", "offsets", "0").read_text()
    assert (chosen or "RocksDBStateStoreProvider") in offset_log


def test_station_means(spark, deliver):
    first_batch = make_feed_rows(
        1,
        (make_timestamp(1), "S1,d,TMAX,10"),
        (make_timestamp(1), "S2,d,TMAX,-3"),
        (make_timestamp(1), "broken"),
    )
    second_batch = make_feed_rows(
        4,
        (make_timestamp(1), "S1,d,TMAX,10"),
        (make_timestamp(1), "S1,d,TMAX,40"),
        (make_timestamp(1), "S1,d,TMAX,x"),
    )
    output_path = deliver("station-means", first_batch, second_batch)
    assert rows(read_current_snapshot(spark, output_path)) == [
        ("S1", 3, 20.0),
        ("S2", 1, -3.0),
    ]


def test_lateness_depends_on_send_time_not_arrival_order(spark, deliver):
    first_batch = make_feed_rows(
        1,
        (make_timestamp(30), "S1,20240102,TMAX,9"),
        (make_timestamp(9), "S1,20240101,TMAX,9"),
    )
    second_batch = make_feed_rows(
        3,
        (make_timestamp(8, 23), "S1,20240101,TMAX,1"),
        (make_timestamp(1), "S2,20240101,TMAX,2"),
    )
    output_path = deliver("daily-means", first_batch, second_batch)
    expected = [(date(2024, 1, 1), 2, 1.5, 1), (date(2024, 1, 2), 0, None, 1)]
    assert rows(read_current_snapshot(spark, output_path)) == expected


def test_older_reading_does_not_overwrite_newer_reading(spark, deliver):
    first_batch = make_feed_rows(
        5,
        (make_timestamp(6), "S1,20240105,TMAX,1"),
        (make_timestamp(6), "S1,20240105,TMIN,2"),
    )
    second_batch = make_feed_rows(
        1,
        (make_timestamp(9), "S1,20240104,TMAX,3"),
        (make_timestamp(7), "S1,20240105,TMIN,4"),
    )
    output_path = deliver(
        "latest-readings",
        first_batch,
        second_batch,
        make_feed_rows(3, (make_timestamp(6), "S1,20240105,TMAX,5")),
    )
    expected = [
        ("S1", "TMAX", date(2024, 1, 5), 1, 5),
        ("S1", "TMIN", date(2024, 1, 5), 4, 2),
    ]
    assert rows(read_current_snapshot(spark, output_path)) == expected


def test_sampled_lines_are_written_exactly_once(spark, deliver):
    batches = [
        make_feed_rows(first_id, *[(make_timestamp(1), "S1,x")] * 500)
        for first_id in (0, 500)
    ]
    output_path = deliver("sample", *batches)
    sampled_ids = [
        line_id
        for line_id in range(1000)
        if brute_force.is_sampled(f"42:{line_id}", 0.03)
    ]
    assert_rows(
        spark.read.parquet(output_path),
        [(line_id, "S1", ",x") for line_id in sampled_ids],
    )


def test_inlink_counts_deduplicate_links_and_keep_last_seen_date(spark, deliver):
    first_batch = [
        (1, "A", "X", 0, make_timestamp(5)),
        (1, "A", "X", 1, make_timestamp(5)),
        (1, "A", "Y", 2, make_timestamp(5)),
    ]
    second_batch = [
        (2, "A", "X", 0, make_timestamp(9)),
        (3, "B", "Y", 0, make_timestamp(1)),
        (3, "B", "B", 1, make_timestamp(1)),
    ]
    third_batch = [
        (4, "A", "X", 0, make_timestamp(2)),
        (5, "C", None, 0, make_timestamp(2)),
    ]
    output_path = deliver("inlink-counts", first_batch, second_batch, third_batch)
    expected = [("X", 1, date(2024, 1, 9)), ("Y", 2, date(2024, 1, 5))]
    assert rows(read_current_snapshot(spark, output_path)) == expected


def make_dump_row(line_id: int, timestamp: datetime, page: str, target: str) -> tuple:
    return (
        line_id,
        "dump",
        timestamp,
        f'{page}:<div id="bodyContent"><a href="./{target}.html">',
    )


def test_top_pages_use_latest_revisions(spark, deliver):
    first_batch = [
        make_dump_row(1, make_timestamp(5), "A", "B"),
        make_dump_row(2, make_timestamp(5), "B", "Gone"),
        (3, "dump", make_timestamp(5), ""),
    ]
    second_batch = [
        make_dump_row(4, make_timestamp(1), "A", "Stale"),
        make_dump_row(5, make_timestamp(5), "B", "C"),
    ]
    output_path = deliver("top-pages", first_batch, second_batch)
    expected = brute_force.pagerank([("A", "B"), ("B", "C")], conserve=True)
    assert_rows(read_current_snapshot(spark, output_path), expected.items())


def test_pagerank_is_not_recomputed_when_links_are_unchanged(
    spark, deliver, monkeypatch
):
    pagerank_calls = []

    def fake_pagerank(edges, conserve):
        pagerank_calls.append(rows(edges.select("src", "dst")))
        return edges.selectExpr("dst AS page", "1d AS rank")

    monkeypatch.setattr(wiki, "pagerank", fake_pagerank)
    batches = (
        [make_dump_row(n, make_timestamp(n), "A", target)]
        for n, target in [(1, "B"), (9, "B"), (5, "Stale")]
    )
    assert rows(read_current_snapshot(spark, deliver("top-pages", *batches))) == [
        ("B", 1.0)
    ]
    assert pagerank_calls == [[("A", "B")]]

"""Tests for text readers, tuple files, versioned snapshots, and keyed table upserts."""

import bz2
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from batchlens.jobs.ranking import merge_crawls
from batchlens.operators import membership
from batchlens.sources.keyed_table import KeyedTable, read_current_snapshot
from batchlens.sources.tables import SCHEMAS
from batchlens.sources.text import (
    read_lines,
    read_lines_by_file,
    read_pages,
    read_readings,
)
from batchlens.sources.tuples import read_tuples, write_tuples
from batchlens.sources.versions import VersionedFolder
from tests.support import rows, write_files, read_output_lines
from tests.traffic import measure_shuffle_bytes


def make_pairs_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key string, value int")


def test_read_lines_handles_mixed_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "plain.txt").write_bytes(b"a\r\nb\rc\n\nd")
    (tmp_path / "packed.txt.bz2").write_bytes(bz2.compress("é\n".encode()))
    assert {line for (line,) in rows(read_lines(spark, str(tmp_path)))} == {
        *"abcdé",
        "",
    }


def test_invalid_utf8_byte_does_not_consume_following_colon(spark, tmp_path):
    # The corrupted line is synthetic test data.
    (tmp_path / "dump").write_bytes(b"Caf\xe9:<p>")
    assert rows(read_pages(spark, str(tmp_path))) == [("Caf\ufffd", "<p>")]


def test_lines_include_unescaped_file_name(spark, tmp_path):
    folder = write_files(tmp_path, **{"a b+c%20[1].csv": ["x"]})
    lines_df, file_names_df = read_lines_by_file(spark, folder)
    expected_name = f"file:{folder}/a b+c%20[1].csv"
    assert rows(lines_df) == [(expected_name, "x")] and rows(file_names_df) == [
        (expected_name,)
    ]


def test_readings_are_split_by_position_without_quoting(spark, tmp_path):
    folder = write_files(
        tmp_path, feed=['"S,1", d ,TMAX,1,,,E,', "S2,d,TMIN", "S3,d,,"]
    )
    expected = [('"S', '1"', " d ", "TMAX"), ("S2", "d", "TMIN", None)]
    assert rows(read_readings(spark, folder, "drop")) == expected


def test_pages_are_split_at_the_first_colon(spark, tmp_path):
    folder = write_files(tmp_path, dump=["A:<p>a:b</p>", "B:", ":c", "no colon"])
    assert rows(read_pages(spark, folder, "drop")) == [
        ("", "c"),
        ("A", "<p>a:b</p>"),
        ("B", ""),
    ]
    with pytest.raises(SparkRuntimeException, match="no colon"):
        read_pages(spark, folder).count()
    with pytest.raises(ValueError, match="on_malformed"):
        read_pages(spark, folder, "ignore")


def test_tuples_round_trip(spark, tmp_path):
    pairs = [("", 0.1 + 0.2), ("a,b)", 0.0001), ("s", 25.0)]
    path = str(tmp_path / "out")
    df = spark.createDataFrame(pairs, "key string, value double")
    write_tuples(df, path)
    assert read_output_lines(path) == [
        "(,0.30000000000000004)",
        "(a,b),1.0E-4)",
        "(s,25.0)",
    ]
    assert rows(read_tuples(spark, path, value_type="double")) == pairs
    with pytest.raises(AnalysisException, match="already exists"):
        write_tuples(df, path)


def test_read_tuples_rejects_malformed_lines(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="not a .key,value. line"):
        read_tuples(spark, write_files(tmp_path, counts=["(a,1)", "(b,2"])).collect()


def test_uncommitted_version_is_ignored(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.read()
    versions.publish(make_pairs_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), versions.commit(1) as path:
        make_pairs_df(spark, ("lost", 2)).write.parquet(path)
        raise InterruptedError
    assert rows(versions.read()) == [("a", 1)]
    versions.publish(make_pairs_df(spark, ("b", 3)))
    assert rows(read_current_snapshot(spark, str(tmp_path))) == [("b", 3)]


def test_retention_deletes_only_old_versions_from_current_run(spark, tmp_path):
    VersionedFolder(spark, write_files(tmp_path, notes=["keep me"])).publish(
        make_pairs_df(spark, ("a", 0))
    )
    later_run = VersionedFolder(spark, str(tmp_path))
    for value in (1, 2, 3):
        later_run.publish(make_pairs_df(spark, ("a", value)))
    assert [version.number for version in later_run.newest_first()] == [3, 2, 0]
    assert (tmp_path / "notes").exists()


def test_upserts_write_only_deltas_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "0", compact_after=2)
    expected = {}
    for batch_id in range(6):
        assert not table.has_batch(batch_id)
        changes = {"shared": batch_id, f"new{batch_id}": batch_id}
        table.upsert(make_pairs_df(spark, *changes.items()), batch_id)
        expected |= changes
        assert table.has_batch(batch_id)
        assert rows(read_current_snapshot(spark, str(tmp_path))) == sorted(
            expected.items()
        )
    with pytest.raises(ValueError, match="ahead of this stream"):
        table.has_batch(0)
    versions = VersionedFolder(spark, str(tmp_path))
    assert versions.read().count() == 2
    assert min(version.number for version in versions.newest_first()) > 0


def test_small_merge_prunes_partitions_and_does_not_rewrite_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "length(key)", compact_after=2)
    table.merge(
        spark.range(30_000).selectExpr("string(id) key", "int(id) value"), ["value"]
    )
    versions = VersionedFolder(spark, str(tmp_path))
    base_version = versions.latest()
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(base_version.path).glob("*=[1-4]/*.parquet")
    }
    for path in unaffected_files:
        path.write_text("Reading this would fail, since it is not Parquet.")
    for value in 50_000, 60_000:
        table.merge(make_pairs_df(spark, ("12345", value)), ["value"])
        assert versions.read().count() == 1
    assert versions.latest().notes["layers"]["5"] == [
        base_version.name,
        versions.latest().name,
    ]

    paths_before = sorted(tmp_path.iterdir())
    table.merge(make_pairs_df(spark, ("12345", 60_000), ("23456", 0)), ["value"])
    assert sorted(tmp_path.iterdir()) == paths_before and len(unaffected_files) == 4
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert dict(rows(table.read())) == {str(n): n for n in range(30_000)} | {
        "12345": 60_000
    }


def test_merge_keeps_highest_precedence_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(make_pairs_df(spark, ("a", 5), ("a", 1), ("b", 1)), ["value"])
    for _ in range(2):
        table.merge(
            make_pairs_df(spark, ("a", 4), ("b", 2), ("b", 2), ("c", 0)), ["value"]
        )
        assert rows(table.read()) == [("a", 5), ("b", 2), ("c", 0)]


def test_reads_and_lookups_do_not_shuffle_unaffected_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "0")
    n = 50_000
    table.upsert(spark.range(n).selectExpr("string(id) key", "int(id) value"))
    table.upsert(make_pairs_df(spark, ("7", -7), ("new", 0)))
    snapshot_df, shuffle_bytes = measure_shuffle_bytes(spark, table.read)
    assert dict(rows(snapshot_df)) == {str(key): key for key in range(n)} | {
        "7": -7,
        "new": 0,
    }
    assert snapshot_df.count() == n + 1 and shuffle_bytes < n
    lookup_keys_df = make_pairs_df(
        spark, ("7", 0), ("8", 0), ("8", 0), ("absent", 0), (None, 0)
    )
    matched_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: table.matching(lookup_keys_df)
    )
    assert rows(matched_df) == [("7", -7), ("8", 8)] and shuffle_bytes < n


@pytest.mark.parametrize("limit", ["_MAX_BITS", "_MAX_KEYS"])
def test_merge_is_exact_when_changes_exceed_membership_filter_capacity(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(membership, limit, 64)
    table = KeyedTable(spark, str(tmp_path), ["key"], "0")
    table.upsert(spark.range(300).selectExpr("id key", "0 value"))
    table.merge(spark.range(0, 300, 3).selectExpr("id key", "1 value"), ["value"])
    assert sorted(rows(table.read())) == [
        (key, int(key % 3 == 0)) for key in range(300)
    ]


def test_null_keys_never_match_and_narrower_key_types_still_match(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key % 2")
    schema = "key long, value int"
    for batch_rows in [(None, 1), (1, 1), (2, None)], [(None, 2), (1, 2), (1, 2)], []:
        table.merge(spark.createDataFrame(batch_rows, schema), ["value"])
    assert (
        rows(table.read()) == [(1, 2), (2, None), (None, 1), (None, 2)]
        and table.version() == 1
    )
    assert rows(table.matching(spark.createDataFrame([(1,), (None,)], "key int"))) == [
        (1, 2)
    ]


def test_merge_crawls_handles_record_split_across_batches(spark, tmp_path):
    def merge_batch(record_id: int, day: int, **positions: int) -> list[tuple]:
        crawled_at = datetime(2024, 1, day)
        links = [
            (record_id, "A", dst, pos, crawled_at) for dst, pos in positions.items()
        ]
        merged_df = merge_crawls(
            spark.createDataFrame(links, SCHEMAS["wiki_links"]), str(tmp_path)
        )
        return rows(merged_df.select("record_id", "outlinks"))

    merge_batch(1, day=1, X=1)
    assert merge_batch(1, day=1, Y=2) == [(1, ["X", "Y"])]
    assert merge_batch(2, day=2, Z=0) == [(2, ["Z"])]
    assert merge_batch(1, day=3, Y=0) == [(1, ["Y", "X"])]
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        merge_batch(1, day=1, Y=2) == [(1, ["Y", "X"])]
        and sorted(tmp_path.rglob("*")) == paths_before
    )

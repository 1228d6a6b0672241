"""End-to-end CLI tests, from argument parsing to output files."""

import bz2
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from batchlens import cli
from batchlens.plans import archive, graph, words
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    write_files,
    read_output_lines,
)

DUMP_LINES = [
    'A:<html><a href="./Nav.html">n</a><div id="bodyContent"><div><a href="../x/B.html">b</a></div>'
    '<a href="./C.html">c</a><a href="./B.html">again</a><a href="./A.html">self</a></div></html>',
    'B:<!DOCTYPE html><html><DIV id="BODYCONTENT">x & y<A href="./A.html">a</A><a name="n">n</a>'
    '<a href="./User~Z.html">z</a><!-- <a href="./Hidden.html">h</a> --></DIV></html>',
    "D:<html><div id=\"bodyContent\"><a href='./%41.html'>a</a></div></html>",
    'E:<html><p>no container<a href="./A.html">a</a>',
    'Talk~A:<html><div id="bodyContent"><a href="./Z.html">z</a></div></html>',
]


@pytest.fixture
def run(spark):
    return lambda *argv: cli.main([str(argument) for argument in argv])


def read_rank_output(output_dir: Path) -> list[tuple]:
    pairs = (line[1:-1].rsplit(",", 1) for line in read_output_lines(output_dir))
    return [(page, round(float(rank), 6)) for page, rank in pairs]


def test_top_pages_writes_in_descending_rank_order(run, tmp_path):
    dump_dir = write_files(tmp_path / "dump", one=DUMP_LINES[:2], two=DUMP_LINES[2:])
    run("top-pages", dump_dir, tmp_path / "default")
    assert read_rank_output(tmp_path / "default") == [
        ("A", 0.197724),
        ("B", 0.184829),
        ("C", 0.184829),
    ]
    run(
        "top-pages",
        dump_dir,
        tmp_path / "usual",
        "--teleport",
        0.15,
        "--conserve",
        "--top",
        2,
    )
    assert read_rank_output(tmp_path / "usual") == [("A", 0.357428), ("B", 0.236714)]


@pytest.mark.parametrize("line", ["no colon", "no colon, but a ~", ""])
def test_top_pages_fails_on_malformed_lines_unless_skipped(run, tmp_path, line):
    dump_dir = write_files(tmp_path / "dump", pages=[*DUMP_LINES, line])
    with pytest.raises(SparkRuntimeException, match="Malformed input"):
        run("top-pages", dump_dir, tmp_path / "out")
    run("top-pages", dump_dir, tmp_path / "out", "--skip-malformed", "--iterations", 1)
    assert read_rank_output(tmp_path / "out") == [
        ("A", 0.23),
        ("B", 0.185),
        ("C", 0.185),
    ]


@pytest.mark.parametrize(
    "command",
    ["word-count", "merge-word-counts", "station-mean", "sample", "top-pages"],
)
def test_existing_output_dir_is_not_overwritten(run, tmp_path, command):
    existing_dir = write_files(tmp_path, data=["a,b:c"])
    with pytest.raises(FileExistsError):
        run(command, existing_dir, existing_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


@pytest.mark.parametrize(
    "argv", [[], ["sample", "in"], ["sample", "in", "out", "more"]]
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)


@pytest.mark.parametrize("argv", [[], ["top-pages"], ["query"], ["stream"]])
def test_help(capsys, argv):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*argv, "--help"])
    assert "page" in capsys.readouterr().out


def test_load_pages(spark, run, tmp_path):
    (tmp_path / "dump.bz2").write_bytes(
        bz2.compress("É:a:b\nÉ:a:b\nB:\nU~X:c\nnone\n".encode())
    )
    run("load-pages", tmp_path / "dump.bz2", tmp_path / "pages")
    assert rows(spark.read.parquet(str(tmp_path / "pages"))) == [
        ("B", ""),
        *[("É", "a:b")] * 2,
    ]


def test_query_prints_or_writes_result(spark, run, small_data, tmp_path, capsys):
    run("query", "graph_stats", small_data)
    assert "n_vertices" in capsys.readouterr().out
    reference_sql = {
        "top_words": words.TOP_WORDS_SQL,
        "backlink_index": graph.BACKLINK_INDEX_SQL,
    }
    for name, sql in reference_sql.items():
        run("query", name, small_data, "--output", tmp_path / name)
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), small_data, sql)


def test_quarantine_contains_malformed_lines(spark, run, awkward_data, tmp_path):
    run(
        "query",
        "malformed_line_report",
        awkward_data,
        "--output",
        tmp_path / "quarantine",
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).filter(
        "job = 'top_pages'"
    )
    assert rows(quarantine_df.select("line", "reason")) == [
        ("", "no_colon"),
        ("no colon", "no_colon"),
    ]


def test_merged_readings_can_be_exported(spark, run, small_data, tmp_path):
    table_path = tmp_path / "table"
    export_path = str(tmp_path / "export")
    run(
        "merge-readings",
        table_path,
        "--archive",
        f"{small_data}/station_readings.parquet",
    )
    run("merge-readings", table_path, "--feed", f"{small_data}/weather_lines.parquet")
    run("show", table_path, "--output", export_path)
    exported_df = spark.read.parquet(export_path).drop("as_of")
    assert_matches_sql(exported_df, small_data, archive.READINGS_UPSERT_SQL)


def test_crawl_merge_and_rank_commands(spark, run, awkward_data, tmp_path):
    def run_and_read_output(command, *options):
        run(command, f"{awkward_data}/wiki_links.parquet", tmp_path / command, *options)
        run("show", tmp_path / command, "--output", tmp_path / f"{command}.export")
        return spark.read.parquet(str(tmp_path / f"{command}.export"))

    edges = brute_force.load_crawl_edges(awkward_data, per_record=True)
    links_df = run_and_read_output("merge-crawls").drop("crawled_at")
    assert_matches_sql(links_df, awkward_data, graph.WIKI_LINKS_UPSERT_SQL)
    results = {
        2: run_and_read_output("rank", "--iterations", 2),
        30: run_and_read_output("refresh-ranks"),
    }
    for iterations, ranks_df in results.items():
        assert_rows(
            ranks_df, brute_force.pagerank(edges, iterations, conserve=True).items()
        )


def test_stream(run, awkward_data, tmp_path, capsys):
    run(
        "stream",
        "station-means",
        f"{awkward_data}/weather_l*",
        tmp_path,
        "--until-caught-up",
    )
    run("show", tmp_path)
    assert "(S1)" in capsys.readouterr().out


def test_module_entry_point(tmp_path):
    input_dir = write_files(tmp_path, feed=["S1,d,TMAX,-4", "S2,d,TMAX,-3"])
    command = [sys.executable, "-m", "batchlens", "global-mean", input_dir]
    project_root = Path(cli.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert (result.returncode, result.stdout) == (0, "Mean TMAX: -3\n")

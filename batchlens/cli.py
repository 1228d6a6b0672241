"""Command-line interface with one subcommand per job, plus ``query`` and ``stream``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from batchlens.graph.crawls import record_edges
from batchlens.jobs import means, ranking, readings, sampling, wiki, words
from batchlens.plans.catalog import QUERIES
from batchlens.session import application
from batchlens.sources.files import require_path_absent
from batchlens.sources.keyed_table import read_current_snapshot
from batchlens.sources.tables import read_with_table_schema, write_table
from batchlens.streaming.catalog import STREAMS
from batchlens.streaming.plumbing import read_table_stream

# argparse settings by flag. Omitted options fall back to the job function's defaults.
_OPTION_SPECS = {
    "--skip-malformed": {
        "dest": "on_malformed",
        "action": "store_const",
        "const": "drop",
        "help": "skip malformed lines instead of failing on the first",
    },
    "--fraction": {"type": float, "help": "chance of keeping a line (default 0.03)"},
    "--seed": {"type": int, "help": "repeat a sample of the same files"},
    "--top": {
        "dest": "k",
        "type": int,
        "help": "number of pages to write (default 100)",
    },
    "--iterations": {"type": int, "help": "number of PageRank iterations (default 10)"},
    "--teleport": {
        "type": float,
        "help": "chance of jumping to a random page (default 0.85)",
    },
    "--conserve": {
        "action": "store_true",
        "help": "hand on dangling rank and lose no page",
    },
    "--archive": {"help": "Parquet rows like those of station_readings"},
    "--feed": {"help": "Parquet rows like those of weather_lines"},
    "--output": {"help": "store the result here instead of printing its first rows"},
    "--until-caught-up": {
        "action": "store_true",
        "help": "stop once the present files are done",
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("batchlens").setLevel(logging.INFO)
    with application(f"batchlens {command}") as spark:
        job(spark, **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "batchlens", description="Text, weather and link-graph jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, job: Callable, usage: str, /, **overrides: dict
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for argument in usage.split():
            subparser.add_argument(
                argument, **(_OPTION_SPECS | overrides).get(argument, {})
            )
        return subparser

    path_args = "input_path output_path"
    ranking_options = "--iterations --teleport"
    add_command("word-count", words.word_count_job, path_args)
    add_command(
        "merge-word-counts",
        words.merge_word_counts_job,
        "input_paths output_path",
        input_paths={"nargs": "+"},
    )
    add_command("global-mean", _print_global_mean, "input_path --skip-malformed")
    add_command("station-mean", means.station_mean_job, f"{path_args} --skip-malformed")
    add_command(
        "update-station-means", means.update_station_means_job, "input_path state_path"
    )
    add_command(
        "load-readings",
        readings.load_readings_job,
        "input_path table_path quarantine_path",
    )
    add_command("merge-readings", _merge_readings, "table_path --archive --feed")
    add_command(
        "sample", sampling.sample_job, f"{path_args} --fraction --seed --skip-malformed"
    )
    add_command(
        "top-pages",
        wiki.top_pages_job,
        f"{path_args} --top {ranking_options} --conserve --skip-malformed",
    )
    add_command("load-pages", wiki.load_pages_job, "input_path table_path")
    add_command("merge-crawls", _merge_crawls, "crawls_path table_path")
    add_command("rank", _rank_pages, f"crawls_path state_path {ranking_options}")
    add_command("refresh-ranks", _refresh_ranks, "crawls_path table_path --teleport")
    add_command("show", _show_table, "table_path --output")
    query_parser = add_command(
        "query", _run_query, "name data_dir --output", name=_choice_argument(QUERIES)
    )
    query_parser.epilog = _format_choices(QUERIES)
    stream_parser = add_command(
        "stream",
        _run_stream,
        f"name {path_args} --until-caught-up --files-per-batch",
        name=_choice_argument(STREAMS),
    )
    stream_parser.epilog = _format_choices(
        {name: stream.start for name, stream in STREAMS.items()}
    )
    return parser


def _print_global_mean(spark: SparkSession, **arguments) -> None:
    """Print the mean of all TMAX readings in raw weather files, truncated to an integer."""
    mean = means.global_mean_job(spark, **arguments).first()["mean_tmax"]
    print("No TMAX readings" if mean is None else f"Mean TMAX: {mean}")


def _merge_readings(
    spark: SparkSession,
    table_path: str,
    archive: str | None = None,
    feed: str | None = None,
) -> None:
    """Merge archive rows and feed lines into a table of current readings."""
    current_readings = readings.CurrentReadings(spark, table_path)
    if archive:
        current_readings.merge_archive(
            read_with_table_schema(spark, archive, "station_readings")
        )
    if feed:
        current_readings.merge_feed(
            read_with_table_schema(spark, feed, "weather_lines")
        )


def _merge_crawls(spark: SparkSession, crawls_path: str, table_path: str) -> None:
    """Merge crawl records into a table of each page's current out-links."""
    ranking.merge_crawls(
        read_with_table_schema(spark, crawls_path, "wiki_links"), table_path
    )


def _rank_pages(spark: SparkSession, crawls_path: str, **arguments) -> None:
    """Run PageRank on crawled pages, checkpointing each iteration so a rerun can resume."""
    edges = record_edges(read_with_table_schema(spark, crawls_path, "wiki_links"))
    ranking.resumable_pagerank(edges, **arguments)


def _refresh_ranks(spark: SparkSession, crawls_path: str, **arguments) -> None:
    """Refresh a table of converged ranks from the crawled links."""
    ranking.refresh_ranks(
        record_edges(read_with_table_schema(spark, crawls_path, "wiki_links")),
        **arguments,
    )


def _show_table(
    spark: SparkSession, table_path: str, output: str | None = None
) -> None:
    """Print or export the current snapshot of a table maintained by a job or stream."""
    _write_or_show(read_current_snapshot(spark, table_path), output)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    query = QUERIES[name]
    if output and "output" in inspect.signature(query).parameters:
        query(spark, data_dir, output)
        return
    if output:
        require_path_absent(spark, output)
    _write_or_show(query(spark, data_dir), output)


def _run_stream(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    until_caught_up: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming query over Parquet files as they arrive in a directory."""
    stream = STREAMS[name]
    stream_df = read_table_stream(spark, input_path, stream.table, files_per_batch)
    stream.start(stream_df, output_path, until_caught_up).awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_table(df, output)
    else:
        df.show(truncate=60)


def _choice_argument(choices: dict) -> dict:
    return {
        "choices": list(choices),
        "metavar": "name",
        "help": "one of the names below",
    }


def _format_choices(functions: dict[str, Callable]) -> str:
    return "\n".join(
        f"  {name:28}{_docstring_summary(function)}"
        for name, function in functions.items()
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")

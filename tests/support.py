"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from batchlens.sources.tables import SCHEMAS


def make_lines_df(spark, lines: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame([(line,) for line in lines], "line string")


def make_edges_df(spark, edges: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(edges), "src string, dst string")


def write_files(folder: Path, **files: Iterable[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in an order that is robust to floating-point rounding errors."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual, expected = rows(df), _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"


def assert_top_k(actual: dict, scores: dict, k: int) -> None:
    """Assert that ``actual`` is the top ``k`` of ``scores``, treating near-equal scores as ties."""
    top_scores = sorted(scores.values(), reverse=True)[:k]
    assert len(actual) == len(top_scores)
    assert all(
        math.isclose(score, scores[key], rel_tol=1e-9) for key, score in actual.items()
    )
    assert all(
        _is_close(*pair, 1e-9)
        for pair in zip(sorted(actual.values(), reverse=True), top_scores)
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    result = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(unsorted_rows, key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected

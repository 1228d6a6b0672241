"""Assertion helpers shared across test modules."""

from collections import defaultdict

import duckdb
from pyspark.sql import DataFrame

from tests.support import assert_rows


def assert_matches_reference_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for table in "documents", "embeddings":
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def sequence_sizes(packed_rows, capacity: int) -> dict[int, int]:
    """Return each sequence's size, asserting it has no gaps or overlaps and fits ``capacity``."""
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert max(sizes.values()) <= capacity
    return sizes

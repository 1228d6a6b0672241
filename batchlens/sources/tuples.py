"""Text files of unescaped ``(key,value)`` lines, the output format of the file jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.malformed import filter_valid_rows
from batchlens.sources.text import read_lines


def write_tuples(df: DataFrame, path: str) -> None:
    """Write a two-column DataFrame as ``(key,value)`` lines. Fails if the path exists.

    Nothing is quoted or escaped. Doubles keep full precision; small ones print like ``1.0E-4``.
    """
    if len(df.columns) != 2:
        raise ValueError(f"Expected a key and a value column, got {df.columns}.")
    df.select(F.format_string("(%s,%s)", *df.columns)).write.mode("errorifexists").text(
        path
    )


def read_tuples(
    spark: SparkSession,
    path: str | list[str],
    key_col: str = "key",
    value_col: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Parse ``(key,value)`` lines into two columns. A malformed line fails the job.

    The format has no escaping, so only one field can contain commas. Numeric values contain none,
    so the line is split at the last comma; for string values it is split at the first.
    """
    line = F.col("line")
    lines = filter_valid_rows(
        read_lines(spark, path), line.like("(%,%)"), "not a (key,value) line"
    )
    pattern = (
        r"(?s)\(([^,]*),(.*)\)" if value_type == "string" else r"(?s)\((.*),([^,]*)\)"
    )
    return lines.select(
        F.regexp_extract(line, pattern, 1).alias(key_col),
        F.regexp_extract(line, pattern, 2).cast(value_type).alias(value_col),
    )

"""Readers for the line-based input formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.malformed import OnMalformed
from batchlens.operators.pages import split_pages
from batchlens.operators.readings import split_readings
from batchlens.sources.tables import create_file_stream_reader


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, a directory (recursively) or a glob into a ``line`` column, one row per line.

    Lines end at LF, CRLF or CR. Compressed files are recognised by their extension, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    return _as_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of files that arrive in a directory, decoded as in :func:`read_lines`."""
    return _as_lines(create_file_stream_reader(spark).text(input_dir))


def read_lines_by_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return :func:`read_lines` output with a ``file_name`` column, and all input file names.

    Each name is the file's full, percent-decoded URI. Filtering on it prunes entire files.
    """
    lines = read_lines(spark, path).select(
        _file_name(F.col("_metadata.file_path")), "line"
    )
    input_files_df = spark.createDataFrame(lines.inputFiles(), "string")
    return lines, input_files_df.select(_file_name(F.col("value")))


def read_readings(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read headerless weather files as ``(station_id, obs_date, element, raw_value)`` strings."""
    return split_readings(read_lines(spark, path), on_malformed)


def read_pages(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read a wiki dump of ``name:html`` lines as ``(page, html)``."""
    return split_pages(read_lines(spark, path), on_malformed)


def _as_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(F.make_valid_utf8("value").alias("line"))


def _file_name(uri: Column) -> Column:
    """Normalise and decode a URI. Spark may report the same file as ``file:/a`` or ``file:///a``."""
    normalised_uri = F.regexp_replace(uri, "^([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(normalised_uri, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )

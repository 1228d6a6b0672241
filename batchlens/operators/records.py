"""Parse lines as keyed records: a key, a separator and an opaque payload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.malformed import OnMalformed, filter_valid_rows


def split_key(
    lines: DataFrame, sep: str = ",", on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Split ``line`` into ``record_key`` and ``payload`` at the first separator.

    The payload includes the separator, so concatenating the two reconstructs the line. A line
    without a separator is malformed.
    """
    line = F.col("line")
    return (
        filter_valid_rows(lines, line.contains(sep), f"no {sep!r}", on_malformed)
        .withColumn("record_key", F.substring_index(line, sep, 1))
        .withColumn("payload", F.substr(line, F.instr(line, sep)))
        .drop("line")
    )


def filter_payload(records: DataFrame, sep: str = ",") -> DataFrame:
    """Drop records that have nothing after the separator."""
    return records.filter(F.length("payload") > len(sep))


def parse_keyed_records(
    lines: DataFrame, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse comma-separated lines into keyed records, dropping those with an empty payload."""
    return filter_payload(split_key(lines, on_malformed=on_malformed))

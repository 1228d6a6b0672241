"""Preflight validation to find input lines that would fail a job in strict mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.readings import add_measure_rejection_reason


def find_invalid_lines(weather_lines: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return ``(job, line_id, file_name, reason, line)`` for every line each job would reject.

    The ``mean`` and ``sample`` jobs read the weather feed; ``top_pages`` reads the wiki dump.
    """
    line = F.col("line")
    id_cols = ["line_id", "file_name", "line"]
    weather = add_measure_rejection_reason(weather_lines).select(
        *id_cols,
        F.col("reason").alias("mean"),
        F.when(~line.contains(","), "no_comma").alias("sample"),
    )
    dump = dump_lines.select(
        *id_cols, F.when(~line.contains(":"), "no_colon").alias("top_pages")
    )
    return (
        weather.unpivot(id_cols, None, "job", "reason")
        .union(dump.unpivot(id_cols, None, "job", "reason"))
        .filter(F.isnotnull("reason"))
        .select("job", "line_id", "file_name", "reason", "line")
    )

"""Error handling for malformed input lines."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OnMalformed = Literal["fail", "drop"]


def filter_valid_rows(
    df: DataFrame,
    is_valid: Column,
    reason: str,
    on_malformed: OnMalformed = "fail",
    context_col: str = "line",
) -> DataFrame:
    """Keep rows that satisfy ``is_valid``, and either drop invalid rows or fail on the first one.

    The error message includes ``reason`` and the row's ``context_col`` value. The check is a
    filter rather than a column, so Spark can't prune it as unused.
    """
    if on_malformed == "drop":
        return df.filter(is_valid)
    if on_malformed == "fail":
        message = F.format_string(
            "Malformed input, %s: '%.200s'", F.lit(reason), context_col
        )
        return df.filter(F.when(is_valid, True).otherwise(F.raise_error(message)))
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}.")

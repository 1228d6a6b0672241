"""Joins and running totals that keep tasks balanced when keys are skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.lineage import spill


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle and no downstream operator relies on their partitioning. Joining rows to their own
    per-key aggregates meets neither condition. Adding the keys' hash as an extra join key forces
    dedicated shuffles, so Spark is free to split them, or to broadcast a small lookup table.

    An inner join is implemented as a left join and a filter, so that Spark doesn't broadcast ``df``
    instead and produce all matches for the hot key in one task.
    """
    key_hash = F.hash(*keys)
    hashed_lookup = lookup.withColumns({"_route": key_hash, "_match": key_hash})
    joined = df.withColumn("_route", key_hash).join(
        hashed_lookup, [*keys, "_route"], "left"
    )
    if how == "inner":
        joined = joined.filter(F.col("_route").eqNullSafe(F.col("_match")))
    return joined.drop("_route", "_match")


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``max_rows``. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= max_rows else df


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``."""
    numbered = add_running_totals(df, keys, order_by, F.lit(1))
    return numbered.toDF(*df.columns, "place", "group_size")


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], value: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value`` within each group.

    A plain window would process each group in one task. Instead, rows are range-partitioned by the
    sort order, so a large group spans many partitions. Each partition is summed independently and
    offset by the totals of the preceding partitions. ``keys`` must not be null, and ``order_by``
    should leave no ties.
    """
    partitioned = spill(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *range_keys,
            (F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(value).over(running_window)
    with_offsets = partitioned.join(offsets, range_keys, "left")
    return with_offsets.select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )

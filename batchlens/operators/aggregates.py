"""Global and per-key counts, sums and means of integer values.

Sums are 64-bit and nulls are ignored. Partial aggregation runs in each task before the shuffle, so
hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(value: Column | str) -> Column:
    """Divide the integer sum by the count. Unlike ``avg``, this is independent of row order."""
    return F.try_divide(F.sum(value), F.count(value))


def truncated_mean(value: Column | str) -> Column:
    """Return the mean truncated toward zero (-7 / 5 gives -1), or null if there are no values."""
    return F.call_function("div", F.sum(value), F.nullifzero(F.count(value)))


def global_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``count``."""
    return df.agg(F.count("*").alias("count"))


def global_sum(df: DataFrame, value: str) -> DataFrame:
    """Return a single row with the sum as ``total``, which is null if there are no values."""
    return df.agg(F.sum(value).alias("total"))


def global_mean(df: DataFrame, value: str, truncate: bool = True) -> DataFrame:
    """Return a single row with ``count``, ``total`` and ``mean``, computed in one pass."""
    mean = truncated_mean(value) if truncate else exact_mean(value)
    return df.agg(
        F.count(value).alias("count"), F.sum(value).alias("total"), mean.alias("mean")
    )


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the sum of ``value`` per key as ``total``."""
    return df.groupBy(key).agg(F.sum(value).alias("total"))


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the number of rows per key as ``count``."""
    return df.groupBy(key).count()


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the ``count``, ``total`` and ``mean`` of ``value`` per key in a single shuffle."""
    return df.groupBy(key).agg(
        F.count(value).alias("count"),
        F.sum(value).alias("total"),
        exact_mean(value).alias("mean"),
    )


def join_aggregates(
    left: DataFrame, right: DataFrame, key: str, prefixes: tuple[str, str] = ("", "")
) -> DataFrame:
    """Inner join two per-key aggregates on ``key``.

    ``prefixes`` are prepended to each side's non-key column names to disambiguate them.
    """

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(*(name if name == key else prefix + name for name in df.columns))

    return add_prefix(left, prefixes[0]).join(add_prefix(right, prefixes[1]), key)

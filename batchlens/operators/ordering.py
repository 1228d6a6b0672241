"""Top-k selection, overall or per group, without a full sort or collect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, score_col: str, key_col: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` rows by descending ``score_col``, then ascending ``key_col``."""
    return df.orderBy(F.desc(score_col), key_col).limit(k)


def top_k_with_rank(
    df: DataFrame, score_col: str, key_col: str, k: int = 100
) -> DataFrame:
    """Return :func:`top_k` with a 1-based rank, ``place``, as the first column."""
    rank = F.row_number().over(Window.orderBy(F.desc(score_col), key_col))
    return top_k(df, score_col, key_col, k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, score_col: str, key_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``score_col``, breaking ties by lowest ``key_col``."""
    return limit_per_group(df, [group_col], [F.desc(score_col), F.asc(key_col)], k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the first when sorted by ``order_cols`` in descending order."""
    return limit_per_group(df, keys, [F.desc(name) for name in order_cols], 1)


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: list[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group according to ``order_by``.

    Spark applies this limit in every task before the shuffle, which reduces skew from hot keys.
    That holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    ranked = df.withColumn("_nth", F.row_number().over(window))
    return ranked.filter(F.col("_nth") <= k).drop("_nth")

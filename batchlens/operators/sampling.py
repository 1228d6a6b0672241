"""Bernoulli sampling by row or by key, and exact stratified sampling."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.draws import is_sampled, uniform_hash
from batchlens.operators.lineage import spill
from batchlens.operators.skew import skew_join, add_row_numbers

DEFAULT_FRACTION = 0.03
DEFAULT_SEED = 42

# Upper bound on the probability that a stratum has too few candidates to fill its quota.
_SHORTFALL_RISK = 1e-30


def bernoulli_sample(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
    key: Column | str | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``, without a shuffle.

    Without a ``key``, rows are sampled independently, and a ``seed`` reproduces the sample only
    if the input partitioning and order are unchanged. With a ``key``, sampling depends only on the
    key and seed: rows that share a key are kept or dropped together, and null keys are dropped.
    """
    _check_fraction(fraction)
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    key = F.col(key) if isinstance(key, str) else key
    return df.filter(is_sampled(key, fraction, DEFAULT_SEED if seed is None else seed))


def stratified_sample(
    df: DataFrame,
    group_col: str,
    id_col: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample exactly ``fraction`` of the rows in each non-null group, rounded up.

    Each row's unique ``id_col`` is hashed to a uniform score, and the lowest scores are selected.
    Only rows below a threshold slightly above ``fraction`` are candidates, so only those are sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    _check_fraction(fraction)
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    n_rows = F.count("*")
    sample_size = F.call_function(
        "div", n_rows * numerator + denominator - 1, F.lit(denominator)
    )
    gamma = -math.log(_SHORTFALL_RISK) / n_rows
    quotas = df.groupBy(group_col).agg(
        sample_size.alias("_quota"),
        (fraction + gamma + F.sqrt(gamma * gamma + 2 * fraction * gamma)).alias(
            "_cutoff"
        ),
    )
    scored = df.withColumn("_draw", uniform_hash(F.col(id_col), seed))
    candidates = skew_join(scored, spill(quotas), [group_col]).filter(
        F.col("_draw") < F.col("_cutoff")
    )
    is_selected = F.when(
        F.col("group_size") >= F.col("_quota"), F.col("place") <= F.col("_quota")
    ).otherwise(F.raise_error(f"Too few rows were shortlisted; is {id_col} unique?"))
    return (
        add_row_numbers(candidates, [group_col], ["_draw", id_col])
        .filter(is_selected)
        .select(df.columns)
    )


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}.")

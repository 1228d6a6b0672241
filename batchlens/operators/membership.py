"""Bloom filters for pruning rows with no join match before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 16
# Cap the filter at 8 MiB. Above _MAX_KEYS, its false positive rate is too high to be useful.
_MAX_BITS = 2**26
_MAX_KEYS = _MAX_BITS // 4


def build_bloom_filter_predicate(keys: DataFrame, n_keys: int) -> Column:
    """Build a predicate that tests whether a row might match ``keys`` on the same columns.

    False positives are possible, but false negatives are not. Column types must match on both
    sides. ``n_keys`` only sizes the filter. This uses Spark's internal runtime join Bloom filter,
    which has no Python API.
    """
    if not 0 < n_keys <= _MAX_KEYS:
        return F.lit(True)
    key_hash = F.xxhash64(*keys.columns)
    n_bits = min(n_keys * _BITS_PER_KEY, _MAX_BITS)
    size_args = [F.lit(size).cast("bigint") for size in (n_keys, n_bits)]
    jvm_sql = keys.sparkSession._jvm.org.apache.spark.sql
    expr_utils = jvm_sql.classic.ExpressionUtils
    expressions = jvm_sql.catalyst.expressions

    def call_catalyst(expr_class, *args: Column) -> Column:
        return Column(
            expr_utils.column(
                expr_class(*(expr_utils.expression(arg._jc) for arg in args))
            )
        )

    bloom_filter = keys.agg(
        call_catalyst(expressions.aggregate.BloomFilterAggregate, key_hash, *size_args)
    ).scalar()
    return call_catalyst(
        expressions.BloomFilterMightContain, bloom_filter, key_hash
    ).eqNullSafe(True)

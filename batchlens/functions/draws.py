"""Random-looking draws that depend only on a key, so that reruns and retried tasks agree."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of all keys.

    A key is drawn if the first 32 bits of ``md5("<seed>:<key>")`` are below that fraction of 2^32,
    which any other tool can reproduce.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    highest_drawn = f"{int(fraction * 2**32) - 1:08x}"
    return digest.substr(1, 8) <= highest_drawn


def uniform_hash(key: Column, seed: int) -> Column:
    """A number spread evenly over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)

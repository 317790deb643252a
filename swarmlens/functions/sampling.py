"""Deterministic sampling based on a hash of the row key, so task retries produce the same values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(*key_columns: Column | str, seed: int = 0) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)

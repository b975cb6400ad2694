"""Deterministic pseudo-random values derived only from a seed and a row key.

Unlike ``rand``, they are stable across row reordering, repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def random_long(key_col: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit integer. Distinct ``bigint`` keys never collide."""
    return xxhash64(lit(seed).cast("long"), key_col)


def uniform(key_col: str, seed: int) -> Column:
    """Return a pseudo-random value uniformly distributed in [0, 1)."""
    return shiftrightunsigned(random_long(key_col, seed), 64 - _DOUBLE_BITS) / float(
        1 << _DOUBLE_BITS
    )

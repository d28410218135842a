"""Deterministic pseudo-random numbers generated by hashing a row's key.

Unlike ``rand`` and ``randomSplit``, they don't depend on row order, file layout or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

from keepline.policy import SEED

_MANTISSA_BITS = 53


def random_uniform_by_key(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent values."""
    key_hash = xxhash64(lit(seed), lit(salt), *keys)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def random_int_by_key(
    salt: str, n: Column | int, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniform integer from 0 to ``n - 1`` per key."""
    return floor(random_uniform_by_key(salt, *keys, seed=seed) * n).cast("int")

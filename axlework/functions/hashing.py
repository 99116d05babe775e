"""Deterministic pseudo-random values derived from a seed and a row's key.

``rand()`` depends on partitioning, so its output can change across clusters and task retries.
Hashing the key avoids this.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash_key(*key: Column | str, seed: int = SEED) -> Column:
    """Return the MD5 hex digest of ``key|seed``. Sorting by it gives the same pseudo-random order in any engine."""
    return F.md5(F.concat_ws("|", *key, F.lit(seed)))


def uniform(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}|{seed}"), key), 12)
    return (bits + 0.5) / float(2**52)


def normal(
    key: Column | str, salt: str, mean: float, std: float, seed: int = SEED
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, f"{salt}.radius", seed)))
    return mean + std * radius * F.cos(
        2 * math.pi * uniform(key, f"{salt}.angle", seed)
    )

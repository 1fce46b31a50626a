"""Deterministic pseudorandom values that depend only on a seed and a row's key.

Unlike ``rand``, the values are stable across partitioning, batching and task retries, and a
redelivered row gets the same value as the original.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farfield.parameters import check_seed


def uniform(seed: int, namespace: str, *keys: str | Column) -> Column:
    """Return a uniform value in ``[0, 1)``. Different namespaces give independent values for the same key."""
    check_seed(seed)
    key_hash = F.xxhash64(F.lit(f"{seed}:{namespace}"), *keys)
    return F.shiftrightunsigned(key_hash, 11) * 2.0**-53


def salt_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to an evenly distributed salt in ``[0, num_buckets)``, for splitting skewed groups."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))

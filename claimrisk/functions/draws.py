"""Deterministic pseudo-random values.

Each value is a seeded hash of the row key, so it is stable across partitioning changes and
task retries. Values generated in different namespaces are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42


def seeded_hash(key: Column | str, namespace: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash ``key`` to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{namespace}:{seed}"), key)


def seeded_randint(
    key: Column | str, num_values: int, namespace: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash ``key`` to a uniformly distributed integer from 0 to ``num_values - 1``."""
    return pmod(seeded_hash(key, namespace, seed), lit(num_values))

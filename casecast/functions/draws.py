"""Deterministic pseudo-random values derived by hashing a key and a seed.

Results are stable across row order, partitioning and task retries, and can be reproduced in any
SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_BITS = 60


def seeded_hash(salt: str, seed: int = DEFAULT_SEED, key: str = "trace_id") -> Column:
    """Hash each key to a uniform integer below ``2 ** HASH_BITS``, independent across salts."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def sample_cut_point(n_events: Column, seed: int = DEFAULT_SEED) -> Column:
    """Sample a case's cut point uniformly from 1 to ``n_events - 1``, or 1 for a single event."""
    return cut_point_from_hash(cut_point_hash(seed), n_events)


def cut_point_hash(seed: int = DEFAULT_SEED) -> Column:
    """Return the per-case hash used by ``sample_cut_point``."""
    return seeded_hash("cut", seed)


def cut_point_from_hash(hash_value: Column, n_events: Column) -> Column:
    """Derive a case's cut point from a precomputed ``cut_point_hash``."""
    return 1 + hash_value % F.greatest(n_events - 1, F.lit(1))

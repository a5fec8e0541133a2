"""Seeded, partition-independent hashing for exact, repeatable sampling.

``h(seed, salt, key)`` is the first 8 hex digits of ``md5('<seed>:<salt>:<key>')``
read as an unsigned 32-bit integer. It depends only on the row's key, so a
sample, split or fold assignment built from it is the same at any partitioning,
row order or executor retry, and any SQL engine with md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(salt: str, key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit hash of ``key`` for a given seed and salt, as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_uniform(salt: str, key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Deterministic draw in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(salt, key, seed).cast("double") / F.lit(4294967296.0)

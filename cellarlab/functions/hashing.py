"""Reproducible hash-based fold and sampling assignments.

A key's fold depends only on the key: the first 8 hex digits of
``md5('<seed>:<key>')`` read as an unsigned 32-bit integer.  No shuffle, no
dependence on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(key: Column, seed: int | Column) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of md5 of ``'<seed>:<key>'``."""
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_c.cast("string"), F.lit(":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_fold(key: Column, k: int, seed: int | Column = 42) -> Column:
    """Fold number in ``0..k-1``."""
    return F.pmod(hash32(key, seed), F.lit(k)).cast("int")


def hash_unit(key: Column, seed: int | Column) -> Column:
    """A reproducible pseudo-uniform number in [0, 1)."""
    return hash32(key, seed) / F.lit(float(2 ** 32))

"""Repeatable randomness: uniform draws that depend only on a seed, a purpose and a key.

``rand(seed)`` depends on how rows happen to be partitioned, so a retried task or a different
cluster size would change a split.  Instead a draw is the first 32 bits of
``md5("<seed>:<purpose>:<key>")`` divided by 2**32: the same on every run, every partitioning
and every engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def keyed_uniform(seed: int | Column, purpose: str, *keys: Column) -> Column:
    """A number in [0, 1) fixed by ``seed``, ``purpose`` and the key columns."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", seed_col.cast("string"), F.lit(purpose),
                       *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_32)


def keyed_flag(seed: int | Column, purpose: str, p: float | Column, *keys: Column) -> Column:
    """True with chance ``p``, repeatably per key."""
    prob = p if isinstance(p, Column) else F.lit(float(p))
    return keyed_uniform(seed, purpose, *keys) < prob

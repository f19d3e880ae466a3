"""Joins of the large trip side with the small weather side.

Trips join weather on the day, a key with only a few hundred values per year,
so a shuffle join would put each whole day in one task. The weather side is
broadcast when a bounded count shows it fits; otherwise the trip side is
salted so that every day is spread over many tasks, and each weather row is
replicated once per salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest weather side, in rows, that is broadcast to every task.
BROADCAST_ROWS = 1_000_000
# Tasks each join key is spread over when the small side is too big to broadcast.
SALT_BUCKETS = 64


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_by_key(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``big`` with ``small`` on ``big_key == small_key`` (inner or left).

    Broadcasts ``small`` behind a row-count check; beyond the limit it falls
    back to a salted shuffle join, which keeps every row of both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_by_key supports inner and left joins")
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    salt = "_join_salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    spread_small = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond: Column = (salted_big[big_key] == spread_small[small_key]) & (
        salted_big[salt] == spread_small[salt]
    )
    return salted_big.join(spread_small, cond, how).drop(salted_big[salt]).drop(spread_small[salt])


def prefixed(df: DataFrame, prefix: str = "wx_") -> DataFrame:
    """Rename every column to ``prefix`` + its name without leading underscores."""
    return df.select(*[F.col(f"`{c}`").alias(prefix + c.lstrip("_")) for c in df.columns])

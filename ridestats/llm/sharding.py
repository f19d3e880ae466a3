"""Deal rows into shards of exact size, in uniformly random order.

Rows are first spread over many blocks by a hash of their content. A matrix of
counts, drawn from the multivariate hypergeometric distribution, then says how
many rows each block sends to each shard: exactly the counts that a uniform
shuffle of all rows would produce. Each block permutes its rows and deals them
out by that matrix; each shard permutes what it receives.

Every choice follows from a seed and the rows themselves, so a task that runs
again after a lost executor repeats it. Rows equal in id and text are
interchangeable. Any row gets a shard, also one with null id or text.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task permutes, and the most blocks that the matrix has rows for.
BLOCK_ROWS = 20_000
MAX_BLOCKS = 10_000


def hypergeometric(rng: np.random.Generator, total: int, marked: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked``; any size.

    Sums the probabilities outwards from the likeliest count, as far as
    double precision can tell them from zero.
    """
    low, high = max(0, drawn - (total - marked)), min(drawn, marked)
    if low == high:
        return low
    likeliest = min(max((drawn + 1) * (marked + 1) // (total + 2), low), high)
    share = marked / total
    reach = math.ceil(12 * math.sqrt(drawn * share * (1 - share)) + 40)
    low, high = max(low, likeliest - reach), min(high, likeliest + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log((marked - k) * (drawn - k)) - np.log((k + 1) * (total - marked - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.exp(logs - logs.max())
    return low + int(np.searchsorted(np.cumsum(chances), rng.random() * chances.sum(), side="right").clip(0, high - low))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for b, rows in enumerate(block_rows):
        left = sum(room)
        for s in range(shards):
            matrix[b, s] = hypergeometric(rng, left, room[s], rows) if rows else 0
            rows -= int(matrix[b, s])
            left -= room[s]
            room[s] -= int(matrix[b, s])
    return matrix


def _dealt(docs: DataFrame, payload: Column, identity: list[Column], shards: int, blocks: int, seed: int, plan: DataFrame) -> DataFrame:
    """Rows of ``docs`` with their shard, and the part of the shard that will permute them."""
    rows = docs.select(
        payload.alias("payload"),
        F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(blocks)).alias("block"),
        F.xxhash64(F.lit(seed + 1), *identity).alias("order"),
        F.xxhash64(F.lit(seed + 2), *identity).alias("order_in_shard"),
    )
    place = F.row_number().over(Window.partitionBy("block").orderBy("order", "order_in_shard"))
    parts = max(1, blocks // shards)
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(plan), "block")
        .withColumn("shard", F.expr("size(filter(ends, e -> e < place))"))
        .withColumn("part", F.pmod("order_in_shard", F.lit(parts)))
        .select("payload", "shard", "part", "order", "order_in_shard")
    )


def shard(
    docs: DataFrame, shards: int, seed: int = 11, blocks: int | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all, if not given) with ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``slot`` is the place in the shard, without gaps. Columns of these two names in ``docs`` are replaced.
    """
    identity = [F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))), F.length("text")]
    if blocks is None:
        blocks = min(MAX_BLOCKS, max(1, docs.count() // BLOCK_ROWS))
    counted = docs.groupBy(F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(blocks)).alias("block")).count()
    found = {r["block"]: r["count"] for r in counted.collect()}
    matrix = communication_matrix([found.get(b, 0) for b in range(blocks)], shards, seed)
    ends = np.cumsum(matrix, axis=1)[:, :-1]
    plan = docs.sparkSession.createDataFrame(
        [(b, [int(e) for e in row]) for b, row in enumerate(ends)], "block bigint, ends array<bigint>"
    )

    # Where each part of a shard begins follows from narrow rows alone; the documents move only in the second pass.
    sizes = _dealt(docs, F.lit(None), identity, shards, blocks, seed, plan).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    kept = [c for c in keep or docs.columns if c.lower() not in ("shard", "slot")]
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order_in_shard", "order"))
    return (
        _dealt(docs, F.struct(*kept), identity, shards, blocks, seed, plan)
        .join(begins, ["shard", "part"])
        .withColumn("slot", F.col("begin") + inside - 1)
        .select("payload.*", "shard", "slot")
    )

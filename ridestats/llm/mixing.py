"""Mix sources to target weights by systematic sampling.

Every document of a source is expected equally often: the source's target
divided by its size. Documents are put in an order, their expected copies are
summed up in it from one random offset, and a document is taken once for each
whole number that the sum passes at it. Similar sizes stand next to each other
in that order, so the words taken stay close to the target.

The order is kept in blocks that one task can sort; where a block begins comes
from the counts of all blocks. No source, however large, meets in one task.

A null text has size 0. Documents without a source form a source of their own,
which comes last. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The words to take from each source, from rows (source, source_size).

    Sources in code point order weigh ``weights``, repeating, and share
    ``share`` times all words. No target exceeds ``most`` times its source; the
    excess goes to the others by weight. That is a common level: sources whose
    limit lies below their part of it are filled, the others get their part.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = ranked.withColumn("level", (total - filled_before) / weight_left)
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def expected_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    seed: int = 5,
    blocks: int | None = None,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs doc_id, text and source; of these only what is kept moves between tasks.
    """
    blocks = blocks or docs.count() // BLOCK_ROWS + 1
    rows = docs.select(
        F.struct(*keep).alias("payload"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
    )
    size_class = F.floor(F.log2(F.col("size") + 1) * 2)
    block = F.struct(size_class.alias("size_class"), F.pmod("order", F.lit(blocks)).alias("part"))
    name = F.concat_ws(":", "block.size_class", "block.part", F.concat(F.lit("="), F.col("source")))
    rows = rows.withColumn("block", block).withColumn("block_name", name)

    counted = rows.groupBy("source", "block", "block_name").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        counted.withColumn("begin", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("block_name", "begin", "source_size", "target", F.col("source").alias("of"))
    )

    place = F.col("begin") + F.row_number().over(Window.partitionBy("block_name").orderBy("size", "order"))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        rows.join(begins, "block_name")
        .withColumn("place", place)
        .withColumn("copies", F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset))
        .select("payload.*", "size", "source_size", "target", "copies")
    )


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with its own columns only."""
    row = F.struct(*docs.columns).alias("document")
    counted = expected_copies(docs.select(row, "doc_id", "text", "source"), keep=("document",), **how)
    return counted.select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")

"""Groups of near duplicates: SuperMinHash signatures, banding, exact verification, union-find.

A document's set holds its distinct runs of five words (letters A-Z count as
a-z). Documents whose sets share at least 75% of their union are linked, and
linked documents form a group.

1. Each text gets a signature of 128 values. As in SuperMinHash, an element
   offers its values in the order of its own random permutation of the slots;
   the rank in that order is part of the value, so a text is finished as soon
   as every slot holds a lower rank than the next one.
2. Documents with equal sets become one class. Signatures are cut into 32 bands
   of four values; classes that agree in a band are candidates. A pair at the
   limit of 75% is missed once in 200,000 times, a closer pair less often.
3. Candidates are confirmed on their full sets. Small band buckets give their
   few pairs. Large ones are dealt out in blocks; a task compares two blocks,
   skips what a chain of links has joined already, and returns only the links
   that join something, never all pairs.
4. Links are joined to groups by hooking each node to its smallest neighbour,
   again and again, until every group is a star.

Documents without words have empty sets and stay alone. A document without an
id joins its group but never stands for it; it is kept if no member has an id.
Rows sharing an id are each compared with their own text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ridestats.llm import words
from ridestats.sources.tables import TableStore
from ridestats.tasks import ship_by_value

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SLOTS = 128  # a power of two
BANDS = 32

# Buckets up to this size give pairs; larger ones are compared in blocks of so many members.
SMALL_BUCKET = 16
BLOCK_MEMBERS = 1000
# Signatures agreeing less than this belong to sets below the limit: it is five standard deviations away.
MIN_AGREEMENT = 0.55
# Bits of the filter for texts whose full sets are needed: half a megabyte.
FILTER_BITS = 22

_RANK_BITS = np.uint64(56)


def shingles(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their bounds by text; a shorter text is one shingle."""
    runs, at = words.windows(found, SHINGLE_WORDS)
    text_of = found.text_of()[at]
    sizes = np.diff(found.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = np.array([_joined(found.hashes[found.bounds[t] : found.bounds[t + 1]]) for t in short], dtype=np.uint64)
    runs, text_of = np.concatenate([runs, whole]), np.concatenate([text_of, short])
    order = np.lexsort((runs, text_of))
    runs, text_of = runs[order], text_of[order]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text_of[1:] != text_of[:-1])
    return runs[first], np.searchsorted(text_of[first], np.arange(len(sizes) + 1))


def _joined(hashes: np.ndarray) -> np.ndarray:
    joined = np.full(1, len(hashes), dtype=np.uint64)
    for h in hashes:
        joined = words.mix(joined + h)
    return joined[0]


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, a row of ``SLOTS`` values for each set."""
    sets = len(bounds) - 1
    found = np.full((sets, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat, last = found.reshape(-1), np.uint64(SLOTS - 1)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for rank in range(SLOTS):
        if not len(elements):
            break
        # The slot of this rank in the element's own permutation: steps that each are one-to-one on the slots.
        turn = elements >> np.uint64(40)
        slot = ((np.uint64(rank) + elements) * (turn | np.uint64(1))) & last
        slot ^= slot >> np.uint64(4)
        slot = (slot * ((turn >> np.uint64(8)) | np.uint64(1)) + (turn >> np.uint64(16))) & last
        value = words.mix(elements + np.uint64(rank)) >> (np.uint64(64) - _RANK_BITS)
        np.minimum.at(flat, owner * SLOTS + slot.astype(np.int64), value | (np.uint64(rank) << _RANK_BITS))
        going = found.max(axis=1) >= (np.uint64(rank + 1) << _RANK_BITS)
        stay = going[owner]
        elements, owner = elements[stay], owner[stay]
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band; equal only if all values of the band are."""
    parts = signature.reshape(len(signature), BANDS, SLOTS // BANDS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(parts.shape[2]):
        keys = words.mix(keys + parts[:, :, k])
    return keys


def _fingerprints(elements: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Two sums over the elements of each set."""
    found = []
    for salt in (1, 2):
        sums = np.zeros(len(elements) + 1, dtype=np.uint64)
        np.cumsum(words.mix(elements + np.uint64(salt)), out=sums[1:])
        found.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
    return found


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


@F.arrow_udf(
    StructType(
        [
            *(StructField(name, LongType()) for name in ("size", "low", "high")),
            StructField("bands", ArrayType(LongType())),
        ]
    )
)
def sketch(text: pa.Array) -> pa.Array:
    """Size of a text's set, a fingerprint of the set in two parts, and its band keys."""
    parts = []
    for _, piece in words.slices(text):
        elements, bounds = shingles(words.hashed_words(piece))
        sizes = np.diff(bounds)
        keys = band_keys(signatures(elements, bounds))[sizes > 0]
        bands = _lists(keys.reshape(-1), np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]))
        parts.append(pa.StructArray.from_arrays([pa.array(sizes), *_fingerprints(elements, bounds), bands], ["size", "low", "high", "bands"]))
    return pa.concat_arrays(parts)


@F.arrow_udf(
    StructType(
        [
            *(StructField(name, LongType()) for name in ("low", "high")),
            StructField("elements", ArrayType(LongType())),
        ]
    )
)
def full_set(text: pa.Array) -> pa.Array:
    """The fingerprint of a text's set, and the set itself as hashes in ascending order."""
    parts = []
    for _, piece in words.slices(text):
        elements, bounds = shingles(words.hashed_words(piece))
        parts.append(pa.StructArray.from_arrays([*_fingerprints(elements, bounds), _lists(elements, bounds)], ["low", "high", "elements"]))
    return pa.concat_arrays(parts)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets in ``sets`` (node, elements) are similar enough."""
    sized = sets.select("node", "elements", F.size("elements"))
    both = pairs.join(sized.toDF("a", "of_a", "size_a"), "a").join(sized.toDF("b", "of_b", "size_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * MIN_PERCENT
    return both.where(close & (shared * 100 >= (F.col("size_a") + F.col("size_b") - shared) * MIN_PERCENT)).select("a", "b")


def _joining_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links that join the members of one block, or of two blocks, into groups; each joins two that were apart."""
    nodes, sets = members["node"].to_numpy(), [np.asarray(e).view(np.uint64) for e in members["elements"]]
    marks = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(e) for e in sets])])).astype(np.uint32)
    second = members["second"].to_numpy()
    crossing = second.any() and not second.all()
    root = np.arange(len(nodes))
    links = []
    for i in np.flatnonzero(~second) if crossing else range(len(nodes)):
        others = np.flatnonzero(second) if crossing else np.arange(i)
        others = others[root[others] != root[i]]
        others = others[(marks[others] == marks[i]).mean(axis=1) >= MIN_AGREEMENT]
        for j in others:
            if root[i] == root[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= MIN_PERCENT * (len(sets[i]) + len(sets[j]) - shared):
                links.append((nodes[i], nodes[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between the ``members`` (band, node) of each band, enough to connect all that are similar."""
    counts = members.groupBy("band").count()
    few = members.join(counts.where(F.col("count") <= SMALL_BUCKET).select("band"), "band")
    pairs = few.toDF("band", "a").join(few.toDF("band", "b"), "band").where("a < b").select("a", "b").distinct()

    blocks = F.ceil(F.col("count") / BLOCK_MEMBERS)
    many = members.join(counts.where(F.col("count") > SMALL_BUCKET).select("band", blocks.alias("blocks")), "band")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = many.select("band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("band", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second"))
    # A block meets itself once and every other block once.
    found = dealt.join(sets, "node").groupBy("band", "i", "j").applyInPandas(_joining_links, "a bigint, b bigint")
    return similar(pairs, sets).union(found).distinct()


def groups(edges: DataFrame, store: TableStore) -> DataFrame:
    """Rows (node, root) for the nodes of ``edges`` (a, b); the root is the smallest node of the group."""
    edges, step = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0
    while True:
        # Hook the larger neighbours of each node to the smallest node around it, then the smaller ones as well.
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store.materialize(down.union(lowest).distinct(), f"edges_{step}")
        step += 1
        inner = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        if inner.isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")


def _named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is, but for chance, among ``ids`` (first_id).

    Hashes of the ids set bits of a bitmap of fixed size, which is sent to
    every task; so most texts are passed over before any join moves them.
    """

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << FILTER_BITS))

    set_bits = ids.groupBy(F.bitmap_bucket_number(slot("first_id")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("first_id"))).alias("bits")
    )
    bit = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    inside = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    parts = docs.withColumn("part", F.bitmap_bucket_number(slot("doc_id")))
    return parts.join(F.broadcast(set_bits), "part").where(inside).select(*docs.columns)


def near_duplicates(docs: DataFrame, store: TableStore) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id of the group, and the row with that id
    is kept. ``store`` holds the tables in between.
    """
    # A class of equal sets is a node, named by a hash of the set's fingerprint.
    node = F.when(F.col("s.size") > 0, F.xxhash64("s.low", "s.high")).alias("node")
    sketched = docs.select("doc_id", sketch("text").alias("s")).select("doc_id", F.col("s.size").alias("size"), node, "s.bands")
    sketched = store.materialize(sketched, "sketches")
    filled = sketched.where("node is not null")
    classes = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("low")).where("n > 1").select("band")
    members = store.materialize(banded.join(shared, "band").select("band", "node"), "members")

    ids = classes.select("node", "first_id")
    chosen = store.materialize(ids.join(members, "node", "left_semi"), "chosen")
    # An inner join stays above the bitmap filter; a semi join would be moved below it.
    texts = _named(docs.select("doc_id", "text"), chosen)
    texts = texts.join(chosen.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = texts.select(full_set("text").alias("s")).select(F.xxhash64("s.low", "s.high").alias("node"), "s.elements")
    sets = store.materialize(sets.join(chosen, "node", "left_semi").dropDuplicates(["node"]), "sets")

    rooted = groups(store.materialize(links(members, sets), "links"), store).join(chosen, "node")
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    linked = rooted.join(component, "root").select("node", "component")
    named = ids.join(linked, "node", "left").select("node", F.coalesce("component", "first_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    result = sketched.select("doc_id", "size", "node").join(named, "node", "left")
    result = result.withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return result.select("doc_id", F.col("size").alias("n_shingles"), "component_id", kept.alias("kept"))


ship_by_value(__name__)

"""Find benchmark passages in documents, also with some words exchanged.

A mask lies over twelve neighbouring words and ignores some of them. Hashes of
the words that it keeps are equal wherever a passage recurs with changes only
in the ignored places. For any two of the twelve places there is a mask that
ignores both, so twelve words in a row are found whichever two are exchanged.
Where a document and a benchmark item agree in such a seed, the words around
it are compared one by one: a passage counts as found if at least 80% of up to
twenty words are the same.

Letters A-Z count as a-z, and ASCII punctuation is ignored. A null text is
empty. Items with fewer words than a mask spans are found where all their words
recur unchanged. Documents sharing an id, null included, are reported together under it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ridestats.llm import words
from ridestats.tasks import ship_by_value

SPAN = 12
# Places that each mask ignores: the lines of the projective plane of 13 points, any two of which share one line, without its last point.
MASKS = tuple(tuple(p for p in sorted((k + step) % 13 for k in (0, 1, 3, 9)) if p < SPAN) for step in range(13))
# Words compared on either side of a seed, and the share of all compared words that must agree.
AROUND = 4
MIN_SAME_PERCENT = 80

# Slots of the fixed table that tells most other word runs apart from benchmark seeds, whatever the benchmark's size.
FILTER_BITS = 22

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_SEEDS = ArrayType(
    StructType(
        [
            StructField("seed", LongType()),
            StructField("at", IntegerType()),
            StructField("around", ArrayType(IntegerType())),
        ]
    )
)


def _plain(texts: pa.Array) -> pa.Array:
    """The texts without ASCII punctuation."""
    data, offsets = words.text_bytes(texts)
    keep = ~_PUNCTUATION[data]
    ends = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=ends[1:])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends[offsets]), pa.py_buffer(data[keep]))


def _short_runs(found: words.Words, lengths: frozenset[int] | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and places of all word runs of these lengths, all shorter than a mask; without ``lengths``, of whole texts that short."""
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    size = np.diff(found.bounds)
    at = found.bounds[:-1][(size > 0) & (size < SPAN)] if lengths is None else np.arange(len(ends))
    run = np.zeros(len(at), dtype=np.uint64)
    for n in range(1, SPAN if lengths is None else max(lengths, default=0) + 1):
        inside = at + n <= ends[at]
        at = at[inside]
        run = run[inside] * words.FACTOR + found.hashes[at + n - 1]
        if lengths is None:
            whole = at + n == ends[at]
            yield words.mix(run[whole]), at[whole]
        elif n in lengths:
            yield words.mix(run), at


def _seeds(texts: pa.Array, known: np.ndarray | None, lengths: frozenset[int] | None) -> pa.Array:
    """Seeds of each text with the words around them; with ``known``, only those whose slot is set there."""
    found = words.hashed_words(_plain(texts))
    hashes, bounds = found.hashes, found.bounds
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + SPAN <= ends)
    seeds, places = [], []

    def add(seed: np.ndarray, at: np.ndarray) -> None:
        hit = slice(None) if known is None else known[seed >> np.uint64(64 - FILTER_BITS)]
        seeds.append(seed[hit])
        places.append(at[hit])

    # Each word times the factor of its place; a mask takes the ignored ones off the sum.
    terms = [hashes[starts + k] * np.uint64(pow(int(words.FACTOR), k + 1, 1 << 64)) for k in range(SPAN)]
    everything = np.sum(terms, axis=0, dtype=np.uint64)
    for number, ignored in enumerate(MASKS):
        seed = everything + np.uint64(number + 1)
        for k in ignored:
            seed -= terms[k]
        add(words.mix(seed), starts)
    for seed, at in _short_runs(found, lengths):
        add(seed, at)
    seed, at = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(at, kind="stable")
    seed, at = seed[order], at[order]

    # Words outside the text are 0, which no word is.
    text_of = np.searchsorted(bounds, at, side="right") - 1
    near = at[:, None] + np.arange(-AROUND, SPAN + AROUND)
    inside = (near >= bounds[text_of][:, None]) & (near < bounds[text_of + 1][:, None])
    short = (hashes >> np.uint64(33)).astype(np.int32) | 1
    around = np.where(inside, short[near.clip(0, max(len(hashes) - 1, 0))], 0) if len(at) else np.empty((0, SPAN + 2 * AROUND), np.int32)
    width = around.shape[1]
    around = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(around.reshape(-1).astype(np.int32)))
    rows = pa.StructArray.from_arrays(
        [pa.array(seed.view(np.int64)), pa.array((at - bounds[text_of]).astype(np.int32)), around], ["seed", "at", "around"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()), rows)


def _seeds_udf(known: np.ndarray | None = None, lengths: frozenset[int] | None = None):
    @F.arrow_udf(_SEEDS)
    def seeds(text: pa.Array) -> pa.Array:
        return pa.concat_arrays([_seeds(piece, known, lengths) for _, piece in words.slices(text)])

    return seeds


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, first_word, seeds): benchmark items found in documents.

    ``first_word`` is the place of the first agreeing seed among the document's
    words, ``seeds`` how many agree.
    """
    items = benchmark.select("item_id", F.explode(_seeds_udf()("text")).alias("s")).select("item_id", "s.seed", F.col("s.around").alias("item_around"))
    n_words = F.least(F.size(F.filter("item_around", lambda w: w != 0)), F.lit(SPAN))
    slots = items.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("slot"), n_words.alias("n_words")).distinct().toPandas()
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[slots["slot"].to_numpy(np.int64)] = True
    lengths = frozenset(int(n) for n in slots["n_words"].unique() if n < SPAN)

    hits = docs.select("doc_id", F.explode(_seeds_udf(known, lengths)("text")).alias("s")).select("doc_id", "s.*")
    both = hits.join(items.distinct(), "seed")
    compared = F.size(F.filter(F.arrays_zip("around", "item_around"), lambda p: (p["around"] != 0) & (p["item_around"] != 0)))
    same = F.size(F.filter(F.arrays_zip("around", "item_around"), lambda p: (p["around"] != 0) & (p["around"] == p["item_around"])))
    return (
        both.where(same * 100 >= compared * MIN_SAME_PERCENT)
        .groupBy("doc_id", "item_id")
        .agg(F.min("at").alias("first_word"), F.count("*").alias("seeds"))
    )


ship_by_value(__name__)

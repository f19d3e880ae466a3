"""A Katz back-off language model of word pairs, and the scores it gives to texts.

The probability of a word after another is its discounted share of what followed
there in the training texts (Good-Turing discounts for rare pairs). The rest of
the probability goes to the words never seen there, in proportion to their
probability without context, by a weight that makes everything sum to one.

Words are named by 64-bit hashes, and their counts are a table that grows with
the corpus. The million most frequent words are common: every task knows them,
and they go by their places in that list. Texts are stored in blocks, as places.
Each block sends its different pairs of common words to the groups that count
them, and gets their counts back, so each text is scored whole, in one place, and
no table of all pairs is ever stored. The few million most frequent pairs are
known to every task and their counts do not travel back. Tokens next to a rarer
word are rows of their own, grouped by that word, so they have no hot keys. Which
way a word or pair takes does not change its score.

Letters A-Z count as a-z. Each text ends with an end token, which also stands
before its first word. A null text has only that token. Rows equal in id and
text get equal scores, each its own row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestats.llm import words
from ridestats.sources.tables import TableStore
from ridestats.tasks import ship_by_value

COMMON_BITS = 20  # at most so many bits for the place of a common word
COMMON_PAIR_BITS = 22
GROUP_BITS = 21  # training tokens whose pairs are counted together
BLOCK_ENTRIES = 1 << 20  # tokens that a task gathers into one block
HOT_CONTEXT = 1 << 16  # what follows a more frequent word is counted in several groups
DISCOUNTED = 5  # pairs seen more often keep their counts
UNSEEN = 0.5  # count that is set aside for what was not seen

_END = np.uint64(1)
# Keys of words are negative, places are not.
_WORD_BIT = np.uint64(1 << 63)
_PLACE = 20
_TEXTS = ["rows", "learned", "sizes", "words"]  # of a block, packed
_SUMS = ["rows", "n_tokens", "n_known", "base", "more"]
_SEEN = [f"seen_{r}" for r in range(1, DISCOUNTED + 2)]  # how many pairs were seen 1, 2, ... times
_CONTEXT = ["n_before", *_SEEN, "followers", "n_words"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts, each text closed by the end token, and the bounds of the texts."""
    found = words.hashed_words(texts)
    keys = np.insert(found.hashes, found.bounds[1:], _END) | _WORD_BIT
    return keys, found.bounds + np.arange(len(found.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each slice of texts; Spark adds them up before it moves them."""
    for batch in batches:
        for _, texts in words.slices(batch.column(0)):
            keys, n = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


@dataclass
class Lookup:
    """Values of some sorted keys, small enough for every task."""

    keys: np.ndarray
    values: dict[str, np.ndarray]

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its place, and whether it is there at all."""
        at = np.searchsorted(self.keys, keys).clip(0, max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)


def _lookup(rows: DataFrame) -> Lookup:
    found = rows.toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Lookup(keys[order], {c: found[c].to_numpy()[order] for c in found.column_names if c != "key"})


def _packed(values: np.ndarray) -> bytes:
    """Integers with all first bytes in front, then all second ones and so on, which compresses well.

    The first byte tells how many bytes of each value are kept; the others are 0.
    """
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    kept = max([1, *(np.flatnonzero(planes.any(axis=1)) + 1).tolist()])
    return bytes([kept]) + planes[:kept].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view(np.int64).ravel()


def _named(texts: pa.Array, vocabulary: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the word before it and the word itself, by place or else by key, and the bounds of the texts."""
    keys, bounds = _tokens(texts)
    keys, which = np.unique(keys, return_inverse=True)  # sorted keys are found much faster
    at, known = vocabulary.places(keys)
    word = np.where(known, at, keys.view(np.int64))[which]
    return np.roll(word, 1), word, bounds  # an end token stands before each text, also before the first


def _groups(pairs: np.ndarray, n_word: np.ndarray, groups: int) -> np.ndarray:
    """The group that counts each pair of places: that of its first word, or one of several if very much follows this word."""
    before = pairs >> _PLACE
    share = words.mix(pairs.view(np.uint64)) % (n_word[before] // HOT_CONTEXT + 1).view(np.uint64)
    return (words.mix((share << np.uint64(_PLACE)) | before.view(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _parts(group: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group of a sorted column with its range."""
    found, first = np.unique(group, return_index=True)
    for k, start, end in zip(found.tolist(), first, [*first[1:], len(group)]):
        yield k, slice(start, end)


def _pack_texts(vocabulary: Lookup) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gathers texts in blocks, each word as its place plus 1, or 0 if it is rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, learned = (batch.column(c).to_numpy() for c in ("row", "learned"))
            sizes, places, begin = [], [], 0
            for start, texts in words.slices(batch.column("text")):
                _, word, bounds = _named(texts, vocabulary)
                sizes.append(np.diff(bounds))
                places.append(np.maximum(word, -1) + 1)
                end = start + len(texts)
                if end > begin and (end == len(rows) or sum(map(len, places)) > BLOCK_ENTRIES):
                    columns = [rows[begin:end], learned[begin:end], np.concatenate(sizes), np.concatenate(places)]
                    packed = [pa.array([_packed(x)], pa.binary()) for x in columns]
                    yield pa.record_batch([batch.column("block").slice(begin, 1), *packed], ["block", *_TEXTS])
                    sizes, places, begin = [], [], end

    return run


def _common_pairs(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of common words in a block, which of them each token ends, and the places of these tokens."""
    before = np.roll(word, 1)  # a block ends with an end token
    at = np.flatnonzero((before >= 0) & (word >= 0))
    pairs, which = np.unique((before[at] << _PLACE) | word[at], return_inverse=True)
    return pairs, which, at


def _count_pairs(n_word: np.ndarray, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that packs the pairs of each block by group, with their counts in its training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.column("block")):
                learned, sizes, word = (_unpacked(batch.column(c)[k].as_py()) for c in _TEXTS[1:])
                pairs, which, at = _common_pairs(word - 1)
                n = np.bincount(which, np.repeat(learned, sizes)[at], len(pairs))
                group = _groups(pairs, n_word, groups)
                order = np.argsort(group, kind="stable")
                pairs, n = pairs[order], n[order].astype(np.int64)
                for g, part in _parts(group[order]):
                    packed = [_packed(np.diff(pairs[part], prepend=0)), _packed(n[part])]
                    yield pa.record_batch([pa.array([g]), pa.array([block.as_py()]), *(pa.array([x], pa.binary()) for x in packed)], ["group", "block", "pairs", "n"])

    return run


def _sum_pairs(n_word: np.ndarray, common: int) -> Callable[[pa.Table], pa.Table]:
    """For one group of pairs: sums over what follows each word, the pairs seen more than ``common`` times, and for each block the counts of its others."""

    def run(blocks: pa.Table) -> pa.Table:
        sent = [np.cumsum(_unpacked(x)) for x in blocks["pairs"].to_pylist()]
        pairs, which = np.unique(np.concatenate(sent), return_inverse=True)
        n = np.bincount(which, np.concatenate([_unpacked(x) for x in blocks["n"].to_pylist()]), len(pairs)).astype(np.int64)
        counts = [_packed(x[x <= common]) for x in np.split(n[which], np.cumsum([len(x) for x in sent])[:-1])]
        counts = pa.table([blocks["group"], blocks["block"], pa.array(counts, pa.binary())], ["group", "block", "counts"])
        often = pa.table([pairs[n > common], n[n > common]], ["pair", "n"])
        pairs, n = pairs[n > 0], n[n > 0]
        before, first = np.unique(pairs >> _PLACE, return_index=True)
        follow = [n, *(n == r for r in range(1, DISCOUNTED + 2)), np.ones(len(n)), n_word[pairs & ((1 << _PLACE) - 1)]]
        sums = [np.add.reduceat(x.astype(np.int64), first) if len(first) else x.astype(np.int64) for x in follow]
        contexts = pa.table([before, *sums], ["before", *_CONTEXT])
        return pa.concat_tables([contexts, often, counts], promote_options="default").select(["before", *_CONTEXT, "pair", "n", "group", "block", "counts"])

    return run


def _rare_tokens(vocabulary: Lookup) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the tokens that are rare words or follow one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in words.slices(batch.column("text")):
                before, word, bounds = _named(texts, vocabulary)
                at = np.flatnonzero((before < 0) | (word < 0))
                text = np.searchsorted(bounds, at, side="right") - 1 + start
                rare = word[at] < 0
                n_word = np.zeros(len(at), np.int64)
                n_word[~rare] = vocabulary.values["n"][word[at][~rare]]
                columns = [batch.column("row").take(pa.array(text)), batch.column("learned").take(pa.array(text))]
                columns += [pa.array(before[at]), pa.array(word[at]), pa.array(n_word, mask=rare)]
                yield pa.record_batch(columns, ["row", "learned", "before", "word", "n_word"])

    return run


@dataclass
class Model:
    """What every task knows to score tokens: counts and back-off weights of common words, and the discounts."""

    n_word: np.ndarray
    back_off: np.ndarray
    factors: np.ndarray
    room: float

    def alone(self, n_word: np.ndarray) -> np.ndarray:
        """The log10 probability of words without context."""
        return np.log10((n_word + UNSEEN) / self.room)

    def more(self, n: np.ndarray, n_before: np.ndarray, n_word: np.ndarray, back_off: np.ndarray) -> np.ndarray:
        """What the word before adds to that, for pairs seen ``n`` times."""
        kept = np.maximum(n, 1) * self.factors[np.minimum(n, DISCOUNTED + 1)]
        return np.where(n > 0, np.log10(np.where(n > 0, kept, 1.0) / (n_before + UNSEEN)) - self.alone(n_word), back_off)

    def more_of_pairs(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        before, word = pairs >> _PLACE, pairs & ((1 << _PLACE) - 1)
        return self.more(n, self.n_word[before], self.n_word[word], self.back_off[before])


def _score_texts(model: Model, frequent: Lookup, groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one block of texts and the counts of its pairs: what all common words add to each text."""

    def run(block: pa.Table, counted: pa.Table) -> pa.Table:
        rows, _, sizes, word = (_unpacked(block[c][0].as_py()) for c in _TEXTS)
        word = word - 1
        pairs, which, at = _common_pairs(word)
        near, is_frequent = frequent.places(pairs.view(np.uint64))
        n = np.zeros(len(pairs), np.int64)
        n[is_frequent] = frequent.values["n"][near[is_frequent]]
        others = np.flatnonzero(~is_frequent)
        others = others[np.argsort(_groups(pairs[others], model.n_word, groups), kind="stable")]
        if len(others):
            n[others] = np.concatenate([_unpacked(x) for x in counted.sort_by("group")["counts"].to_pylist()])
        size, text, known = len(rows), np.repeat(np.arange(len(rows)), sizes), word >= 0
        base = np.bincount(text[known], model.alone(model.n_word[word[known]]), size)
        more = np.bincount(text[at], model.more_of_pairs(pairs, n)[which], size)
        sums = [np.ones(size), sizes, np.bincount(text[known], minlength=size), base, more]
        return pa.table([rows, *(x.astype(float) for x in sums)], ["row", *_SUMS])

    return run


def _score_rare(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that scores tokens next to rare words; common words before them are looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, n, n_word, n_before, back_off = (batch.column(c).to_numpy().copy() for c in ("before", "n", "n_word", "n_before", "back_off"))
            common = before >= 0
            n_before[common] = model.n_word[before[common]]
            back_off[common] = model.back_off[before[common]]
            rare = batch.column("rare_word").to_numpy(zero_copy_only=False)
            none = np.zeros(len(n))
            sums = [none, none, rare & (n_word > 0), np.where(rare, model.alone(n_word), 0), model.more(n, n_before, n_word, back_off)]
            yield pa.record_batch([batch.column("row"), *(pa.array(x.astype(float)) for x in sums)], ["row", *_SUMS])

    return run


def discounts(seen: dict[int, int]) -> list[float]:
    """Katz's factors for pairs seen 0, 1, ... ``DISCOUNTED`` times, from how many pairs were seen how often."""
    n = [float(seen.get(r, 0)) for r in range(DISCOUNTED + 2)]
    far = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    found = [0.0]
    for r in range(1, DISCOUNTED + 1):
        good_turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (good_turing - far) / (1 - far) if far < 1 else 0.0
        found.append(factor if 0 < factor < 1 else r / (r + 1))  # too few pairs to estimate from
    return found


def _least_common(counts: DataFrame, total: int) -> int:
    """The count that a word must exceed to be common, so that no more are common than have places."""
    most = total >> COMMON_BITS  # no more words than places can exceed this
    free = (1 << COMMON_BITS) - counts.where(F.col("n") > most).count()
    words_seen = {r["n"]: r["count"] for r in counts.where(F.col("n") <= most).groupBy("n").count().collect()}
    while most and (free := free - words_seen.get(most, 0)) >= 0:
        most -= 1
    return most


def scored(docs: DataFrame, training: Column, store: TableStore) -> DataFrame:
    """Rows (doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for ``docs`` (doc_id, text).

    The model learns from the rows where ``training`` holds. ``base_score`` is
    the log10 probability by word counts alone, ``score`` that of the model.
    ``store`` keeps the tables of counts and of the model.
    """
    texts = docs.where(training).select("text")
    counted = texts.mapInArrow(_count_words, "key bigint, n bigint")
    counts = store.materialize(counted.groupBy("key").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = total + UNSEEN * (distinct + 1)
    vocabulary = _lookup(counts.where(F.col("n") > _least_common(counts, total)))
    n_word = vocabulary.values["n"]
    groups = (total >> GROUP_BITS) + 1

    # Pairs of common words.
    row = F.xxhash64("doc_id", "text")
    named = docs.select(row.alias("row"), F.coalesce(training, F.lit(False)).alias("learned"), "text")
    numbered = named.select("row", F.col("learned").cast("bigint").alias("learned"), "text", F.monotonically_increasing_id().alias("block"))
    packed = numbered.mapInArrow(_pack_texts(vocabulary), "block bigint, " + ", ".join(f"{c} binary" for c in _TEXTS))
    one_by_one = {**store.options, "parquet.block.row.count.limit": "1"}  # a reader holds a whole row group at once
    packed = TableStore(store.spark, store.root, store.fmt, **one_by_one).materialize(packed, "texts")
    pairs = packed.mapInArrow(_count_pairs(n_word, groups), "group bigint, block bigint, pairs binary, n binary")
    fields = ", ".join(f"{c} bigint" for c in ["before", *_CONTEXT, "pair", "n", "group", "block"])
    summed = store.materialize(pairs.groupBy("group").applyInArrow(_sum_pairs(n_word, total >> COMMON_PAIR_BITS), f"{fields}, counts binary"), "pairs")

    # Tokens next to rare words, each with the counts of its word and pair; one token of each pair stands for it.
    rare = named.mapInArrow(_rare_tokens(vocabulary), "row bigint, learned boolean, before bigint, word bigint, n_word bigint")
    rare = rare.withColumn("by", F.when(F.col("word") < 0, F.col("word")).otherwise(F.col("before")))
    same_word, same_pair = Window.partitionBy("by", "word"), Window.partitionBy("by", "before", "word")
    seen = F.sum(F.col("learned").cast("bigint"))
    rare = rare.select(
        "row",
        "before",
        (F.col("word") < 0).alias("rare_word"),
        F.coalesce("n_word", seen.over(same_word)).alias("n_word"),
        seen.over(same_pair).alias("n"),
        (F.row_number().over(same_pair.orderBy("row")) == 1).alias("first"),
    )
    rare = store.materialize(rare, "rare_tokens")
    follow = {"n_before": F.col("n"), **{c: (F.col("n") == r).cast("bigint") for r, c in enumerate(_SEEN, 1)}, "followers": F.lit(1), "n_words": F.col("n_word")}
    follow = {c: F.sum(F.when(F.col("first") & (F.col("n") > 0), x).otherwise(0)) for c, x in follow.items()}

    contexts = summed.where("before is not null").select("before", *_CONTEXT)
    next_to_rare = rare.groupBy("before").agg(*(x.alias(c) for c, x in follow.items()))
    contexts = contexts.unionByName(next_to_rare).groupBy("before").agg(*(F.sum(c).alias(c) for c in _CONTEXT))
    contexts = store.materialize(contexts, "contexts")
    often = contexts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in _SEEN)).first()
    factors = discounts(dict(enumerate(often, 1)))

    # What a context leaves to the words never seen there. Each of its occurrences is followed by some token.
    taken = sum((F.col(c) * F.lit(r * (1 - factors[r])) for r, c in enumerate(_SEEN[:DISCOUNTED], 1)), F.lit(0.0))
    left = 1 - (F.col("n_before") - taken) / (F.col("n_before") + F.lit(UNSEEN))
    back_off = F.log10(left / (1 - (F.col("n_words") + F.col("followers") * F.lit(UNSEEN)) / F.lit(float(room))))
    weights = contexts.select(F.col("before").alias("key"), "n_before", back_off.alias("back_off"))
    known = weights.where("key >= 0").select("key", "back_off").toArrow()
    of_common = np.zeros(len(n_word))
    of_common[known["key"].to_numpy()] = known["back_off"].to_numpy()
    model = Model(n_word, of_common, np.array([*factors, 1.0]), float(room))

    frequent = _lookup(summed.where("pair is not null").select(F.col("pair").alias("key"), "n"))
    sums = "row bigint, " + ", ".join(f"{c} double" for c in _SUMS)
    counts_of_pairs = summed.where("block is not null").select("block", "group", "counts")
    of_texts = packed.groupBy("block").cogroup(counts_of_pairs.groupBy("block")).applyInArrow(_score_texts(model, frequent, groups), sums)
    after_rare = rare.where("before < 0").join(weights.where("key < 0").withColumnRenamed("key", "before"), "before")
    after_common = rare.where("before >= 0").withColumns({"n_before": F.lit(0).cast("bigint"), "back_off": F.lit(0.0)})
    of_rare = after_common.unionByName(after_rare).select("row", "before", "rare_word", "n_word", "n", "n_before", "back_off").mapInArrow(_score_rare(model), sums)
    per_row = of_texts.unionByName(of_rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in _SUMS))
    per_row = per_row.select("row", *((F.col(c) / F.col("rows")).alias(c) for c in _SUMS[1:]))
    return docs.select("doc_id", training.alias("training"), row.alias("row")).join(per_row, "row").select(
        "doc_id",
        "training",
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.col("n_known").cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (F.col("base") + F.col("more")).alias("score"),
    )


ship_by_value(__name__)

"""The best documents for each of many queries, by a ranking like BM25 in whole numbers.

Each task holds an inverted index of its documents, for the terms of the queries
only: per term an impact list, best document first. A query reads its lists from
the top, all at the same depth, and looks up each document it meets in all other
lists. That also tells where the document stands there, so every list has a best
position: the last one up to which all documents were seen. What the lists give
at their best positions bounds the score of every document not seen yet; once
that bound is strictly below the score of the k-th document found, no other can
join them, not even by a tie. The best of all tasks are then ranked together.

Counts over all documents (how many hold a term, how long they are) come from a
first pass. No list of a frequent term ever gathers in one place, and a task
holds ``BLOCK_POSTINGS`` list entries at most, or one document with more.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only
A-Z count as a-z. Null and empty texts have no terms: such documents are never
found and such queries find nothing. Equal scores rank by document id, a null id
first. Repeated documents are found as often as they stand there; wholly equal
queries are one, and queries that share an id with another text stay apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestats.llm import words
from ridestats.sources.tables import TableStore
from ridestats.tasks import ship_by_value

# Impact list entries a task holds at once.
BLOCK_POSTINGS = 4_000_000
# Text of the queries searched for in one pass over the documents, in bytes.
PASS_BYTES = 16 << 20
# Documents read from the top of each list before the first look at the bound; the depth doubles from then on.
FIRST_DEPTH = 16
# Groups that rank parts of a query's results before they are ranked together.
PARTS = 64

IMPACT = 1_000_000_000

_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[bytes]]]:
    """The id and the terms of each document."""
    for batch in batches:
        ids = batch.column(0)
        for first, piece in words.slices(batch.column(1)):
            for k, text in enumerate(piece):
                yield ids[first + k].as_py(), terms(text.as_py())


def _count_terms(wanted: set[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts documents, terms, and documents with each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter[bytes] = Counter()
        docs = length = 0
        for _, found in _texts(batches):
            docs += bool(found)
            length += len(found)
            holding.update(wanted.intersection(found))
        names = [None, None, *holding]
        yield pa.record_batch(
            [pa.array(names, pa.binary()), pa.array([docs, 0, *holding.values()], pa.int64()), pa.array([0, length] + [0] * len(holding), pa.int64())],
            ["term", "docs", "length"],
        )

    return run


@dataclass
class Query:
    """A query: its terms by number, and what an impact in each of their lists counts."""

    name: int
    terms: np.ndarray
    weights: np.ndarray


class ImpactLists:
    """The documents of one task by term: each term's list, and each document's place in it."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        self._n_docs = n_docs
        order = np.lexsort((doc, -impact, term))
        self._docs, self._impacts = doc[order], impact[order]
        self._bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        # To look up a document in a list: sorted (term, document) keys, and where each stands in the lists.
        keys = term[order].astype(np.int64) * n_docs + self._docs
        self._places = np.argsort(keys)
        self._keys = keys[self._places]

    def search(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of the query and all that tie with the last one, with their scores."""
        starts, ends = self._bounds[query.terms], self._bounds[query.terms + 1]
        held = ends > starts
        starts, ends, listed, weights = starts[held], ends[held], query.terms[held], query.weights[held]
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        seen = [np.zeros(n + 1, dtype=bool) for n in ends - starts]  # the last place stays unseen
        best = np.zeros(len(starts), dtype=np.int64)
        known = np.zeros(self._n_docs, dtype=bool)
        docs, scores = [], []
        depth, step = 0, FIRST_DEPTH
        while True:
            read = [self._docs[a + depth : min(a + depth + step, b)] for a, b in zip(starts, ends) if a + depth < b]
            depth, step = depth + step, depth + step
            met = np.unique(np.concatenate(read)) if read else np.empty(0, np.int64)
            met = met[~known[met]]
            known[met] = True
            score = np.zeros(len(met), dtype=np.int64)
            for n, (number, weight) in enumerate(zip(listed, weights)):
                keys = number * self._n_docs + met
                at = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
                there = self._keys[at] == keys
                place = self._places[at[there]]
                score[there] += weight * self._impacts[place]
                seen[n][place - starts[n]] = True
                best[n] += int(np.argmin(seen[n][best[n] :]))
            docs.append(met)
            scores.append(score)
            # All of a list seen: documents not seen yet are not in it.
            open_lists = best < ends - starts
            if not open_lists.any():
                break
            last = self._impacts[(starts + np.maximum(best - 1, 0))[open_lists]]
            bound = int((weights[open_lists] * last).sum())
            found = np.concatenate(scores)
            if len(found) >= k and int(np.partition(found, -k)[-k]) > bound:
                break
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        if len(docs) > k:
            top = scores >= np.partition(scores, -k)[-k]
            docs, scores = docs[top], scores[top]
        return docs[scores > 0], scores[scores > 0]


def _search(
    numbers: dict[bytes, int], queries: list[Query], n_docs: int, length: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the best of its documents for each query."""

    def found_in(ids: list, rows: list[np.ndarray], counts: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
        doc = np.repeat(np.arange(len(ids)), [len(r) for r in rows])
        term, count = np.concatenate([np.empty(0, np.int64), *rows]), np.concatenate([np.empty(0, np.int64), *counts])
        relative = np.array([25 + 75 * size * n_docs // length for size in sizes], dtype=np.int64)
        impact = IMPACT * count // (1000 * count + 8 * relative[doc])
        lists = ImpactLists(doc, term, impact, len(ids), len(numbers))
        names, places, scores = [], [], []
        for query in queries:
            docs, score = lists.search(query, k)
            order = sorted(range(len(docs)), key=lambda n: (-score[n], ids[docs[n]] is not None, ids[docs[n]]))[:k]
            names += [query.name] * len(order)
            places += docs[order].tolist() if order else []
            scores += score[order].tolist() if order else []
        columns = [pa.array(names, pa.int64()), pa.array([ids[p] for p in places], pa.int64()), pa.array(scores, pa.int64())]
        return pa.record_batch(columns, ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, counts, sizes, held = [], [], [], [], 0
        for doc_id, found in _texts(batches):
            own = Counter(found)
            wanted = [(numbers[t], own[t]) for t in own.keys() & numbers.keys()]
            if not wanted:
                continue
            if held and held + len(wanted) > BLOCK_POSTINGS:
                yield found_in(ids, rows, counts, sizes)
                ids, rows, counts, sizes, held = [], [], [], [], 0
            pairs = np.array(wanted, dtype=np.int64)
            ids.append(doc_id)
            rows.append(pairs[:, 0])
            counts.append(pairs[:, 1])
            sizes.append(len(found))
            held += len(wanted)
        if ids:
            yield found_in(ids, rows, counts, sizes)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query, with their rank."""
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    among = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order)))
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return among.where(F.col("rank") <= k).withColumn("rank", ranked).where(F.col("rank") <= k).drop("part")


def _one_pass(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query, doc_id, score, rank) for few queries (query, text)."""
    asked = {r["query"]: Counter(terms(r["text"] or "")) for r in queries.collect()}
    wanted = set().union(*asked.values())
    totals = docs.mapInArrow(_count_terms(wanted), "term binary, docs bigint, length bigint").groupBy("term")
    counted = {r["term"] and bytes(r["term"]): r for r in totals.agg(F.sum("docs").alias("docs"), F.sum("length").alias("length")).collect()}
    n_docs, length = (counted[None]["docs"], counted[None]["length"]) if None in counted else (0, 0)
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["docs"] + 1))) for t, r in counted.items() if t is not None}
    # A term of every document weighs nothing and changes no score.
    numbers = {t: n for n, t in enumerate(sorted(t for t, w in weights.items() if w > 0))}
    prepared = []
    for name, own in asked.items():
        used = sorted((numbers[t], times * weights[t]) for t, times in own.items() if t in numbers)
        if used:
            prepared.append(Query(name, *np.array(used, dtype=np.int64).T))
    return _best(docs.mapInArrow(_search(numbers, prepared, n_docs, length, k), "query bigint, doc_id bigint, score bigint"), k)


def best_documents(docs: DataFrame, queries: DataFrame, k: int, store: TableStore) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text), those above zero.

    Rows (item_id, rank, doc_id, score). All documents are read once per
    ``PASS_BYTES`` of queries, so what a task gets does not grow with their number.
    """
    docs = docs.select("doc_id", "text")
    queries = queries.select("item_id", "text").distinct()
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    sized = store.materialize(queries.select(F.xxhash64("item_id", "text", F.isnull("text")).alias("query"), "item_id", "text", size.alias("size")), "queries")
    passes = max(-(-(sized.agg(F.sum("size")).first()[0] or 0) // PASS_BYTES), 1)
    found = None
    for n in range(passes):
        part = sized.where(F.pmod(F.hash("query"), F.lit(passes)) == n)
        ranked = _one_pass(docs, part.select("query", "text"), k)
        found = ranked if found is None else found.unionByName(ranked)
    return store.materialize(found, "found").join(sized.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


ship_by_value(__name__)

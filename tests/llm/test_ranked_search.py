"""Ranked search against scores of all documents, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from ridestats.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k=10):
    """Every document scored for every item."""
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            m = 25 + 75 * own.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t in _terms(text)
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("postings", "pass_bytes"), [(4_000_000, 16 << 20), (300, 300)])
def test_ranks_equal_those_of_all_scores(spark, scratch, monkeypatch, postings, pass_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "PASS_BYTES", pass_bytes)
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(80)] + ["Über", "漢字", "x-y", "A1"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights, k=n)) + rng.choice(["", ".", "\n", "\x7f!"])

    docs = [(k, text(rng.randint(1, 60))) for k in range(400)]
    docs += [(k + 400, docs[k][1]) for k in range(30)]  # ties
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, text(20_000))]
    items = [(k, text(rng.randint(1, 30))) for k in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "W1 w1 w1")]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, score string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*items, items[0]], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = sorted(tuple(r) for r in queries.documents_for_items(spark, scratch).collect())
    assert found == _ranked(docs, items)


def test_no_documents_and_no_items(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "a")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert queries.documents_for_items(spark, scratch).collect() == []
    spark.createDataFrame([(1, "a")], "doc_id bigint, text string").write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.mode("overwrite").parquet(f"{scratch}/benchmark.parquet")
    assert queries.documents_for_items(spark, scratch).collect() == []

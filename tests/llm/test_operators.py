"""The corpus operators against plain Python, on small made-up texts. The secrets here are made up too."""

import collections
import math
import pathlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ridestats.llm import (
    decontamination,
    dom_blocks,
    katz_model,
    licences,
    main_text,
    mixing,
    near_duplicates,
    quality,
    queries,
    quoted_replies,
    secrets,
    sharding,
)
from ridestats.sources.tables import TableStore

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "io", "ou", "an", "é")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _docs(spark, rows):
    """Documents with columns that clash with results of the operators."""
    schema = "doc_id bigint, text string, source string, size string, kept string, shard string, row string"
    return spark.createDataFrame([(*r, *["x"] * (7 - len(r))) for r in rows], schema)


@pytest.fixture()
def odd_docs(spark):
    rng = random.Random(1)
    rows = [(k, _text(rng, rng.randint(1, 120)), f"s{k % 3}") for k in range(60)]
    rows += [(100, None, "s1"), (101, "", None), (102, " \n\t ", "s2"), (None, _text(rng, 60), "s0"), (7, *rows[7][1:]), (103, _text(rng, 30_000), "s0")]
    return _docs(spark, rows)


def test_text_statistics(spark, odd_docs):
    texts = odd_docs.select("text", quality.text_statistics("text").alias("s")).collect()
    for text, s in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (s.n_words, s.word_chars, s.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_learned_rules_find_the_planted_threshold():
    rng = np.random.default_rng(0)
    rows = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] <= 0.5)
    rules = quality.learn_rules(rows, bad)
    fresh = {"a": rng.random(3000), "b": rng.random(3000)}
    found = np.logical_or.reduce([r.covers(fresh) for r in rules])
    assert (found == ((fresh["a"] > 0.7) & (fresh["b"] <= 0.5))).mean() > 0.98
    assert quality.learn_rules({"a": np.empty(0)}, np.empty(0, bool)) == []


def test_near_duplicates_equal_all_pairs(spark, scratch):
    rng, rows = random.Random(2), []
    for group in range(12):
        words = _text(rng, rng.randint(3, 150)).split()
        for _ in range(rng.randint(1, 30)):
            changed = [rng.choice(WORDS) if rng.random() < 0.02 else w for w in words]
            rows.append((len(rows) + 10, " ".join(changed)))
    rows += [(1, None), (2, ""), (3, "one"), (4, "ONE"), (5, rows[0][1].upper().lower())]
    sets = {}
    for doc, text in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = near_duplicates.near_duplicates(_docs(spark, rows), TableStore(spark, scratch)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(sets[d]), root[d]) for d in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_substituted_benchmark_passages_are_found(spark):
    rng = random.Random(3)
    items = [(k, _text(rng, 40)) for k in range(20)] + [(98, None), (99, "too short")]
    rows, planted = [(k, _text(rng, 300)) for k in range(60)], set()
    for k, (item, text) in enumerate(items[:20]):
        words = text.split()
        for j in range(4, 40, 9):
            words[j] = "changed"
        rows.append((100 + k, f"{_text(rng, 50)} {re.sub("[a-z]", lambda m: m[0].upper(), ", ".join(words))} {_text(rng, 50)}"))
        planted.add((100 + k, item))
    found = decontamination.benchmark_passages(_docs(spark, [*rows, (500, None)]), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    docs = _docs(spark, [(k, _text(rng, rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for k in range(3000)])
    rows = mixing.expected_copies(docs, keep=("doc_id", "source"), blocks=4).collect()
    by_source = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.copies <= 2
        by_source[r.source].append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    assert math.isclose(sum(rs[0].target for rs in by_source.values()), 1.5 * sum(sizes.values()))
    for source, rs in by_source.items():
        assert rs[0].target <= 2 * sizes[source] + 1e-6
        assert abs(sum(r.copies * r["size"] for r in rs) / rs[0].target - 1) < 0.03
    assert sorted(map(str, mixing.expected_copies(docs, keep=("doc_id", "source"), blocks=4).collect())) == sorted(map(str, rows))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.expected_copies(docs.limit(0)).count() == 0


def test_shards_are_even_and_random(spark, odd_docs):
    rows = sharding.shard(odd_docs, 7, blocks=20).collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert len(rows) == odd_docs.count() and max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sharding.shard(odd_docs.limit(0), 7).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(5)
    for total, marked, drawn in ((1000, 300, 50), (3_000_000_000, 75_000_000, 20_000)):
        found = np.array([sharding.hypergeometric(rng, total, marked, drawn) for _ in range(4000)])
        share = marked / total
        spread = math.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
        assert abs(found.mean() - drawn * share) < 5 * spread / math.sqrt(4000)
        assert abs(found.std() / spread - 1) < 0.06


def test_secrets(spark):
    texts = [
        'é token = "0123456789abcdef0123456789abcdef" api_key:short PassWd:longenough1',
        "AKIA" + "A1" * 8 + " token=secret:abcdefghijk",
        "ghp_" + "a1B2" * 9,
        None,
        "",
    ]
    docs = _docs(spark, list(enumerate(texts)))
    found = {r.doc_id: r for r in secrets.find_secrets(docs, secrets.candidates(docs)).select("doc_id", secrets.written(secrets.F.col("spans")).alias("s")).collect()}
    for doc, text in enumerate(texts):
        spans = []
        for n, rule in enumerate(secrets.RULES):
            spans += [(m.start(), n, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.shortest]
        assert found[doc].s == ",".join(f"{secrets.RULES[n].name}:{a}:{b}" for a, n, b in sorted(spans))
    assert found[2].s.startswith("git_token")
    assert secrets.trigram_query("[0-9a-f]+") == frozenset()


def test_secrets_are_counted_by_kind(spark, scratch):
    access, digest = "AKIA" + "B2" * 8, "0123456789abcdef" * 2
    texts = [f"{access} {digest} {access}", f"{digest} {digest}g{digest} token=abcdefgh", f"token={digest} {access}", None]
    _docs(spark, list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secret_scan(spark, scratch).collect()}
    assert found == {0: (0, 2, 1), 1: (1, 0, 3), 2: (1, 1, 1), 3: (0, 0, 0)}


@pytest.mark.parametrize("common_bits", [20, 6, 0])
def test_language_model_scores(spark, scratch, monkeypatch, common_bits):
    """All words count as common, or only some, or none; the scores are the same."""
    monkeypatch.setattr(katz_model, "COMMON_BITS", common_bits)
    monkeypatch.setattr(katz_model, "COMMON_PAIR_BITS", common_bits + 2)
    rng = random.Random(6)
    rows = [(k, _text(rng, 40)) for k in range(80)] + [(900, None), (901, "unheard of")]
    docs = _docs(spark, rows)
    found = {r.doc_id: r for r in katz_model.scored(docs, docs.doc_id < 60, TableStore(spark, scratch)).collect()}
    words, pairs = collections.Counter(), collections.Counter()
    tokens = {d: ["", *(t or "").split(), ""] for d, t in rows}
    for d in range(60):
        words.update(tokens[d][1:])
        pairs.update(zip(tokens[d], tokens[d][1:]))
    room = sum(words.values()) + 0.5 * (len(words) + 1)
    factors = katz_model.discounts(collections.Counter(pairs.values()))

    def alone(w):
        return (words[w] + 0.5) / room

    def after(h, w):
        n = pairs[h, w]
        if n:
            return (factors[n] if n < len(factors) else 1) * n / (words[h] + 0.5)
        known = [x for x in words if pairs[h, x]]
        if not known:
            return alone(w)
        return (1 - sum(after(h, x) for x in known)) / (1 - sum(map(alone, known))) * alone(w)

    assert math.isclose(sum(after("", w) for w in [*words, "never seen"]), 1)
    for d, t in tokens.items():
        assert math.isclose(found[d].base_score, sum(math.log10(alone(w)) for w in t[1:]), rel_tol=1e-9)
        assert math.isclose(found[d].score, sum(math.log10(after(h, w)) for h, w in zip(t, t[1:])), rel_tol=1e-9)


def test_language_model_stores_no_table_of_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(katz_model, "COMMON_PAIR_BITS", 12)
    rng = random.Random(7)
    docs = _docs(spark, [(k, " ".join(f"w{rng.randrange(1000)}" for _ in range(500))) for k in range(200)])
    assert katz_model.scored(docs, docs.doc_id >= 0, TableStore(spark, scratch)).count() == 200
    stored = sum(f.stat().st_size for f in pathlib.Path(scratch).rglob("*.parquet"))
    assert stored < 3 * 200 * 500  # nearly every pair is a different one


def test_language_model_scores_each_text_in_one_place(spark, scratch, monkeypatch):
    """However many groups count the pairs, a text gets its sums once."""
    monkeypatch.setattr(katz_model, "GROUP_BITS", 8)
    monkeypatch.setattr(katz_model, "COMMON_PAIR_BITS", 6)
    summed = spark.sparkContext.accumulator(0)

    def counted(found):
        if "row" in found.column_names:
            summed.add(found.num_rows)
        return found

    grouped, cogrouped = GroupedData.applyInArrow, PandasCogroupedOps.applyInArrow
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda self, f, schema: grouped(self, lambda x: counted(f(x)), schema))
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", lambda self, f, schema: cogrouped(self, lambda x, y: counted(f(x, y)), schema))
    rng = random.Random(9)
    docs = _docs(spark, [(k, _text(rng, 100)) for k in range(100)])
    assert len(katz_model.scored(docs, docs.doc_id >= 0, TableStore(spark, scratch)).collect()) == 100
    assert summed.value == 100


def test_main_text_of_unseen_layouts():
    rng = random.Random(8)
    texts = [_text(rng, rng.randint(4, 80)) + "." for _ in range(200)]
    model = main_text.fit(main_text.labelled_pages(texts))
    wrong = total = 0
    for blocks, labels in main_text.labelled_pages(texts, 100, seed=77):
        wrong += sum(a != b for a, b in zip(model.labels(blocks), labels))
        total += len(labels)
    assert wrong / total < 0.02
    page = '<nav><a href="/">Home</a></nav><article><p>One &amp; two\n three.<p>Fo<b>ur</b>.</article><footer>&copy; us</footer>'
    assert model.text(page) == "One & two three.\n\nFour."
    assert model.text("") == ""
    assert [b.text for b in dom_blocks.leaf_blocks("a < b<script>x</p></script><li>c<li>d")] == ["a < b", "c", "d"]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/x.txt", "nothing"),
        (3, "a/b/c/COPYING", "prose\nLicensed under the Apache License, Version 2.0.\nprose"),
        (4, "a/b/c/d/y.txt", None),
        (5, "a/b/c/z.txt", "Licensed under CC BY-NC 4.0."),
        (6, "e/x.txt", "the licence fee was high"),
        (7, None, "text"),
    ]
    found = licences.file_licences(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()
    assert {r.doc_id: (r.licence, r.licensed_by) for r in found} == {
        1: ("MIT", "a/LICENSE"),
        2: ("MIT", "a"),
        3: ("Apache-2.0", "a/b/c/COPYING"),
        4: ("Apache-2.0", "a/b/c"),
        5: ("CC-BY-NC-4.0", "a/b/c/z.txt"),
        6: (None, None),
        7: (None, None),
    }


def test_replies_are_ordered_by_their_quotes(spark, scratch):
    messages = [
        ("t", 5, 1, "a", "First thing\nsaid."),
        ("t", 3, 2, "b", "> First  thing said.\n\nAn answer."),
        ("t", 9, 3, "a", ">> First thing said.\n> An answer.\n\nA question?\n\n> unknown"),
        ("t", 4, 4, "c", "> First thing\n> said.\nAnother answer."),
        ("u", 1, 1, "a", None),
        (None, 2, 1, "a", "lost"),
    ]
    rows = spark.createDataFrame(messages, "thread string, message_id bigint, sent int, role string, text string")
    found = {r.message_id: (r.first_id, r.depth, r.reply_to, r.text) for r in quoted_replies.conversations(rows, TableStore(spark, scratch)).collect()}
    assert found == {
        5: (5, 0, None, "First thing\nsaid."),
        3: (5, 1, 5, "An answer."),
        9: (5, 2, 3, "A question?"),
        4: (5, 1, 5, "Another answer."),
        1: (1, 0, None, ""),
    }


def test_quotes_of_single_sentences_are_linked(spark, scratch):
    # Made-up mail.
    messages = [
        ("t", 1, 1, "a", "The train was late. We waited, for an hour or more, at the old\nstation of the town! Then it came."),
        ("t", 2, 2, "b", "> We waited, for an hour or more, at the old station\n> of the town!\n\nSo did we."),
        ("t", 3, 3, "c", "> then it\n\nDid it?"),
        ("t", 4, 4, "d", "> We waited, for an hour or more, at the old house\n\nNobody wrote that."),
        ("t", 5, 5, "e", "> hen it came\n\nNor that."),
        ("u", 6, 6, "f", "> Then it came.\n\nAnother thread."),
        ("t", 7, 7, "g", "> did\n\nOne word."),
    ]
    rows = spark.createDataFrame(messages, "thread string, message_id bigint, sent int, role string, text string")
    found = quoted_replies.conversations(rows, TableStore(spark, scratch)).collect()
    assert {r.message_id: r.reply_to for r in found} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: 2}


def test_short_and_evenly_changed_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = {1: _text(rng, 12), 2: _text(rng, 17), 3: _text(rng, 60), 4: _text(rng, 5), 5: "Single!", 6: _text(rng, 11)}
    rows, planted = [], set()

    def plant(item, changed=()):
        text = " ".join("changed" if k in changed else w for k, w in enumerate(items[item].split()))
        rows.append((len(rows), f"{_text(rng, 30)} {text} {_text(rng, 30)}" if item != 1 else text))
        planted.add((len(rows) - 1, item))

    for a in range(12):
        for b in range(a):
            plant(1, (a, b))
    plant(2, (5, 11))
    plant(3, range(5, 60, 6))
    for item in (4, 5, 6):
        plant(item)
    rows.append((len(rows), " ".join(items[4].split()[:4])))
    found = decontamination.benchmark_passages(_docs(spark, rows), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_icons_hide_no_text_and_formulas_are_kept():
    page = (
        '<p>a <svg class="icon"/>b<svg/> c</p><p>d<svg><text>no</text></svg></p>'
        "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds</p><script/>no</script>"
    )
    assert [b.text for b in dom_blocks.leaf_blocks(page)] == ["a b c", "d", "so x=2 holds"]

"""Token counts of prefixes against the tokenizer's own library. All texts here are made up."""

import os
import random

import pyarrow as pa
import pytest

from ridestats.llm import queries, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "\t", "▁", "a", "the", "ing", "hello", "Straße", "é", "漢字", "字", "0", "17", "==", "__", "😀", "\x00", "<s>", "<0x0A>", "ﬁ", "ｘ", "́"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_pieces(MODEL)


def test_every_prefix_has_the_count_of_the_library(library, pieces):
    rng = random.Random(3)
    counter = token_counts.PrefixCounter(pieces)
    for _ in range(400):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40)))
        counts = counter.steps(text).cumsum().tolist()
        assert counts == [len(library.encode(text[: n + 1])) for n in range(len(text))], text


def test_texts_counted_together_have_the_steps_of_each(library, pieces):
    rng = random.Random(5)
    # Words with long common beginnings, in any order, some of them too long to be remembered.
    texts = ["", " ", "▁", *(" ".join("hello" * rng.randint(1, 16) + rng.choice(PARTS) for _ in range(6)) for _ in range(30)), ""]
    counter = token_counts.PrefixCounter(pieces)
    for _ in range(2):
        steps, bounds = counter.steps_of_all(pa.array(texts, pa.large_string()))
        for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert steps[start:end].cumsum().tolist() == [len(library.encode(text[: n + 1])) for n in range(len(text))], text
    assert counter.steps_of_all(pa.array([], pa.large_string()))[1].tolist() == [0]


def test_texts_are_cut_without_encoding_them_again(spark, library, pieces):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(t, "x", -1) for t in [*texts, texts[0], "", None]], "text string, steps string, n_tokens int")
    count = token_counts.token_counter(pieces)
    rows = docs.select("text", count("text").alias("t")).select(
        "text", "t.n_tokens", token_counts.tokens_before("t.steps", 7).alias("head"), token_counts.chars_within("t.steps", 9).alias("fits")
    )
    found = rows.collect()
    assert len(found) == 43
    for text, n_tokens, head, fits in found:
        text = text or ""
        assert n_tokens == len(library.encode(text))
        assert head == len(library.encode(text[:7]))
        assert fits == max(n for n in range(len(text) + 1) if len(library.encode(text[:n])) <= 9)


def test_counts_of_documents(spark, library, scratch):
    long = "many words " * 30_000
    rows = [(1, "plain words", "x"), (1, "plain words", "x"), (2, None, "x"), (3, "", "x"), (4, long, "x"), (5, "ab漢" * 20_000, "x")]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(tuple(r) for r in queries.token_counts_of_documents(spark, scratch).collect())
    expected = []
    for doc_id, text, _ in rows:
        n = len(library.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n, n > 4096))
    assert found == sorted(expected)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    assert queries.token_counts_of_documents(spark, scratch).collect() == []

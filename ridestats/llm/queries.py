"""The operators of this package applied to the tables of an input folder.

Each function takes (spark, folder) and returns its result for every row of
the table it is meant for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm import (
    decontamination,
    katz_model,
    main_text,
    mixing,
    near_duplicates,
    quality,
    ranked_search,
    secrets,
    sharding,
    token_counts,
    whitening,
)
from ridestats.session import read_input, run_folder
from ridestats.sources.tables import TableStore

SHARDS = 40
BEST_DOCUMENTS = 10
COMPONENTS = 8
TOKEN_LIMIT = 4096  # tokens of a training sequence


def _stored(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: how many of each base kind, a digest of their places, and all places."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    # Stored, the candidates have a known size, by which Spark picks the join that follows.
    found = _stored(spark, "secret_scan").materialize(secrets.candidates(docs), "candidates")
    spans = secrets.find_secrets(docs, found)
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = (
        (F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{rule.name}")
        for n, rule in enumerate(secrets.BASE_RULES)
    )
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(secrets.written(base), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with the size and target of its source."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text", "source")
    counted = mixing.expected_copies(docs)
    return counted.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of base limits and learned rules for each document."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    rules = quality.labelled_rules(docs, read_input(spark, folder, "labels"))
    return quality.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of each document; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    measured = docs.withColumns({"size": F.octet_length(text).cast("bigint") + 16, "text_crc32": F.crc32(text)})
    dealt = sharding.shard(measured, SHARDS, keep=["doc_id", "size", "text_crc32"])
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, _stored(spark, "near_duplicates"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return decontamination.benchmark_passages(docs, read_input(spark, folder, "benchmark").select("item_id", "text"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_input(spark, folder, "pages").select("page_id", "url", "html")
    text = main_text.main_text(main_text.train(pages))
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document by word counts and by a model of word pairs.

    A fifth of the documents, chosen by a checksum of the id, is held out from training.
    """
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scores = katz_model.scored(docs, ~held_out, _stored(spark, "language_model"))
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_counts_of_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence.

    The token counts of all prefixes are stored, so that texts can be cut to any length later.
    ``model_path`` names a sentencepiece model, by default the one of 32,000 pieces in TOKENIZER_DIR.
    """
    pieces = token_counts.read_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.token_counter(pieces)("text").alias("t"))
    stored = _stored(spark, "token_counts").materialize(counted.select("doc_id", "n_bytes", "t.*"), "prefix_counts")
    return stored.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along its first principal components, scaled to unit variance, one row per component."""
    rows = read_input(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = whitening.fitting_vectors(rows, "embedding")
    model = whitening.fit(rows, "embedding", COMPONENTS)
    columns = "vec_id bigint, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    found = rows.select("vec_id", whitening.whitener(model)("embedding").alias("w")).select("vec_id", "w.*")
    found = _stored(spark, "whitened_embeddings").materialize(found, "whitened")
    error = whitening.identity_error(found, "whitened", model)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return found.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    items = read_input(spark, folder, "benchmark").select("item_id", "text")
    return ranked_search.best_documents(docs, items, BEST_DOCUMENTS, _stored(spark, "ranked_search"))

"""Turn raw documents into shuffled training shards, one stored stage after another.

Every stage takes (spark, docs, folder), where ``folder`` holds the labels and
the benchmark, and works on all rows that its predecessor kept. Its result is
written as Parquet and read again by the next stage, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm import decontamination, mixing, near_duplicates, quality, sharding
from ridestats.session import read_input, run_folder
from ridestats.sources.tables import TableStore

SHARDS = 40


def _key() -> Column:
    """Names a document even if ids are missing or repeated; documents without an id come last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base limits or the rules learned from the labels reject."""
    rules = quality.labelled_rules(docs, read_input(spark, folder, "labels"))
    return docs.where(quality.kept(quality.text_statistics("text"), rules))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also of wholly equal rows."""
    store = TableStore(spark, run_folder(spark, "pipeline_duplicates"))
    found = near_duplicates.near_duplicates(_keyed(docs), store).where("kept")
    kept = store.materialize(found.select(F.col("doc_id").alias("key")).distinct(), "kept")
    row = F.struct(*docs.columns).alias("document")
    return docs.select(row, _key().alias("key")).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = read_input(spark, folder, "benchmark").select("item_id", "text")
    store = TableStore(spark, run_folder(spark, "pipeline_leaks"))
    leaks = decontamination.benchmark_passages(_keyed(docs), benchmark)
    leaks = store.materialize(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    row = F.struct(*docs.columns).alias("document")
    return docs.select(row, _key().alias("key")).join(leaks, "key", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into shards of equal size."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    store = TableStore(spark, run_folder(spark, "corpus_pipeline"))
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store.materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

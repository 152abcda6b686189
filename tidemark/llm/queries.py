"""The corpus operators with their production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, line_dedup, packing, passage_graph, phrases, quality_rules, resampling, sharding, simhash, suffix_dedup,
                          token_counts, token_files, toxicity)
from tidemark.llm.vocabulary import word_vocabulary
from tidemark.sources.tables import read_table


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), word_vocabulary())


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_vocabulary())


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids are in the token files, as read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    return token_files.token_file_round_trip(docs, word_vocabulary()).drop("ids")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return toxicity.toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one, and where."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and the proven cutoffs."""
    return quality_rules.quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that six or more sites share."""
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents hold, and a digest of the rest."""
    kept = passage_graph.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with some words edited."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases that are bound most closely."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance for a corpus like the benchmark's texts, and its rank in a draw of a tenth."""
    return resampling.importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def shard_corpus(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where every document is in a corpus of 24 shards, as read back from them, and its shard if there were one more."""
    rows = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return rows.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(shards + 1, "doc_id").alias("grown_shard"))

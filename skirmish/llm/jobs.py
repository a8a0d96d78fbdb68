"""One function ``(spark, data_dir) -> DataFrame`` per corpus job.

``data_dir`` holds the Parquet tables ``documents``, ``benchmark`` and
``labels``. Tokenizer files are found in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skirmish.llm import (bpe, decontamination, exact_dedup, quality_rules, sharding, simhash, substring_dedup,
                          suffix_dedup, token_counts, token_files)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file below ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten-word passages of which benchmark items."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere."""
    return suffix_dedup.string_digest(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    return bpe.encoding_digest(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the coded token files."""
    return token_files.token_file_index(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform random shard and slot for each document."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    return substring_dedup.passage_digest(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts, which documents exceed a context of 4096 tokens, and how much of each fits."""
    counts = token_counts.prefix_token_counts(_table(spark, data_dir, "documents"),
                                              tokenizer_file("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "n_fitting")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))

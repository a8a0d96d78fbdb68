"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before it kept. Rows are told
apart by id and text together, so null ids are fine; exact repeats of a row
are one document from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm import bpe, decontamination, quality_rules, simhash, suffix_dedup
from skirmish.llm.jobs import tokenizer_file
from skirmish.llm.text import document_key
from skirmish.session import materialize


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` in place of the id, each key once."""
    keyed = docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"), F.struct("*").alias("document"))
    repeats = keyed.groupBy("key").count().where("count > 1").limit(1).count()
    return keyed.dropDuplicates(["key"]) if repeats else keyed


def _as_documents(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), F.col("document.text").alias("text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicate_groups(_as_documents(keyed))
    kept = materialize(groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")), "kept")
    return keyed.join(kept, "key", "left_semi").select("document.*")


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave strings of 200 bytes or more in one place only, and drop documents that this makes too short."""
    return suffix_dedup.without_repeated_strings(_keyed(docs).select("document.*"), keep_first=True,
                                                 min_words=quality_rules.MIN_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain passages of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate groups", keep_one_of_each_group),
    ("repeated strings", remove_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline")
    return docs

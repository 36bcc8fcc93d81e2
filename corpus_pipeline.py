"""From raw documents to token ids: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.llm import exact_dedup, simhash_dedup, source_mix, toxicity
from swaplake.llm.byte_bpe import BpeColumns, token_count
from swaplake.sources.scratch import stored
from swaplake.sources.tables import read_dataset


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that a model of the ``labels`` table finds toxic."""
    return toxicity.drop_toxic(docs, read_dataset(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return source_mix.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ids = docs.select("doc_id", "source", BpeColumns(spark).encode(F.col("text")).alias("token_ids"))
    return ids.withColumn("n_tokens", token_count(F.col("token_ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("simhash near-dedup", without_near_copies),
    ("mixing", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read by the next."""
    docs = read_dataset(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

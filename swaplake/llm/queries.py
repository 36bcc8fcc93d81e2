"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.llm import exact_dedup, language_id, line_dedup, quality, shingle_join, simhash_dedup, source_mix, toxicity
from swaplake.llm.byte_bpe import BpeColumns, token_count
from swaplake.sources.scratch import numbered
from swaplake.sources.tables import read_dataset


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    bpe = BpeColumns(spark)
    ids = read_dataset(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    # With an expression between the two functions, Spark encodes once; chained directly, decoding would encode again.
    decoded = bpe.decode(F.coalesce("ids", F.expr("X''")))
    return ids.select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, takes no part in learning."""
    docs = read_dataset(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    columns = language_id.LanguageColumns(spark, language_id.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), columns.predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    return line_dedup.remove_boilerplate(read_dataset(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text, and the digest of that text."""
    rows = numbered(read_dataset(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = rows.select("row", F.sha2(exact_dedup.lower_ascii("doc.text"), 256).alias("text_sha256"))
    return exact_dedup.row_groups(rows).join(digest, "row").drop("row")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them, by hash of the id, takes no part in learning."""
    docs = read_dataset(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_dataset(spark, tables_dir, "labels")
    held_out = _held_out(3, 1)
    columns = toxicity.ToxicityColumns(spark, toxicity.fit(docs, labels.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), columns.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    plan = source_mix.mix_plan(read_dataset(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(read_dataset(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    docs = read_dataset(spark, tables_dir, "documents").select("doc_id", "text")
    columns = quality.QualityColumns(spark, quality.fit(docs))
    return docs.select("doc_id", columns.judge("text").alias("found")).select(
        "doc_id", "found.score", "found.votes", (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    )


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct word 5-grams of every document and the smallest id in its group of overlapping documents."""
    return shingle_join.overlap_groups(read_dataset(spark, tables_dir, "documents"))

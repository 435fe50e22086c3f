"""The training-data operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns the operator's result over the
whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import (
    exact_duplicates,
    fill_in_middle,
    language_model,
    lines,
    mixing,
    near_duplicates,
    quality,
    resampling,
    token_counts,
    tokenizer,
    urls,
    vectors,
)
from geoweave.llm.vocabulary import Vocabulary, load_vocabulary

VOCABULARY_FILE = "piece_bpe_32k.model"


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates.near_duplicate_groups(docs).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (mixing.fair_mix(docs, payload=("doc_id", "source"))
            .select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "doc.source", "finish"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return quality.quality_verdicts(docs).select("doc.doc_id", F.col("*")).drop("doc")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict of every page's address."""
    return urls.url_verdicts(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have, and how many characters went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.char_length("text").alias("chars_before"))
    return (lines.without_repeated_passages(docs)
            .select("doc_id", "text", (F.col("chars_before") - F.char_length("text")).alias("removed_chars")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts.token_counts(docs, vocabulary(tokenizer_dir)).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and the digest of the text that they decode to."""
    docs, pieces = spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary(tokenizer_dir)
    decoded = tokenizer.decode_documents(tokenizer.encode_documents(docs, pieces), pieces)
    return decoded.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").alias("n_tokens"),
                          F.sha2("text", 256).alias("text_sha256"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log chance of every document under a language model learned from the others."""
    return language_model.language_scores(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark texts, and the rank of those drawn."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampling.resampled(docs, target).withColumnRenamed("id", "doc_id")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and which document of each group stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_duplicates.exact_duplicate_groups(docs).withColumnRenamed("id", "doc_id")


def documents_with_middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the new text and of the one restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    restored = fill_in_middle.restored_text(F.col("text"), F.col("form"))
    return (fill_in_middle.fill_in_middle(docs)
            .select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"),
                    restored["sha256"].alias("restored_sha256")))

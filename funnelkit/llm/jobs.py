"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import (
    embedding_dedup, exact_dedup, lexical_search, license_scan, merkle, minhash_dedup, mixing, packing, passages, quality, secret_scan, sharding,
)
from funnelkit.llm.tables import lower_ascii, read_table

#: Output shards of the sharding and mixing jobs.
SHARDS = 24
#: The id that ends each document in ``word_bpe_49k.json``'s packed sequences.
END_ID = 2


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced contiguous shards of ``documents`` by bytes, with a checksum of each text."""
    placed = sharding.byte_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), END_ID, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model trained on three quarters of the labels.

    held_out marks the documents whose labels are kept for measuring the model.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = quality.train(docs, read_table(spark, folder, "labels"), chosen=fold != 2)
    scored = quality.score_documents(docs, model).select("score", F.col("row.doc_id").alias("doc_id"))
    return scored.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of ``embeddings`` with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by pattern and by character models.

    base_sha256 is a digest of the spans that the patterns find, to compare runs by.
    """
    found = secret_scan.secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    count = {k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secret_scan.PATTERNS}
    return found.select("doc_id", *count.values(), F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to and the copy that stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3, 1, ... takes of each document."""
    return mixing.mixed_sizes(read_table(spark, folder, "documents"), SHARDS)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the hash tree over ``documents``, held against a damaged copy.

    The copy lost the upper case of every third text or so, by the checksum of its doc_id;
    these documents no longer lead to the root.
    """
    docs = read_table(spark, folder, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return merkle.verify(merkle.build(docs, F.when(damaged, lower_ascii(F.col("text"))).otherwise(F.col("text"))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of each document by phrase and by notice; score is the surest one's, 1 for a phrase."""
    found = license_scan.licenses(read_table(spark, folder, "documents"))
    by_phrase, by_notice = F.col("places.label"), F.col("notices.label")
    starts = F.col("places.start")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(by_phrase).alias("base_labels"), joined(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, weighted by how rare the terms are."""
    return lexical_search.top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

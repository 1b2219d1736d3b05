"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written before the
next stage reads it. All but the last return the columns of ``documents``. The folder
holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.llm import exact_dedup, minhash_dedup, mixing, packing, quality
from funnelkit.llm.jobs import END_ID, SHARDS, tokenizer_path
from funnelkit.llm.tables import read_table, stored


def accept_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that each source comes near its share; some are drawn up to three times."""
    return mixing.mix(docs, SHARDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixed documents into training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality classifier", accept_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)

"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.sources.workspace import new_run_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash values that ``may_match`` tells apart, with one bit for each.
MARKS = 1 << 26


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    every later use sees the same rows. The files stay until the shared folder is cleaned.
    """
    path = new_run_dir(df.sparkSession, f"work/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, each write removes its shuffle files at its end.

    Otherwise they stay until the driver collects garbage, and a job of many stored steps
    needs disk for all of them at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def may_match(rows: DataFrame, keys: DataFrame, *names: str) -> DataFrame:
    """The rows that may equal one of ``keys`` in the columns ``names``, which have the same types in both.

    A join of many rows with few keys then shuffles few rows. Keys are told by a bit for each
    hash value, in a table that stays small enough to broadcast. So no row with a key is
    lost, and some without one stay: the more, the more keys there are.
    """
    mark = F.pmod(F.xxhash64(*names), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    marked = (keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bits"))
              .groupBy("_word").agg(F.bit_or("_bits").alias("_bits")))
    return rows.join(F.broadcast(marked), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A text with A to Z, and no other letters, in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))

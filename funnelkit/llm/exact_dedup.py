"""Exact de-duplication of texts that stays even when one text fills a third of the corpus.

Rows are combined three times, and each time rows count as equal only if their whole
texts are equal: within each task (Spark's map-side aggregation), within salted groups
of the text's SHA-256 digest, and over the winners of the salts. A text that occurs a
billion times therefore reaches the last step as at most ``SALTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.tables import stored

#: Groups that copies of one text are spread over before they meet.
SALTS = 16


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def _salt() -> Column:
    """The same for all rows of a task, so that salting doesn't undo the map-side step."""
    return F.spark_partition_id() % SALTS


def copy_groups(docs: DataFrame) -> DataFrame:
    """For each document the copy that stays and the size of its group.

    Returns doc_id, keep_id (largest doc_id with the same text), group_size, kept and
    text_sha256, one row per input row. A null text counts as empty. Rows that repeat
    both doc_id and text are all marked as kept, since doc_id can't tell them apart;
    ``drop_copies`` keeps one of them. A row without doc_id stays only where no copy
    has one. Other columns are ignored.
    """
    rows = docs.select("doc_id", _text(docs).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    salted = (rows.groupBy(digest.alias("digest"), "text", _salt().alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    groups = (salted.groupBy("digest", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .drop("text"))
    found = rows.select("doc_id", digest.alias("digest")).join(stored(groups, "copy_groups"), "digest")
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One whole row per distinct text, with the columns of ``docs``.

    The row with the largest doc_id stays; rows that repeat it too leave one of them.
    Null and empty texts are equal. Any further columns are carried along.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    salted = (docs.select(row.alias("row"), _text(docs).alias("text"))
              .withColumn("digest", F.unhex(F.sha2("text", 256)))
              .groupBy("digest", "text", _salt().alias("salt"))
              .agg(F.max_by(F.struct("row"), _order()).alias("best")))
    final = (salted.select("digest", "text", F.col("best.row").alias("row"))
             .groupBy("digest", "text")
             .agg(F.max_by(F.struct("row"), _order()).alias("best")))
    return final.select("best.row.*")


def _order() -> Column:
    """Larger doc_id first; a hash of the row decides between repeated ids."""
    return F.struct(F.coalesce(F.col("row.doc_id"), F.lit(-(2**63))), F.xxhash64(F.to_json("row")))

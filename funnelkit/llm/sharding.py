"""Cutting a corpus into contiguous shards of near equal byte size.

Documents are ordered by doc_id over range partitions. Each partition's byte total gives
the offset of the next one, so the prefix sum of every document is known without
bringing rows together, and shards are cut where it passes equal targets. A shard's size
differs from the mean by less than its first and last document.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.tables import stored

#: Bytes that each record takes besides its text.
RECORD_BYTES = 8


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and the place in it of each document.

    Returns doc_id, size (UTF-8 bytes of the text plus ``RECORD_BYTES``), text_crc32,
    shard (0 to ``shards`` - 1) and slot (0, 1, ... in each shard), one row per input
    row. Null texts count as empty. Shards follow doc_id, null first; repeated ids stand
    next to each other. With fewer documents than shards some shards are empty.
    """
    order = ("doc_id", "text_crc32", "size")
    text = F.coalesce(docs["text"], F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    ranged = stored(sized.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "shard_blocks")

    # One row per partition of the table above, so this list is short.
    totals = ranged.groupBy("block").agg(F.sum("size"), F.count(F.lit(1))).orderBy("block").collect()
    bytes_before = [0, *accumulate(t[1] for t in totals)]
    rows_before = [0, *accumulate(t[2] for t in totals)]
    offsets = docs.sparkSession.createDataFrame(
        [(t[0], b, r) for t, b, r in zip(totals, bytes_before, rows_before)],
        "block int, bytes_before long, rows_before long")

    within = Window.partitionBy("block").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))) - F.col("size")
    placed = (ranged.join(F.broadcast(offsets), "block")
              .select(*order, (F.col("rows_before") + F.row_number().over(within)).alias("place"),
                      F.floor(middle * shards / F.lit(2 * max(bytes_before[-1], 1))).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row per shard
    return placed.join(F.broadcast(first), "shard").select(*order, "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` to ``path``, one folder per shard, each in the order of slot.

    Needs unique ids, of which one may be null. Columns named shard or slot are replaced.
    """
    placed = byte_shards(docs, shards).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    rows = docs.drop("shard", "slot")
    (rows.join(placed, rows["doc_id"].eqNullSafe(placed["placed_id"])).drop("placed_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

"""Versioned Parquet tables for idempotent upserts.

Every load writes the rows it changes as a new version tagged with its batch id,
using dynamic partition overwrite on ``batch_id``: loading the same batch again
replaces exactly its own files, so replays after a failure neither lose nor
double count anything. The current table is, per key, the row of the highest
batch id. Rows of keys a batch does not touch are never rewritten.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


class VersionedTable:
    """A folder of row versions keyed by ``key_cols``, partitioned by ``part_cols`` and batch id."""

    def __init__(self, spark: SparkSession, path: str, key_cols: list[str], part_cols: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.key_cols = list(key_cols)
        self.part_cols = list(part_cols or [])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as version ``batch_id``, replacing any earlier write of that batch."""
        (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.part_cols, BATCH)
             .parquet(self.path))

    def versions(self, upto: int | None = None) -> DataFrame | None:
        """All stored versions (up to batch ``upto`` when given), or None before the first write.

        A batch that is loaded again must see what it saw the first time, so loads leave
        out the rows of later batches.
        """
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return stored if upto is None else stored.where(F.col(BATCH) <= F.lit(int(upto)))

    def current(self, before: int | None = None, where=None) -> DataFrame | None:
        """Latest version per key (only versions older than ``before`` when given)."""
        v = self.versions()
        if v is None:
            return None
        if where is not None:
            v = v.where(where)
        if before is not None:
            v = v.where(F.col(BATCH) < F.lit(int(before)))
        latest = Window.partitionBy(*self.key_cols).orderBy(F.desc(BATCH))
        return (v.withColumn("_rn", F.row_number().over(latest))
                 .where(F.col("_rn") == 1).drop("_rn"))


def store_path(root: str, name: str) -> str:
    return os.path.join(root, name)

"""A clean event log by day, filled load by load.

Rows that fail a check go to a quarantine with their reason. The others are flattened and
stored once under their own day, whenever they arrive. Each load adds its own files to the
days that it has new rows for and leaves all other files alone. Loading a batch again
replaces exactly what it wrote, so a load that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.events import FLAT_COLUMNS, ROW_ID, CategoryRule, enrich
from funnelkit.plans.quality import VALIDATION_COLUMNS, split_valid, validation_reason
from funnelkit.streaming.store import BATCH, VersionedTable, store_path


class EventStore:
    """Stores under ``root``: flat events by day, quarantined rows, and what each load received."""

    def __init__(self, spark: SparkSession, root: str, rules: list[CategoryRule]):
        self.spark = spark
        self.rules = rules
        self.stored = VersionedTable(spark, store_path(root, "events"), [ROW_ID], ["event_date"])
        self.failed = VersionedTable(spark, store_path(root, "quarantine"), [])
        self.received = VersionedTable(spark, store_path(root, "received"), ["event_date"])

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """File one batch of raw export rows."""
        self.received.write(
            batch.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), F.count(validation_reason()).alias("quarantined")), batch_id)
        passed, failed = split_valid(batch)
        self.failed.write(failed.select(*VALIDATION_COLUMNS, "reason"), batch_id)
        fresh = enrich(passed, self.rules).select(*FLAT_COLUMNS, ROW_ID).distinct()
        earlier = self._stored_before(batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier, ROW_ID, "left_anti")
        # Brings a day's rows together, and splits days too large for one file.
        self.stored.write(fresh.hint("rebalance", "event_date"), batch_id)

    def _stored_before(self, batch_id: int) -> DataFrame | None:
        """Ids of the rows that earlier loads stored for the days of this one."""
        stored = self.stored.versions(upto=batch_id - 1)
        if stored is None:
            return None
        mine = self.received.versions().where((F.col(BATCH) == batch_id) & (F.col("rows") > F.col("quarantined")))
        # Rows that pass lie within the export's period, so these are some days of the calendar.
        days = [r.event_date for r in mine.select("event_date").collect()]
        return stored.where(F.col("event_date").cast("string").isin(days)).select(ROW_ID)

    def events(self) -> DataFrame | None:
        """The stored flat events, or None before any."""
        stored = self.stored.versions()
        # Spark reads the names of the day folders as numbers.
        return None if stored is None else stored.withColumn("event_date", F.col("event_date").cast("string")).select(*FLAT_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """The rows that failed a check, with the first one they fail, or None before any."""
        failed = self.failed.versions()
        return None if failed is None else failed.drop(BATCH)

    def counts(self) -> DataFrame:
        """Per day of the export: rows received, quarantined, stored, and repeats left out."""
        received = self.received.versions()
        if received is None:
            received = self.spark.createDataFrame([], "event_date string, rows long, quarantined long")
        days = received.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.sum("quarantined").alias("quarantined"))
        events = self.events()
        if events is None:
            filed = days.withColumn("stored", F.lit(0).cast("long"))
        else:
            stored = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("stored"))
            filed = days.join(stored, "event_date", "left").fillna(0, ["stored"])
        return filed.select("event_date", "rows", "quarantined", "stored", (F.col("rows") - F.col("quarantined") - F.col("stored")).alias("repeats"))

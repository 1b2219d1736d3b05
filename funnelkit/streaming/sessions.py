"""Keep the session table, the order table and the daily funnel current as export
batches arrive (in batch jobs or as Structured Streaming micro-batches).

A batch touches only the sessions (orders) whose rows it carries. For those, all
their stored rows are read back — partition-pruned by session day — and their
rows are recomputed with the same operators as the full-table analyses, so the
result after the last batch equals the full recomputation whatever the split or
order of batches. Daily funnel counts are maintained as per-batch deltas: the
touched sessions' contribution before the batch is subtracted and their new
contribution added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators import funnel as fn
from funnelkit.operators.events import (
    ROW_ID, SESSION_EVENT_COLUMNS, SESSION_KEY, CategoryRule, distinct_rows, session_events, with_category,
)
from funnelkit.operators.orders import ORDER_COLUMNS, order_table, valid_transaction
from funnelkit.operators.sessions import SESSION_TABLE_COLUMNS, session_facts
from funnelkit.sources.export import GA_EVENTS_SCHEMA
from funnelkit.streaming.store import BATCH, VersionedTable, store_path

SESSION_DAY = "sday"
ORDER_BUCKETS = 64


def session_day_of(sid) -> F.Column:
    """UTC day of the session start encoded in ``ga_session_id`` (Unix seconds)."""
    return F.date_from_unix_date(F.floor(sid / F.lit(86400)).cast("int")).cast("string")


class SessionUpkeep:
    """Stores under ``root``: session events, session versions and daily funnel deltas."""

    def __init__(self, spark: SparkSession, root: str, rules: list[CategoryRule], daily: bool = True):
        self.spark = spark
        self.rules = rules
        self.keep_daily = daily
        self.rows = VersionedTable(spark, store_path(root, "session_events"), [], [SESSION_DAY])
        self.sessions = VersionedTable(spark, store_path(root, "sessions"), SESSION_KEY, [SESSION_DAY])
        self.daily = VersionedTable(spark, store_path(root, "daily_deltas"), ["event_date", "step"])

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw export rows; loading a batch twice changes nothing."""
        keyed = (session_events(batch).select(ROW_ID, *SESSION_EVENT_COLUMNS)
                 .withColumn(SESSION_DAY, session_day_of(F.col("ga_session_id"))))
        self.rows.write(keyed, batch_id)
        stored = self.rows.versions(upto=batch_id)
        if stored is None:
            return
        touched = (stored.where(F.col(BATCH) == F.lit(int(batch_id)))
                         .select(*SESSION_KEY, SESSION_DAY).distinct())
        # The set of session days a batch touches is bounded by the calendar.
        days = [r[0] for r in touched.select(SESSION_DAY).distinct().collect()]
        if not days:
            return
        mine = stored.where(F.col(SESSION_DAY).isin(days)).join(touched.drop(SESSION_DAY), SESSION_KEY, "left_semi")
        facts = session_facts(with_category(distinct_rows(mine, SESSION_EVENT_COLUMNS), self.rules))
        fresh = facts.withColumn(SESSION_DAY, session_day_of(F.col("ga_session_id")))
        old = self.sessions.current(before=batch_id, where=F.col(SESSION_DAY).isin(days))
        self.sessions.write(fresh, batch_id)
        if self.keep_daily:
            written = self.sessions.versions().where(F.col(BATCH) == F.lit(int(batch_id)))
            self.daily.write(self._daily_delta(written, old, touched), batch_id)

    def _daily_delta(self, fresh: DataFrame, old: DataFrame | None, touched: DataFrame) -> DataFrame:
        plus = fn.stage_counts(fresh.withColumnRenamed("session_day", "event_date"), "closed", ["event_date"])
        if old is None:
            return plus.select("event_date", "step", "stage", F.col("cnt").alias("delta"))
        prior = old.join(touched.drop(SESSION_DAY), SESSION_KEY, "left_semi")
        minus = fn.stage_counts(prior.withColumnRenamed("session_day", "event_date"), "closed", ["event_date"])
        both = (plus.select("event_date", "step", "stage", F.col("cnt").alias("delta"))
                .unionByName(minus.select("event_date", "step", "stage", (-F.col("cnt")).alias("delta"))))
        return both.groupBy("event_date", "step", "stage").agg(F.sum("delta").alias("delta"))

    def session_table(self) -> DataFrame:
        """The current session table; empty before any session is stored."""
        cur = self.sessions.current()
        if cur is None:
            cur = session_facts(session_events(self.spark.createDataFrame([], GA_EVENTS_SCHEMA), self.rules))
        return cur.select(*SESSION_TABLE_COLUMNS)

    def daily_funnel(self) -> DataFrame:
        """Current closed funnel counts per session day, days without sessions dropped."""
        d = self.daily.versions()
        if d is None:
            d = self.spark.createDataFrame([], "event_date string, step long, stage string, delta long")
        counts = d.groupBy("event_date", "step", "stage").agg(F.sum("delta").cast("long").alias("cnt"))
        rated = fn.with_rates(counts, ["event_date"])
        day = Window.partitionBy("event_date")
        return (rated.withColumn("_day_sessions", F.max(F.when(F.col("step") == 1, F.col("cnt"))).over(day))
                     .where(F.col("_day_sessions") > 0)
                     .select("event_date", "step", "stage", "cnt", "cumulative_rate"))


class OrderUpkeep:
    """Stores under ``root``: valid purchase rows and order versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = VersionedTable(spark, store_path(root, "purchase_rows"), [], ["bucket"])
        self.orders = VersionedTable(spark, store_path(root, "orders"), ["transaction_id"], ["bucket"])

    @staticmethod
    def _bucket(tid) -> F.Column:
        return F.pmod(F.xxhash64(tid), F.lit(ORDER_BUCKETS)).cast("int")

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw export rows; loading a batch twice changes nothing."""
        tid = F.col("ecommerce.transaction_id")
        purchases = (batch.where((F.col("event_name") == F.lit("purchase")) & valid_transaction(tid))
                          .withColumn("bucket", self._bucket(tid)))
        self.rows.write(purchases, batch_id)
        stored = self.rows.versions(upto=batch_id)
        if stored is None:
            return
        touched = (stored.where(F.col(BATCH) == F.lit(int(batch_id)))
                         .select(tid.alias("transaction_id"), "bucket").distinct())
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        stored = stored.where(F.col("bucket").isin(buckets)).drop(BATCH, "bucket")
        mine = stored.join(touched.select(F.col("transaction_id").alias("_t")),
                           F.col("ecommerce.transaction_id") == F.col("_t"), "left_semi")
        fresh = order_table(mine).select(*ORDER_COLUMNS).withColumn("bucket", self._bucket(F.col("transaction_id")))
        self.orders.write(fresh, batch_id)

    def order_table(self) -> DataFrame:
        """The current orders; empty before any order is stored."""
        cur = self.orders.current()
        if cur is None:
            cur = order_table(self.spark.createDataFrame([], GA_EVENTS_SCHEMA))
        return cur.select(*ORDER_COLUMNS)

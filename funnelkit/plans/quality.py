"""Export quality and monitoring: row validation, repeats, late arrival, daily
counts, heavy cookies, per-cookie summaries, and event-level extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.params import has_param_int
from funnelkit.functions.rounding import pct
from funnelkit.operators import funnel as fn
from funnelkit.operators.events import (
    ROW_ID, SESSION_KEY, distinct_rows, enabled_rules, enrich, events_in_period, flatten_events,
    purchase_events as purchase_rows_of, session_events,
)
from funnelkit.operators.orders import valid_transaction
from funnelkit.operators.sessions import session_facts
from funnelkit.sources.export import ExportTables
from funnelkit.sources.publish import stored_rows

# The export's period: sessions start from 2025-10-01 and may run into 2026-01-01 (UTC).
PERIOD_START = "2025-10-01 00:00:00"
PERIOD_END = "2026-01-02 00:00:00"
# Shop time zone offset from UTC, in hours.
SHOP_UTC_OFFSET_HOURS = -8

VALIDATION_COLUMNS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id",
                      "event_bundle_sequence_id"]


def validation_reason(start: str = PERIOD_START, end: str = PERIOD_END) -> F.Column:
    """First failed rule of a raw row, or null when the row passes every rule."""
    cookie = F.col("user_pseudo_id")
    d = F.col("event_date")
    parsed = F.try_to_timestamp(d, F.lit("yyyyMMdd"))
    good_date = d.rlike(r"^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == d)
    local_date = F.date_format(
        F.col("event_timestamp") + F.expr(f"INTERVAL {SHOP_UTC_OFFSET_HOURS} HOURS"), "yyyyMMdd")
    ts = F.col("event_timestamp")
    return (F.when(cookie.isNull() | (cookie == F.lit("")), F.lit("no_cookie"))
             .when(~has_param_int("ga_session_id"), F.lit("no_session"))
             .when(~F.coalesce(good_date, F.lit(False)), F.lit("bad_date"))
             .when(d != local_date, F.lit("date_mismatch"))
             .when((ts < F.lit(start).cast("timestamp_ntz")) | (ts >= F.lit(end).cast("timestamp_ntz")),
                   F.lit("out_of_period")))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule unchanged, failing rows with their first ``reason``)."""
    tagged = raw.withColumn("_reason", validation_reason())
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    failed = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passed, failed


def event_validation(t: ExportTables) -> DataFrame:
    """Quarantined rows: every raw row that fails a rule, with the first rule it fails."""
    _, failed = split_valid(t.events)
    return failed.select(*VALIDATION_COLUMNS, "reason")


def duplicate_rate_by_date(t: ExportTables) -> DataFrame:
    """Per export day: rows delivered, distinct rows, exact repeats and the repeat rate."""
    copies = (enrich(t.events.where(F.col("event_date").isNotNull()))
              .groupBy("event_date", ROW_ID).agg(F.count(F.lit(1)).alias("_copies")))
    return (copies.groupBy("event_date")
                  .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                     .withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
                     .withColumn("repeat_pct", pct(F.col("repeats"), F.col("rows"), 2)))


def late_arrival_report(t: ExportTables) -> DataFrame:
    """Per event day: distinct rows, rows received over an hour late, and the longest delay."""
    delay = F.col("event_server_timestamp_offset")
    late = delay > F.lit(3_600_000_000)
    return (distinct_rows(enrich(t.events), ["event_date", "event_server_timestamp_offset"]).groupBy("event_date")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(late).cast("long").alias("late_rows"),
                 (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
            .withColumn("late_pct", pct(F.col("late_rows"), F.col("rows"), 2))
            .select("event_date", "rows", "late_rows", "late_pct", "max_delay_hours"))


def daily_event_counts(t: ExportTables) -> DataFrame:
    """Distinct rows, cookies and sessions per event day and event name."""
    ev = distinct_rows(enrich(t.events), ["event_date", "event_name", *SESSION_KEY])
    session = F.when(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull(),
                     F.struct(*SESSION_KEY))
    return ev.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("user_pseudo_id").cast("long").alias("cookies"),
        F.count_distinct(session).cast("long").alias("sessions"))


def _cookie_rows(t: ExportTables) -> DataFrame:
    c = F.col("user_pseudo_id")
    return enrich(t.events.where(c.isNotNull() & (c != F.lit(""))))


def heavy_cookies(t: ExportTables, min_share: float = 0.01) -> DataFrame:
    """Cookies holding at least ``min_share`` of all distinct rows with a cookie.

    The total is a scalar subquery, so the per-cookie table is never gathered.
    At most ``1 / min_share`` cookies qualify.
    """
    rows = distinct_rows(_cookie_rows(t), [*SESSION_KEY, "event_name"])
    total = rows.agg(F.count(F.lit(1)).cast("long")).scalar()
    name = F.col("event_name")
    per = rows.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("ga_session_id").cast("long").alias("sessions"),
        F.count_if(name == "page_view").cast("long").alias("page_views"),
        F.count_if(name == "add_to_cart").cast("long").alias("cart_adds"),
        F.count_if(name == "purchase").cast("long").alias("purchases"))
    return (per.where(F.col("rows").cast("double") >= F.lit(min_share) * total)
               .withColumn("row_share", F.col("rows") / total)
               .select("user_pseudo_id", "rows", "row_share", "sessions", "page_views", "cart_adds", "purchases"))


def funnel_without_heavy_cookies(t: ExportTables, min_share: float = 0.01) -> DataFrame:
    """The closed funnel with rates after removing every row of heavy cookies."""
    heavy = heavy_cookies(t, min_share).select("user_pseudo_id")
    f = session_facts(session_events(t.events)).join(heavy, "user_pseudo_id", "left_anti")
    return fn.with_rates(fn.stage_counts(f, "closed")).select(*fn.REPORT_COLUMNS)


def cookie_summary(t: ExportTables) -> DataFrame:
    """One row per cookie: activity span, distinct rows, sessions, reach, orders and revenue."""
    raw = _cookie_rows(t)
    rows = distinct_rows(raw, ["user_pseudo_id", "event_timestamp", "user_first_touch_timestamp"])
    activity = rows.groupBy("user_pseudo_id").agg(
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.min("user_first_touch_timestamp").alias("first_touch"))
    # Repeated rows change neither sessions nor orders, so these read the log as it is.
    sessions = (raw.where(F.col("ga_session_id").isNotNull())
                    .groupBy("user_pseudo_id", "ga_session_id")
                    .agg(F.bool_or(F.col("event_name") == "view_item").alias("reached"))
                    .groupBy("user_pseudo_id")
                    .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                         F.count_if("reached").cast("long").alias("reached_sessions")))
    purchases = raw.where((F.col("event_name") == "purchase") & valid_transaction(F.col("transaction_id")))
    rev = F.col("ecommerce.purchase_revenue_in_usd")
    per_order = purchases.groupBy("user_pseudo_id", "transaction_id").agg(
        F.min(F.when(rev.isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), (-rev).alias("neg"))))
        .alias("f"))
    orders = per_order.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum((-F.col("f.neg")).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
    return (activity.join(sessions, "user_pseudo_id", "left")
                    .join(orders, "user_pseudo_id", "left")
                    .select("user_pseudo_id", "first_seen", "last_seen", "events",
                            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                            F.coalesce("reached_sessions", F.lit(0)).cast("long").alias("reached_sessions"),
                            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                            F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
                            "first_touch"))


def event_scan_period(t: ExportTables, start: str = "2025-11-24 00:00:00",
                      end: str = "2025-12-01 00:00:00") -> DataFrame:
    """Flat events of one half-open period ``[start, end)`` of ``event_timestamp``.

    The period filter is applied to the raw rows, below the de-duplication, so it
    reaches the Parquet scan.
    """
    ts = F.col("event_timestamp")
    raw = t.events.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    return events_in_period(flatten_events(raw, enabled_rules(t.rules)), start, end)


def purchase_events(t: ExportTables) -> DataFrame:
    """Distinct purchase rows projected to session key, time and transaction."""
    return purchase_rows_of(t.events)


def events_with_class(t: ExportTables) -> DataFrame:
    """Each distinct session row with its page path and its session's behaviour class.

    The classes are written first: Spark splits a busy session in a join only when
    both sides come straight from a shuffle, not from an aggregate.
    """
    ev = distinct_rows(session_events(t.events), [*SESSION_KEY, "event_timestamp", "event_name", "page_path"])
    classes = stored_rows(session_facts(session_events(t.events)).select(*SESSION_KEY, "fail_type"), "session_classes")
    return ev.join(classes, SESSION_KEY, "inner")

"""Cookie-level time analyses: inactivity-based sessions and first-touch cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.rounding import pct
from funnelkit.operators.events import distinct_rows, enrich
from funnelkit.operators.sequences import gap_sessions, next_times
from funnelkit.plans.study import facts
from funnelkit.sources.export import ExportTables
from funnelkit.functions.timeutil import epoch_micros

# Cohort weeks are counted from the start of the export period (UTC).
WEEK_ORIGIN = "2025-10-01 00:00:00"
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def inactivity_sessions(t: ExportTables, gap_minutes: int = 30) -> DataFrame:
    """Sessions cut by more than ``gap_minutes`` of inactivity per cookie, ignoring the session id."""
    rows = distinct_rows(enrich(t.events.where(F.col("user_pseudo_id").isNotNull())), ["user_pseudo_id", "event_timestamp"])
    return gap_sessions(rows, "user_pseudo_id",
                        "event_timestamp", gap_minutes * 60)


def week_of(ts) -> F.Column:
    """7-day week index counted from the period start (negative before it)."""
    delta = epoch_micros(ts) - epoch_micros(F.lit(WEEK_ORIGIN).cast("timestamp_ntz"))
    return F.floor(delta / F.lit(WEEK_MICROS)).cast("long")


def first_touch_cohorts(t: ExportTables) -> DataFrame:
    """Weekly first-touch cohorts: cookies active and buying in each later week."""
    rows = t.events.where(F.col("user_pseudo_id").isNotNull())
    cohort = (rows.groupBy("user_pseudo_id")
                  .agg(F.min("user_first_touch_timestamp").alias("ft"))
                  .where(F.col("ft").isNotNull())
                  .select("user_pseudo_id", F.greatest(week_of(F.col("ft")), F.lit(-1)).alias("cohort_week")))
    activity = (rows.groupBy("user_pseudo_id", week_of(F.col("event_timestamp")).alias("activity_week"))
                    .agg(F.bool_or(F.col("event_name") == "purchase").alias("bought")))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    active = (activity.join(cohort, "user_pseudo_id", "inner")
                      .groupBy("cohort_week", "activity_week")
                      .agg(F.count(F.lit(1)).cast("long").alias("active_cookies"),
                           F.count_if("bought").cast("long").alias("buyers")))
    return (active.join(sizes, "cohort_week", "inner")
                  .withColumn("active_pct", pct(F.col("active_cookies"), F.col("cohort_size"), 2))
                  .select("cohort_week", "activity_week", "cohort_size", "active_cookies", "buyers", "active_pct"))


def return_after_leaving(t: ExportTables, days: int = 30) -> DataFrame:
    """Per behaviour class, the sessions that the same cookie follows up within ``days`` days.

    Counts sessions with any later session, one with a product view and one with a
    purchase, and their percentages. Sessions that start less than ``days`` days before the
    latest session only serve as follow-ups.
    """
    sessions = facts(t).select("user_pseudo_id", "start_ts", "fail_type", "reached", "purchased")
    span = F.expr(f"interval {int(days)} days")
    last_counted = sessions.agg(F.max("start_ts") - span).scalar()
    followed = next_times(sessions, ["user_pseudo_id"], "start_ts", {
        "next_session": F.lit(True), "next_reached": F.col("reached"), "next_purchased": F.col("purchased")})
    counts = followed.where(F.col("start_ts") <= last_counted).groupBy("fail_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(c) <= F.col("start_ts") + span).alias(n) for c, n in (
            ("next_session", "returned"), ("next_reached", "reached_later"), ("next_purchased", "purchased_later"))])
    rates = [pct(F.col(c), F.col("sessions"), 2).alias(n) for c, n in (
        ("returned", "return_rate"), ("reached_later", "reach_rate"), ("purchased_later", "purchase_rate"))]
    return counts.select("*", *rates)

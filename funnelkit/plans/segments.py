"""Session-level breakdowns: classes by channel, country, hour, engagement,
device, visit number, depth and category; funnels and click-through by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import frac, pct, round_half_up
from funnelkit.operators import funnel as fn
from funnelkit.operators.events import SESSION_KEY, distinct_rows, enabled_rules, session_events
from funnelkit.operators.orders import order_value, revenue_orders
from funnelkit.operators.sequences import lower_quantile
from funnelkit.operators.sessions import REACHED, EXPLORED, depth_bin, join_sessions, number_bin
from funnelkit.operators.shares import share_within
from funnelkit.plans.study import (
    ctr_counts, facts, factor_values, sample_sizes,
)
from funnelkit.sources.export import ExportTables
from funnelkit.functions.timeutil import epoch_micros, seconds_between


def _rate_table(f: DataFrame, key, key_name: str) -> DataFrame:
    """Sessions, reached and purchased per key, with both rates at 2 decimals."""
    return (f.groupBy(key.alias(key_name))
             .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                  F.count_if("reached").cast("long").alias("reached"),
                  F.count_if("purchased").cast("long").alias("purchased"))
             .withColumn("reach_rate", pct(F.col("reached"), F.col("sessions"), 2))
             .withColumn("purchase_rate", pct(F.col("purchased"), F.col("sessions"), 2)))


def channel_session_share(t: ExportTables) -> DataFrame:
    """Sessions per acquisition medium, as a share of all sessions (``fail_type``
    'all') and within each behaviour class; one aggregation over both groupings."""
    f = facts(t)
    grouped = f.select(F.explode(F.array(F.col("fail_type"), F.lit("all"))).alias("fail_type"), "channel")
    counts = grouped.groupBy("fail_type", "channel").agg(F.count(F.lit(1)).cast("long").alias("session_cnt"))
    return share_within(counts, ["fail_type"], "session_cnt", "pct", 2)


def country_conversion(t: ExportTables) -> DataFrame:
    """Sessions, reach and purchase rates per visitor country."""
    return _rate_table(facts(t), F.col("country"), "country")


def search_sessions(t: ExportTables) -> DataFrame:
    """Sessions that used site search against those that did not: sessions, reach
    and purchase rates, to see whether search leads visitors to products."""
    return _rate_table(facts(t), F.col("used_search"), "used_search")


def returning_user_conversion(t: ExportTables) -> DataFrame:
    """Reach and purchase rates by the visitor's session number (1-4, 5+, unknown)."""
    return _rate_table(facts(t), number_bin(F.col("session_number")), "number_bin")


def hourly_session_profile(t: ExportTables) -> DataFrame:
    """Session starts and reach rate by shop-local (UTC-8) weekday and hour."""
    local = F.col("start_ts") - F.expr("INTERVAL 8 HOURS")
    return (facts(t)
            .groupBy((F.weekday(local) + 1).cast("long").alias("weekday"), F.hour(local).cast("long").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                 F.count_if("reached").cast("long").alias("reached"))
            .withColumn("reach_rate", pct(F.col("reached"), F.col("sessions"), 2)))


def engagement_by_class(t: ExportTables) -> DataFrame:
    """Engaged-session share and mean engagement time per behaviour class (distinct rows)."""
    return (facts(t, distinct=True)
            .groupBy("fail_type")
            .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                 F.count_if("engaged").cast("long").alias("engaged"),
                 (F.avg("engagement_ms") / F.lit(1000.0)).alias("mean_engagement_sec"))
            .withColumn("engaged_pct", pct(F.col("engaged"), F.col("sessions"), 2))
            .select("fail_type", "sessions", "engaged", "engaged_pct", "mean_engagement_sec"))


def category_demand_by_device(t: ExportTables) -> DataFrame:
    """Category mix of each behaviour class per device category."""
    f = facts(t, categories=True)
    exploded = f.select("device", "fail_type", F.explode(
        F.array_append(F.col("categories"), F.lit(None).cast("string"))).alias("category"))
    counts = exploded.groupBy("device", "fail_type", "category").agg(
        F.count(F.lit(1)).cast("long").alias("session_cnt"))
    w = Window.partitionBy("device", "fail_type")
    return (counts
            .withColumn("_size", F.max(F.when(F.col("category").isNull(), F.col("session_cnt"))).over(w))
            .withColumn("_cats", F.sum(F.when(F.col("category").isNotNull(), F.col("session_cnt"))).over(w))
            .where(F.col("category").isNotNull())
            .select("device", "fail_type", "category", "session_cnt",
                    frac(F.col("session_cnt"), F.col("_cats"), 4).alias("ratio"),
                    frac(F.col("session_cnt"), F.col("_size"), 4).alias("reach")))


def session_duration_by_class(t: ExportTables) -> DataFrame:
    """Per behaviour class: sessions, mean / median / max duration and mean events."""
    f = facts(t, distinct=True).withColumn(
        "duration", seconds_between(F.col("start_ts"), F.col("end_ts")))
    stats = f.groupBy("fail_type").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("event_cnt").alias("mean_events"))
    median = lower_quantile(f.select("fail_type", "duration"), ["fail_type"], "duration", 0.5) \
        .select("fail_type", F.col("duration").alias("median_duration"))
    return stats.join(median, "fail_type", "left").select(
        "fail_type", "sessions", "mean_duration", "median_duration", "max_duration", "mean_events")


def depth_vs_reach(t: ExportTables) -> DataFrame:
    """Share of sessions reaching a product detail at each browsing depth bin."""
    return (facts(t).groupBy(depth_bin(F.col("depth")).alias("depth_bin"))
            .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                 F.count_if("reached").cast("long").alias("reached"))
            .withColumn("reach_rate", pct(F.col("reached"), F.col("sessions"), 2)))


def category_reach_rate(t: ExportTables) -> DataFrame:
    """Per page category: sessions touching it and the share that reached a product detail."""
    f = facts(t, categories=True)
    return (f.select(F.explode("categories").alias("category"), "fail_type")
             .groupBy("category")
             .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                  F.count_if(F.col("fail_type") == REACHED).cast("long").alias("reached"),
                  F.count_if(F.col("fail_type") == EXPLORED).cast("long").alias("explore_fail"))
             .withColumn("reach_rate", pct(F.col("reached"), F.col("sessions"), 2)))


def funnel_by_factor(t: ExportTables) -> DataFrame:
    """The closed funnel with all rates, separately for each visit type, device and medium."""
    g = ["factor", "factor_value"]
    counts = fn.stage_counts(factor_values(facts(t)), "closed", g)
    return fn.with_rates(counts, g).select(*g, *fn.REPORT_COLUMNS)


def daily_funnel(t: ExportTables) -> DataFrame:
    """Closed funnel counts per shop-local day on which sessions start."""
    counts = fn.stage_counts(facts(t).withColumnRenamed("session_day", "event_date"), "closed", ["event_date"])
    return (fn.with_rates(counts, ["event_date"])
              .select("event_date", "step", "stage", "cnt", "cumulative_rate"))


def ctr_by_factor(t: ExportTables) -> DataFrame:
    """List-to-detail click-through rate per visit type, device and medium."""
    c = ctr_counts(factor_values(facts(t)), ["factor", "factor_value"]).where(F.col("list_sessions") > 0)
    return c.withColumn("ctr", pct(F.col("click_sessions"), F.col("list_sessions"), 2))


def ctr_by_list_category(t: ExportTables) -> DataFrame:
    """List-to-detail click-through rate per category of the page showing the list.

    A session counts for category X when it has a list view on a page of X, and
    clicks when any detail view follows its earliest list view of X. The first
    aggregation, on (session, list category), combines map-side, so a session with
    millions of rows leaves at most one row per category plus one for its detail
    views; the session-wide latest detail view is then a window over those few rows.
    """
    rules = enabled_rules(t.rules)
    name = F.col("event_name")
    is_list = name == F.lit("view_item_list")
    ev = session_events(t.events.where(name.isin("view_item_list", "view_item")), rules)
    # List views without a category share the null group with the detail views;
    # that group only contributes the detail times, so no filter is needed here.
    per_category = (ev.groupBy(*SESSION_KEY, F.when(is_list, F.col("category")).alias("category"))
                      .agg(F.min(F.when(is_list, F.col("event_timestamp"))).alias("first_list_ts"),
                           F.max(F.when(~is_list, F.col("event_timestamp"))).alias("last_detail_ts")))
    session_detail = F.max("last_detail_ts").over(Window.partitionBy(*SESSION_KEY))
    listed = (per_category.withColumn("session_detail_ts", session_detail)
                          .where(F.col("category").isNotNull()))
    return (listed.groupBy("category")
                  .agg(F.count(F.lit(1)).cast("long").alias("list_sessions"),
                       F.count_if(F.col("session_detail_ts") > F.col("first_list_ts")).cast("long")
                        .alias("click_sessions"))
                  .withColumn("ctr", pct(F.col("click_sessions"), F.col("list_sessions"), 2)))


def funnel_stage_timing(t: ExportTables) -> DataFrame:
    """Time each funnel step takes: median and 90th percentile, in seconds.

    Per session, stage 1 is its first event and stages 2..7 are the events the
    ordered rule chooses; a step's time is from the previous stage's chosen event
    to its own, over the sessions that reach the step. Quantiles are exact lower
    quantiles. Every window below runs over at most seven rows per session, and
    the quantile windows over one-second bins per step.
    """
    ev = session_events(t.events)
    start = ev.groupBy(*SESSION_KEY).agg(F.min("event_timestamp").alias("t"))
    later = fn.ordered_stage_times(ev).select(*SESSION_KEY, F.posexplode("times").alias("before", "t"))
    chosen = (start.withColumn("step", F.lit(1).cast("long"))
              .unionByName(later.select(*SESSION_KEY, "t", (F.col("before") + 2).cast("long").alias("step"))))
    by_step = Window.partitionBy(*SESSION_KEY).orderBy("step")
    gaps = (chosen.withColumn("_prev", F.lag("t").over(by_step))
                  .where(F.col("step") > 1)
                  .select("step", (epoch_micros(F.col("t")) - epoch_micros(F.col("_prev"))).alias("micros")))
    quantiles = [
        lower_quantile(gaps, ["step"], "micros", level, coarse=1_000_000.0)
        .select("step", "n", (F.col("micros").cast("double") / F.lit(1_000_000.0)).alias(name))
        for name, level in (("median_sec", 0.5), ("p90_sec", 0.9))
    ]
    return (quantiles[0].join(quantiles[1].drop("n"), "step", "inner")
                        .select("step", fn.stage_name(F.col("step")), F.col("n").cast("long").alias("sessions"),
                                "median_sec", "p90_sec"))


def weekly_funnel_trend(t: ExportTables) -> DataFrame:
    """Closed funnel per shop-local week of session start (weeks begin on Monday),
    with each step's retention and its change from the week before in points; the change
    is null when the week before has no sessions."""
    week = F.to_date(F.date_trunc("week", F.col("start_ts") - F.expr("INTERVAL 8 HOURS")))
    f = facts(t).withColumn("week_start", week)
    rated = fn.with_rates(fn.stage_counts(f, "closed", ["week_start"]), ["week_start"])
    by_week = Window.partitionBy("step").orderBy("week_start")
    prev_week = F.when(F.lag("week_start").over(by_week) == F.date_sub("week_start", 7), F.lag("retention_rate").over(by_week))
    return (rated.withColumn("wow_change_pp", round_half_up(F.col("retention_rate") - prev_week, 2))
                 .select("week_start", "step", "stage", "cnt", "retention_rate", "wow_change_pp"))


def aov_by_channel(t: ExportTables) -> DataFrame:
    """Orders, exact revenue and average order value per acquisition medium of the order."""
    return order_value(revenue_orders(t.events), ["channel"])


def ab_sample_size_by_channel(t: ExportTables) -> DataFrame:
    """A/B test size per acquisition medium, from each medium's own baseline and traffic."""
    c = ctr_counts(facts(t), ["channel"]).where(F.col("list_sessions") > 0)
    return sample_sizes(c).select("channel", "lift", "baseline", "target", "n_per_arm", "n_total", "days")


def time_to_purchase(t: ExportTables) -> DataFrame:
    """Per purchasing session: time and distinct rows from its start to its first purchase."""
    ev = distinct_rows(session_events(t.events), [*SESSION_KEY, "event_timestamp", "event_name"])
    firsts = (ev.groupBy(*SESSION_KEY)
                .agg(F.min("event_timestamp").alias("start_ts"),
                     F.min(F.when(F.col("event_name") == "purchase", F.col("event_timestamp"))).alias("first_purchase_ts"))
                .where(F.col("first_purchase_ts").isNotNull()))
    counts = (join_sessions(ev, firsts.drop("start_ts"))
                .where(F.col("event_timestamp") < F.col("first_purchase_ts"))
                .groupBy(*SESSION_KEY, "_part")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "page_view").alias("page_views")))
    before = counts.groupBy(*SESSION_KEY).agg(F.sum("events").alias("events_before"), F.sum("page_views").alias("page_views_before"))
    return (firsts.join(before, SESSION_KEY, "left")
                  .select(*SESSION_KEY, "start_ts", "first_purchase_ts",
                          seconds_between(F.col("start_ts"), F.col("first_purchase_ts"))
                          .alias("seconds_to_purchase"),
                          F.coalesce("events_before", F.lit(0)).cast("long").alias("events_before"),
                          F.coalesce("page_views_before", F.lit(0)).cast("long").alias("page_views_before")))

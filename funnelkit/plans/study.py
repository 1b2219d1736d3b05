"""The study's core analyses: funnel, behaviour classes, category demand, depth,
external factors, click-through rate, order value and A/B test sizing.

Every function takes the export tables and returns one lazy result DataFrame.
Sessions are ``(user_pseudo_id, ga_session_id)`` pairs; rows lacking either are
ignored. Results that only depend on per-session flags skip the exact row
de-duplication, as repeated rows cannot change a flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import frac, pct, round_half_up
from funnelkit.functions.stats import n_per_arm
from funnelkit.operators import funnel as fn
from funnelkit.operators.events import enabled_rules, flatten_events, session_events
from funnelkit.operators.orders import order_value, revenue_orders
from funnelkit.operators.sessions import (
    EXPLORED, REACHED, depth_bin, session_facts, session_table,
)
from funnelkit.operators.shares import share_within
from funnelkit.sources.export import ExportTables

# Relative lifts of the click-through rate an A/B test should detect.
DEFAULT_LIFTS = (0.05, 0.10, 0.20)
# Calendar days covered by the export (2025-10-01 to 2025-12-31).
PERIOD_DAYS = 92
FACTORS = ("visit_type", "device", "channel")


def facts(t: ExportTables, categories: bool = False, distinct: bool = False) -> DataFrame:
    """Per-session facts of the export (see ``session_facts``).

    ``distinct=False`` skips the row de-duplication for callers that only read
    facts repeated rows cannot change. A stored session table (``t.sessions``) is
    built from distinct rows with categories, so it serves every caller.
    """
    if t.sessions is not None:
        return t.sessions
    rules = enabled_rules(t.rules) if categories else None
    return session_facts(session_events(t.events, rules, distinct=distinct))


def with_stored_sessions(t: ExportTables, path: str) -> ExportTables:
    """Compute the session facts once, write them as Parquet to ``path`` and read
    every later analysis from there.

    Several results over one export then scan the raw events once instead of once
    per result, and the written table cuts the lineage: a lost executor costs a
    re-read of session files, not a recomputation from the raw export.
    """
    facts(t, categories=True, distinct=True).write.mode("overwrite").parquet(path)
    return replace(t, sessions=t.events.sparkSession.read.parquet(path))


def funnel_report(t: ExportTables) -> DataFrame:
    """Seven-stage closed funnel with previous counts, retention, drop-off and cumulative rates."""
    counts = fn.stage_counts(facts(t), "closed")
    return fn.with_rates(counts).select(*fn.REPORT_COLUMNS)


def funnel_counts(t: ExportTables) -> DataFrame:
    """Sessions per stage under the open, closed and ordered rules (21 rows)."""
    f = facts(t)
    ev = session_events(t.events)
    ordered = fn.ordered_stage_counts(ev, f).withColumn("mode", F.lit("ordered"))
    return fn.flag_counts(f).unionByName(ordered).select("mode", "step", "stage", "cnt")


def custom_funnel(t: ExportTables, first: str = "session", steps: Sequence[tuple[str, Column]] | None = None,
                  mode: str = "ordered") -> DataFrame:
    """Funnel over chosen steps and rule; by default from the home page through product lists to purchase.

    Step 1, named ``first``, is every session; see ``step_counts`` for the others. Columns
    are those of ``funnel_report``.
    """
    if steps is None:
        name = F.col("event_name")
        steps = [("home", (name == "page_view") & (F.col("page_path") == "/")), ("list", name == "view_item_list"),
                 ("detail", name == "view_item"), ("cart", name == "add_to_cart"), ("purchase", name == "purchase")]
    return fn.with_rates(fn.step_counts(session_events(t.events), first, steps, mode)).select(*fn.REPORT_COLUMNS)


def funnel_bottleneck(t: ExportTables) -> DataFrame:
    """The step losing most sessions, and the step with the highest drop-off rate."""
    return fn.bottleneck(funnel_report(t))


def segment_report(t: ExportTables) -> DataFrame:
    """Size and share of each behaviour class among all sessions."""
    counts = facts(t).groupBy("fail_type").agg(F.count(F.lit(1)).cast("long").alias("total_sessions"))
    return (share_within(counts, [], "total_sessions", "percentage", 1)
            .select(F.col("fail_type").alias("session_type"), "total_sessions", "percentage"))


def category_demand(t: ExportTables) -> DataFrame:
    """Sessions per (class, page category), their share of the class's category
    counts (``ratio``) and of the class's sessions (``reach``), at 4 decimals.

    One aggregation: each session contributes one row per category plus one null
    row, whose count is the class size.
    """
    f = facts(t, categories=True)
    exploded = f.select("fail_type", F.explode(
        F.array_append(F.col("categories"), F.lit(None).cast("string"))).alias("category"))
    counts = exploded.groupBy("fail_type", "category").agg(F.count(F.lit(1)).cast("long").alias("session_cnt"))
    w = Window.partitionBy("fail_type")
    return (counts
            .withColumn("_class", F.max(F.when(F.col("category").isNull(), F.col("session_cnt"))).over(w))
            .withColumn("_cats", F.sum(F.when(F.col("category").isNotNull(), F.col("session_cnt"))).over(w))
            .where(F.col("category").isNotNull())
            .select("fail_type", "category", "session_cnt",
                    frac(F.col("session_cnt"), F.col("_cats"), 4).alias("ratio"),
                    frac(F.col("session_cnt"), F.col("_class"), 4).alias("reach")))


def depth_distribution(t: ExportTables) -> DataFrame:
    """Sessions per (class, depth bin 0-4 or 5+) and their percentage of the class."""
    counts = (facts(t).groupBy("fail_type", depth_bin(F.col("depth")).alias("depth_bin"))
                      .agg(F.count(F.lit(1)).cast("long").alias("session_cnt")))
    return share_within(counts, ["fail_type"], "session_cnt", "pct", 2)


def factor_values(f: DataFrame, factors=FACTORS) -> DataFrame:
    """One row per (session, factor): ``factor`` and its ``factor_value``."""
    pairs = F.array(*[F.struct(F.lit(x).alias("factor"), F.col(x).alias("factor_value")) for x in factors])
    return f.select("*", F.inline(pairs))


def factor_counts(t: ExportTables) -> DataFrame:
    """Sessions per (factor, factor value, class)."""
    return (factor_values(facts(t))
            .groupBy("factor", "factor_value", "fail_type")
            .agg(F.count(F.lit(1)).cast("long").alias("session_cnt")))


def external_factors(t: ExportTables) -> DataFrame:
    """Visit type, device and channel mix of each class, as percentages of the class."""
    return share_within(factor_counts(t), ["factor", "fail_type"], "session_cnt", "pct", 2)


def group_gap(t: ExportTables, a: str = EXPLORED, b: str = REACHED) -> DataFrame:
    """Per factor value: both classes' shares, their gap in points, and the
    factor's total variation distance between the classes."""
    c = factor_counts(t).where(F.col("fail_type").isin(a, b))
    wide = c.groupBy("factor", "factor_value").agg(
        F.coalesce(F.sum(F.when(F.col("fail_type") == a, F.col("session_cnt"))), F.lit(0)).alias("na"),
        F.coalesce(F.sum(F.when(F.col("fail_type") == b, F.col("session_cnt"))), F.lit(0)).alias("nb"))
    w = Window.partitionBy("factor")
    wide = (wide.withColumn("ta", F.sum("na").over(w)).withColumn("tb", F.sum("nb").over(w))
                .where((F.col("ta") > 0) & (F.col("tb") > 0)))
    share_gap = F.abs(F.col("na") / F.col("ta") - F.col("nb") / F.col("tb"))
    return (wide
            .withColumn("pct_a", pct(F.col("na"), F.col("ta"), 2))
            .withColumn("pct_b", pct(F.col("nb"), F.col("tb"), 2))
            .withColumn("gap_pp", round_half_up(F.col("pct_a") - F.col("pct_b"), 2))
            .withColumn("tvd", round_half_up(F.lit(0.5) * F.sum(share_gap).over(w), 4))
            .select("factor", "factor_value", "pct_a", "pct_b", "gap_pp", "tvd"))


def ctr_counts(f: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``list_sessions`` and ``click_sessions`` (a detail view strictly after the
    first list view) per group; over all sessions when ``group_cols`` is empty."""
    group_cols = list(group_cols or [])
    listed = F.col("first_list_ts").isNotNull()
    clicked = listed & (F.col("last_detail_ts") > F.col("first_list_ts"))
    aggs = [F.count_if(listed).cast("long").alias("list_sessions"),
            F.count_if(clicked).cast("long").alias("click_sessions")]
    return f.groupBy(*group_cols).agg(*aggs) if group_cols else f.agg(*aggs)


def baseline_ctr(t: ExportTables) -> DataFrame:
    """Share of sessions with a product list view that later view a product detail."""
    c = ctr_counts(facts(t))
    return c.withColumn("ctr", pct(F.col("click_sessions"), F.col("list_sessions"), 2))


def average_order_value(t: ExportTables) -> DataFrame:
    """Orders, exact revenue and revenue per order, each transaction counted once."""
    return order_value(revenue_orders(t.events))


def sample_sizes(ctr: DataFrame, lifts=DEFAULT_LIFTS, days: int = PERIOD_DAYS,
                 alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Per row of ``ctr`` (``list_sessions``, ``click_sessions``) and lift: the
    sessions per arm, in total, and days of traffic an A/B test needs."""
    lift_rows = F.explode(F.array(*[F.lit(float(x)) for x in lifts])).alias("lift")
    base = F.col("click_sessions") / F.col("list_sessions")
    sized = (ctr.select("*", lift_rows)
                .withColumn("_base", F.when(F.col("list_sessions") > 0, base))
                .withColumn("_target", F.col("_base") * (F.lit(1.0) + F.col("lift")))
                .withColumn("n_per_arm", n_per_arm(F.col("_base"), F.col("_target"), alpha, power))
                .withColumn("n_total", F.col("n_per_arm") * 2)
                .withColumn("days", F.ceil(F.col("n_total") * F.lit(days) / F.col("list_sessions")).cast("long")))
    return (sized.withColumn("baseline", round_half_up(F.col("_base"), 6))
                 .withColumn("target", round_half_up(F.col("_target"), 6))
                 .drop("_base", "_target"))


def ab_sample_size(t: ExportTables, lifts=DEFAULT_LIFTS, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """A/B test size for relative lifts of the measured baseline click-through rate."""
    return sample_sizes(ctr_counts(facts(t)), lifts, alpha=alpha, power=power).select(
        "lift", "baseline", "target", "n_per_arm", "n_total", "days")


def session_rollup(t: ExportTables) -> DataFrame:
    """The session table: one row per session, from distinct rows."""
    return session_table(facts(t, categories=True, distinct=True))


def event_flatten(t: ExportTables) -> DataFrame:
    """One flat event per distinct raw row."""
    return flatten_events(t.events, enabled_rules(t.rules))

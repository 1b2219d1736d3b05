"""Browsing paths: page categories, landing and exit pages, page-to-page moves,
and the probability of reaching a product detail from each kind of page."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.rounding import pct
from funnelkit.operators.events import (
    SESSION_KEY, distinct_rows, enabled_rules, enrich, session_events, with_category,
)
from funnelkit.operators.sequences import consecutive_pairs
from funnelkit.operators.sessions import join_sessions
from funnelkit.operators.shares import share_within
from funnelkit.plans.study import facts
from funnelkit.sources.export import ExportTables
from funnelkit.functions.timeutil import epoch_micros

PRODUCT = "product"
EXIT = "exit"


def page_categories(t: ExportTables) -> DataFrame:
    """Category and winning rule of every distinct page path, with its distinct rows."""
    rules = enabled_rules(t.rules)
    paths = (distinct_rows(enrich(t.events).where(F.col("page_path").isNotNull()), ["page_path"])
             .groupBy("page_path").agg(F.count(F.lit(1)).cast("long").alias("event_cnt")))
    return with_category(paths, rules).select("page_path", "rule_order", "category", "event_cnt")


def _page_views(t: ExportTables, distinct: bool = False) -> DataFrame:
    ev = session_events(t.events, distinct=distinct)
    return ev.where((F.col("event_name") == "page_view") & F.col("page_path").isNotNull())


def landing_page_report(t: ExportTables) -> DataFrame:
    """Per landing path: sessions entering there and how many reached a product detail."""
    ev = session_events(t.events)
    per_session = ev.groupBy(*SESSION_KEY).agg(
        F.min(F.when((F.col("event_name") == "page_view") & F.col("page_path").isNotNull(),
                     F.struct(F.col("event_timestamp").alias("ts"), F.col("page_path").alias("p"))))["p"]
        .alias("landing_path"),
        F.coalesce(F.bool_or(F.col("event_name") == "view_item"), F.lit(False)).alias("reached"))
    return (per_session.where(F.col("landing_path").isNotNull())
            .groupBy("landing_path")
            .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                 F.count_if("reached").cast("long").alias("reached"))
            .withColumn("reach_rate", pct(F.col("reached"), F.col("sessions"), 2)))


def page_exit_rates(t: ExportTables) -> DataFrame:
    """Per page path: sessions viewing it, sessions ending on it, and the exit rate."""
    pv = _page_views(t)
    viewed = (pv.select(*SESSION_KEY, "page_path").distinct()
                .groupBy("page_path").agg(F.count(F.lit(1)).cast("long").alias("view_sessions")))
    # Latest view by time; among views at that instant, the smallest path.
    last = F.min(F.struct((-epoch_micros("event_timestamp")).alias("neg_ts"), F.col("page_path").alias("p")))
    exits = (pv.groupBy(*SESSION_KEY).agg(last["p"].alias("page_path"))
               .groupBy("page_path").agg(F.count(F.lit(1)).cast("long").alias("exits")))
    return (viewed.join(exits, "page_path", "left")
                  .withColumn("exits", F.coalesce("exits", F.lit(0)).cast("long"))
                  .withColumn("exit_rate", pct(F.col("exits"), F.col("view_sessions"), 2)))


def exit_pages_by_class(t: ExportTables) -> DataFrame:
    """Per behaviour class: the page paths its sessions end on, as sessions and as
    a percentage of the class's sessions with a page view.

    The exit page is a per-session fact, so this is one session aggregation and a
    small second aggregation by (class, path).
    """
    f = facts(t).where(F.col("exit_path").isNotNull())
    counts = (f.groupBy("fail_type", F.col("exit_path").alias("page_path"))
               .agg(F.count(F.lit(1)).cast("long").alias("sessions")))
    return share_within(counts, ["fail_type"], "sessions", "share_pct", 2)


def top_exit_pages(t: ExportTables, n: int = 20) -> DataFrame:
    """The ``n`` page paths where most sessions end, ranked (ties by path)."""
    from pyspark.sql import Window
    top = page_exit_rates(t).orderBy(F.desc("exits"), F.asc("page_path")).limit(n)
    return top.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("exits"), F.asc("page_path"))).cast("long")).select(
        "position", "page_path", "view_sessions", "exits", "exit_rate")


def page_transitions(t: ExportTables) -> DataFrame:
    """Moves between consecutive page views within sessions, with their session counts."""
    pv = _page_views(t, distinct=True).select(*SESSION_KEY, "event_timestamp", "page_path")
    pairs = consecutive_pairs(pv, SESSION_KEY, "event_timestamp", ["page_path"], "page_path")
    per_session = (pairs.groupBy("from_value", "to_value", *SESSION_KEY)
                        .agg(F.count(F.lit(1)).alias("_m")))
    return (per_session.groupBy(F.col("from_value").alias("from_path"), F.col("to_value").alias("to_path"))
                       .agg(F.sum("_m").cast("long").alias("moves"),
                            F.count(F.lit(1)).cast("long").alias("sessions")))


def page_group(path, category):
    """Kind of page: home, its category, search, or other."""
    return (F.when(path == "/", F.lit("home"))
             .when(category.isNotNull(), category)
             .when(path.startswith("/search"), F.lit("search"))
             .otherwise(F.lit("other")))


def page_group_moves(t: ExportTables) -> DataFrame:
    """Moves between page groups up to each session's first product view (or its exit)."""
    rules = enabled_rules(t.rules)
    ev = session_events(t.events, rules, distinct=True).where(
        F.col("event_name").isin("page_view", "view_item"))
    kind = F.when(F.col("event_name") == "view_item", F.lit(1)).otherwise(F.lit(0))
    states = ev.select(
        *SESSION_KEY, "event_timestamp", kind.alias("kind"),
        F.coalesce(F.col("page_path"), F.lit("")).alias("path"),
        F.when(F.col("event_name") == "view_item", F.lit(PRODUCT))
         .otherwise(page_group(F.col("page_path"), F.col("category"))).alias("state"))
    first_product = (states.where(F.col("kind") == 1).groupBy(*SESSION_KEY)
                           .agg(F.min(F.struct("event_timestamp", "kind", "path")).alias("_fp")))
    order = F.struct("event_timestamp", "kind", "path")
    kept = (join_sessions(states.where(F.col("kind") == 0), first_product, "left")
            .where(F.col("_fp").isNull() | (order < F.col("_fp")))
            .drop("_fp", "_part"))
    inner = consecutive_pairs(kept, SESSION_KEY, "event_timestamp", ["kind", "path"], "state")
    last_state = (kept.groupBy(*SESSION_KEY)
                      .agg(F.max(F.struct(order.alias("o"), F.col("state").alias("s")))["s"].alias("from_value")))
    ending = (last_state.join(first_product, SESSION_KEY, "left")
                        .select(*SESSION_KEY, "from_value",
                                F.when(F.col("_fp").isNotNull(), F.lit(PRODUCT)).otherwise(F.lit(EXIT))
                                .alias("to_value")))
    return (inner.unionByName(ending)
                 .groupBy(F.col("from_value").alias("src"), F.col("to_value").alias("dst"))
                 .agg(F.count(F.lit(1)).cast("long").alias("moves")))


# Ship this module's code with the pandas task instead of requiring the package on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REACH_SCHEMA = T.StructType([
    T.StructField("page_group", T.StringType()),
    T.StructField("moves_out", T.LongType()),
    T.StructField("reach_probability", T.DoubleType()),
])


def _absorb(pdf):
    """Absorption probabilities into ``product`` for one small transition-count table."""
    import numpy as np
    import pandas as pd

    states = sorted(set(pdf["src"]) - {PRODUCT, EXIT})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    out_total = pdf.groupby("src")["moves"].sum()
    a = np.eye(n)
    b = np.zeros(n)
    for src, dst, moves in pdf[["src", "dst", "moves"]].itertuples(index=False):
        if src not in idx:
            continue
        p = moves / out_total[src]
        if dst == PRODUCT:
            b[idx[src]] += p
        elif dst in idx:
            a[idx[src], idx[dst]] -= p
    prob = np.linalg.lstsq(a, b, rcond=None)[0] if n else np.zeros(0)
    prob = np.clip(prob, 0.0, 1.0)
    return pd.DataFrame({"page_group": states,
                         "moves_out": [int(out_total[s]) for s in states],
                         "reach_probability": prob})


def page_group_reach_probability(t: ExportTables) -> DataFrame:
    """Probability of eventually viewing a product detail from each page group.

    Move counts are aggregated in Spark; the resulting transition table has at most
    one row per pair of page groups, and its absorbing-chain equations are solved
    in one small pandas task.
    """
    moves = page_group_moves(t)
    page_states = moves.select(F.col("src").alias("page_group")).distinct()
    solved = moves.groupBy(F.lit(1).alias("_chain")).applyInPandas(_absorb, _REACH_SCHEMA)
    return solved.join(page_states, "page_group", "inner")

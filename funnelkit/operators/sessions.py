"""Session facts: one row per (cookie, session id) with everything the study asks of a session.

A single ``groupBy`` over the session key computes every per-session fact. Unused
facts are pruned by the optimizer, so queries that need only a few of them pay
only for those. All facts are partial-aggregating (min, max, count, ``bool_or``,
a ``collect_set`` bounded by the number of categories) except ``depth``, an exact
distinct count, which Spark plans as a first shuffle on (session, page path): a
session with a huge number of rows is spread by path before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.timeutil import epoch_micros
from funnelkit.operators.events import SESSION_KEY

FUNNEL_STAGES = [
    "session_start", "view_item", "add_to_cart", "begin_checkout",
    "add_shipping_info", "add_payment_info", "purchase",
]

REACHED = "pass_to_view_item"
EXPLORED = "explore_fail"
INSTANT = "instantly_fail"
CLASSES = [EXPLORED, INSTANT, REACHED]

DEPTH_BINS = ["0", "1", "2", "3", "4", "5+"]


def unknown_if_blank(c: Column) -> Column:
    """Null or empty text becomes ``'unknown'``; other values are kept as spelled."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("unknown")).otherwise(c)


def first_value(ts: Column, value: Column) -> Column:
    """Aggregate: ``value`` of the earliest row by ``ts``, ties taking the smallest value."""
    return F.min(F.struct(ts.alias("ts"), value.alias("v")))["v"]


def is_search_path(path: Column) -> Column:
    """The shop's site-search results page: ``/search`` or a path below it."""
    return (path == F.lit("/search")) | path.startswith("/search/")


def classify(reached: Column, browsed: Column) -> Column:
    """Behaviour class: reached a product detail, else browsed (viewed a page), else left at once."""
    return (F.when(reached, F.lit(REACHED))
             .when(browsed, F.lit(EXPLORED))
             .otherwise(F.lit(INSTANT)))


def depth_bin(depth: Column, cap: int = 5) -> Column:
    """Depth as text, with an open top bin ``'{cap}+'``; a null depth stays null."""
    return (F.when(depth.isNull(), F.lit(None).cast("string"))
             .when(depth >= cap, F.lit(f"{cap}+"))
             .otherwise(depth.cast("string")))


def number_bin(n: Column, cap: int = 5) -> Column:
    """Session number as text ``'1'``..``'{cap-1}'``, ``'{cap}+'``, or ``'unknown'``."""
    return (F.when(n.isNull(), F.lit("unknown"))
             .when(n >= cap, F.lit(f"{cap}+"))
             .otherwise(n.cast("string")))


def visit_type(session_number: Column) -> Column:
    """``new`` for a cookie's first session, ``returning`` for later ones, else ``unknown``."""
    return (F.when(session_number == 1, F.lit("new"))
             .when(session_number > 1, F.lit("returning"))
             .otherwise(F.lit("unknown")))


def join_sessions(events: DataFrame, sessions: DataFrame, how: str = "inner", parts: int = 8) -> DataFrame:
    """Join session events with one row per session, a busy session in ``parts`` parts.

    Equal instants fall into one part. The result keeps the part's number as ``_part``:
    group by it first, so that the parts stay apart until they are small.
    """
    every_part = sessions.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.hash("event_timestamp"), F.lit(parts))
    return events.withColumn("_part", part).join(every_part, [*SESSION_KEY, "_part"], how)


def session_facts(events: DataFrame) -> DataFrame:
    """Aggregate session events (see ``session_events``) to one row per session.

    Columns: the key, ``start_ts``, ``end_ts``, ``event_cnt`` (rows of the input,
    so pass distinct rows when it matters), ``has_<stage>`` for funnel stages 2-7
    plus ``has_view_item_list``, ``depth``, ``browsed``, ``session_number``, ``device``,
    ``channel``, ``country``, ``session_day``, ``exit_path``, ``used_search``, ``first_list_ts``,
    ``last_detail_ts``, ``engaged``, ``engagement_ms`` and, when the input has a
    ``category`` column, ``categories`` (sorted, distinct, empty if none). Derived:
    ``reached``, ``purchased``, ``fail_type``, ``visit_type``.
    """
    ts = F.col("event_timestamp")
    name = F.col("event_name")
    aggs = [
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("event_cnt"),
        *[F.coalesce(F.bool_or(name == F.lit(s)), F.lit(False)).alias(f"has_{s}") for s in FUNNEL_STAGES[1:]],
        F.count_distinct(F.when(name == F.lit("page_view"), F.col("page_path"))).alias("depth"),
        # Tells the class without the distinct count, which then drops out of plans that don't return it.
        F.coalesce(F.bool_or((name == F.lit("page_view")) & F.col("page_path").isNotNull()), F.lit(False)).alias("browsed"),
        F.min("ga_session_number").alias("session_number"),
        first_value(ts, unknown_if_blank(F.col("device_category"))).alias("device"),
        first_value(ts, unknown_if_blank(F.col("medium"))).alias("channel"),
        first_value(ts, unknown_if_blank(F.col("country"))).alias("country"),
        first_value(ts, F.col("event_date")).alias("session_day"),
        # The last page viewed: latest page view by time, the smallest path among views at that instant.
        F.min(F.when((name == F.lit("page_view")) & F.col("page_path").isNotNull(),
                     F.struct((-epoch_micros(ts)).alias("neg_ts"), F.col("page_path").alias("p"))))["p"]
        .alias("exit_path"),
        F.coalesce(F.bool_or((name == F.lit("page_view")) & is_search_path(F.col("page_path"))),
                   F.lit(False)).alias("used_search"),
        F.min(F.when(name == F.lit("view_item_list"), ts)).alias("first_list_ts"),
        F.max(F.when(name == F.lit("view_item"), ts)).alias("last_detail_ts"),
        F.coalesce(F.bool_or(F.col("engaged")), F.lit(False)).alias("engaged"),
        F.coalesce(F.sum(F.col("engagement_ms")), F.lit(0)).cast("long").alias("engagement_ms"),
    ]
    if "category" in events.columns:
        aggs.append(F.array_sort(F.collect_set("category")).alias("categories"))
    facts = events.groupBy(*SESSION_KEY).agg(*aggs)
    return (facts
            .withColumn("reached", F.col("has_view_item"))
            .withColumn("purchased", F.col("has_purchase"))
            .withColumn("fail_type", classify(F.col("reached"), F.col("browsed")))
            .withColumn("visit_type", visit_type(F.col("session_number"))))


SESSION_TABLE_COLUMNS = [
    "user_pseudo_id", "ga_session_id", "start_ts", "end_ts", "event_cnt", "reached", "purchased",
    "depth", "fail_type", "categories", "visit_type", "device", "channel",
]


def session_table(facts: DataFrame) -> DataFrame:
    """The published session table columns of ``session_facts`` (with categories)."""
    return facts.select(*SESSION_TABLE_COLUMNS)

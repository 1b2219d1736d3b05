"""Which traffic sources earn an order: revenue credited over the buyer's visits before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.params import param_str
from funnelkit.operators.events import SESSION_KEY, session_events
from funnelkit.operators.orders import order_table
from funnelkit.operators.sequences import running
from funnelkit.plans.commerce import zero_cents
from funnelkit.sources.export import ExportTables
from funnelkit.sources.publish import stored_rows

DIRECT = "direct"
#: The credit of orders without a visit before them.
UNKNOWN = "unknown"

# The first utm_medium of a URL's query, with or without a value.
_MEDIUM = r"^[^?#]*\?(?:[^#]*?&)??utm_medium(?:=([^&#]*))?(?:[&#]|$)"
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def landing_source(url: Column, referrer: Column) -> Column:
    """Where a visit came from: the URL's utm_medium, else another site's host, else ``direct``."""
    medium, host, own = F.regexp_extract(url, _MEDIUM, 1), F.regexp_extract(referrer, _HOST, 1), F.regexp_extract(url, _HOST, 1)
    return (F.when(medium != "", F.lower(medium))
             .when((host != "") & (F.lower(host) != F.lower(own)), F.lower(host))
             .otherwise(F.lit(DIRECT)))


def session_sources(t: ExportTables) -> DataFrame:
    """One row per session: the key, ``start_ts`` and the ``source`` of its first page view with a URL."""
    url, referrer = F.col("page_location"), param_str("page_referrer")
    view = F.struct(F.col("event_timestamp").alias("ts"), url.alias("url"), referrer.isNull().alias("last"), referrer.alias("referrer"))
    landed = (F.col("event_name") == "page_view") & url.isNotNull()
    return (session_events(t.events).groupBy(*SESSION_KEY)
            .agg(F.min("event_timestamp").alias("start_ts"), F.min(F.when(landed, view)).alias("view"))
            .select(*SESSION_KEY, "start_ts", F.when(F.col("view").isNull(), DIRECT)
                    .otherwise(landing_source(F.col("view.url"), F.col("view.referrer"))).alias("source")))


def revenue_attribution(t: ExportTables) -> DataFrame:
    """Revenue per traffic source by first touch, last touch that isn't direct, and equal split.

    An order's touches are its cookie's sessions that started by then. Sessions and orders of
    a cookie stand in one timeline: running totals over it tell an order its number of touches,
    the first and the last, and a session its part of all later orders. No order is joined with
    its sessions, so many orders of a busy cookie cost no more than its rows.
    """
    none = F.lit(None)
    sessions = session_sources(t).select(
        "user_pseudo_id", F.col("start_ts").alias("ts"), F.lit(0).alias("is_order"), F.col("ga_session_id").alias("session"),
        none.cast("string").alias("order"), "source", none.cast("decimal(18,2)").alias("revenue"))
    orders = order_table(t.events).where(F.col("revenue").isNotNull()).select(
        "user_pseudo_id", F.col("purchase_ts").alias("ts"), F.lit(1).alias("is_order"), none.cast("long").alias("session"),
        F.col("transaction_id").alias("order"), none.cast("string").alias("source"), "revenue")
    timeline = stored_rows(sessions.union(orders), "attribution_timeline")

    order = (["user_pseudo_id"], "ts", ["is_order", "session", "order"])
    is_order, source = F.col("is_order") == 1, F.col("source")
    touch = F.struct("ts", "session", "source")
    touched = running(timeline.where(F.col("user_pseudo_id").isNotNull()), *order, {
        "touches": ("sum", F.when(~is_order, 1)),
        "first_touch": ("min", F.when(~is_order, touch)),
        "last_touch": ("max", F.when(~is_order & (source != DIRECT), touch)),
    })
    earned = running(stored_rows(touched, "attribution_touches"), *order, {
        "earned": ("sum", F.when(is_order, F.col("revenue").cast("double") / F.col("touches")))}, backward=True)

    def credit(source: Column, first: Column | None = None, last: Column | None = None, linear: Column | None = None) -> Column:
        money = [(zero_cents() if c is None else c).alias(n) for n, c in (("first", first), ("last", last))]
        return F.struct(source.alias("source"), *money, (F.lit(0.0) if linear is None else linear).alias("linear"))

    revenue = F.col("revenue")
    nothing = F.array().cast("array<struct<source:string,first:decimal(18,2),last:decimal(18,2),linear:double>>")
    alone = F.array(credit(F.lit(UNKNOWN), revenue, revenue, revenue.cast("double")))
    credits = (F.when(is_order & F.col("touches").isNull(), alone)
                .when(is_order, F.array(credit(F.col("first_touch.source"), first=revenue),
                                        credit(F.coalesce("last_touch.source", F.lit(DIRECT)), last=revenue)))
                .when(F.col("earned").isNotNull(), F.array(credit(source, linear=F.col("earned"))))
                .otherwise(nothing))
    nobody = timeline.where(F.col("user_pseudo_id").isNull()).select(F.inline(alone))
    return (earned.select(F.inline(credits)).union(nobody).groupBy("source")
            .agg(F.sum("first").cast("decimal(18,2)").alias("first_revenue"), F.sum("last").cast("decimal(18,2)").alias("last_revenue"),
                 F.sum("linear").alias("linear_revenue")))

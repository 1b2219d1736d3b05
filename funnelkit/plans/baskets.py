"""Products that belong together, by the sessions that view both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.events import SESSION_KEY, session_events
from funnelkit.plans.commerce import valid_item
from funnelkit.plans.quality import heavy_cookies
from funnelkit.sources.export import ExportTables
from funnelkit.sources.publish import stored_rows

#: Items of a session that are paired at once; sessions with more are cut into blocks of this size.
BLOCK = 100


def viewed_items(t: ExportTables) -> DataFrame:
    """One row per session that views an item: its key and its distinct ``items`` in code-point order."""
    views = (session_events(t.events.where(F.col("event_name") == "view_item"))
             .select(*SESSION_KEY, F.explode("items.item_id").alias("item")).where(valid_item(F.col("item"))))
    return views.groupBy(*SESSION_KEY).agg(F.array_sort(F.collect_set("item")).alias("items"))


def pair_counts(baskets: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """How many ``baskets`` (``items``, sorted and distinct) hold both of two items: item_a < item_b and ``counts``.

    ``counts`` maps names to conditions on a basket. A large basket is cut into blocks, of
    which every two meet in a row of their own, so its pairs are made by many tasks.
    """
    flags = [condition.alias(name) for name, condition in counts.items()]
    starts = F.sequence(F.lit(0), F.size("items") - 1, F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: F.slice("items", i + 1, F.lit(BLOCK)))
    cut = (baskets.where(F.size("items") > 1).select(*flags, blocks.alias("blocks"))
                  .select(*counts, "blocks", F.posexplode("blocks").alias("at", "ones"))
                  .select(*counts, "ones", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("others")))
    spread = cut.repartition("ones", "others")
    pairs = (spread.select(*counts, "others", F.explode("ones").alias("item_a"))
                   .select(*counts, "item_a", F.explode(F.filter("others", lambda i: i > F.col("item_a"))).alias("item_b")))
    return pairs.groupBy("item_a", "item_b").agg(*[F.count_if(name).cast("long").alias(name) for name in counts])


def _with_item_counts(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Adds ``a_sessions`` and ``b_sessions``, baskets with either item, 0 if none."""
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("n"))
    for side in ("a", "b"):
        pairs = (pairs.join(single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"{side}_sessions")), f"item_{side}", "left")
                      .fillna(0, [f"{side}_sessions"]))
    return pairs


def _lift(both: str, baskets: DataFrame) -> Column:
    """How much more often two items meet than if sessions chose them independently; null if one has no session."""
    n = baskets.agg(F.count(F.lit(1))).scalar()
    either = F.col("a_sessions") * F.col("b_sessions")
    return F.when(either > 0, F.col(both) * n / either)


def items_viewed_together(t: ExportTables) -> DataFrame:
    """Pairs of products that sessions view both of, with the sessions of both and of each, and their lift."""
    baskets = stored_rows(viewed_items(t), "viewed_items")
    pairs = _with_item_counts(pair_counts(baskets, {"sessions": F.lit(True)}), baskets)
    return pairs.select("item_a", "item_b", "sessions", "a_sessions", "b_sessions", _lift("sessions", baskets).alias("lift"))


def items_viewed_with_bound(t: ExportTables, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that sessions view both of, and their lift without automated browsing.

    ``visitor_sessions`` and ``visitor_lift`` leave out the cookies that ``heavy_cookies``
    lists at ``min_share``; pairs that only those view keep their row.
    """
    heavy = heavy_cookies(t, min_share).select("user_pseudo_id", F.lit(True).alias("heavy"))
    baskets = stored_rows(viewed_items(t).join(heavy, "user_pseudo_id", "left"), "viewed_items")
    by_visitors = baskets.where(F.col("heavy").isNull())
    pairs = pair_counts(baskets, {"sessions": F.lit(True), "visitor_sessions": F.col("heavy").isNull()})
    return _with_item_counts(pairs, by_visitors).select(
        "item_a", "item_b", "sessions", "visitor_sessions", _lift("visitor_sessions", by_visitors).alias("visitor_lift"))

"""Page sequences that are frequent in sessions which leave without a product view."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.events import SESSION_KEY, session_events
from funnelkit.sources.export import ExportTables
from funnelkit.sources.workspace import new_run_dir

_PATTERNS = "pattern array<string>, left_sessions bigint"


def session_pages(events: DataFrame) -> DataFrame:
    """``pages`` and ``reached`` of each session that viewed a page.

    Pages are in order of time, then path, and direct repeats count once. Those of a session
    that reached a product detail end before its first one.
    """
    ts, name = F.col("event_timestamp"), F.col("event_name")
    viewed = F.when((name == "page_view") & F.col("page_path").isNotNull(), F.struct(ts.alias("ts"), F.col("page_path").alias("path")))
    sessions = (events.where(name.isin("page_view", "view_item")).groupBy(*SESSION_KEY)
                .agg(F.array_sort(F.collect_set(viewed)).alias("views"), F.min(F.when(name == "view_item", ts)).alias("detail")))
    before = F.filter("views", lambda v: F.col("detail").isNull() | (v["ts"] < F.col("detail")))["path"]
    changed = F.filter("all", lambda p, i: (i == 0) | (p != F.get(F.col("all"), i - 1)))
    return (sessions.where((F.size("views") > 0) | F.col("detail").isNotNull())
            .select(before.alias("all"), F.col("detail").isNotNull().alias("reached"))
            .select(changed.alias("pages"), "reached"))


def frequent_patterns(pages: DataFrame, least: int, share: float) -> DataFrame:
    """Sequences of two or more pages, with or without others between, and the sessions that have them.

    ``pages``: an array for each session. A pattern needs ``least`` sessions and a ``share`` of all.
    """
    spark, total = pages.sparkSession, pages.count()
    if total < least:
        return spark.createDataFrame([], _PATTERNS)
    needed = next(n for n in range(max(least, int(share * total)), total + 2) if n >= share * total)
    if needed > total:
        return spark.createDataFrame([], _PATTERNS)
    longest = pages.agg(F.max(F.size("pages"))).first()[0]
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=max(1, longest), sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(pages.select(F.transform("pages", lambda p: F.array(p)).alias("steps")))
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("left_sessions"))


def _place_after(page: Column, place: Column) -> Column:
    """First place (from 1) of ``page`` in ``pages`` after ``place``; 0 if there is none."""
    found = F.array_position(F.slice(F.col("pages"), place + 1, F.size("pages")), page).cast("int")
    return F.when(found > 0, found + place).otherwise(0)


def sessions_with(patterns: DataFrame, pages: DataFrame) -> DataFrame:
    """``pattern`` and the number of sessions that have it, ``reached_sessions``, for those with any.

    ``patterns`` must hold with each pattern also its beginnings of two or more pages. Equal
    sessions are counted together. A session is followed from pattern to longer pattern, so a
    very long one costs no more than a row for each pattern that it has.
    """
    spark, folder = patterns.sparkSession, new_run_dir(patterns.sparkSession, "work/patterns")
    longest = patterns.agg(F.max(F.size("pattern"))).first()[0] or 0
    known = patterns.select("pattern", F.slice("pattern", F.lit(1), F.size("pattern") - 1).alias("start"), F.element_at("pattern", -1).alias("next"))
    first = known.where(F.size("start") == 1).select("start").distinct()
    at = (pages.groupBy("pages").agg(F.count(F.lit(1)).alias("sessions"))
          .select("pages", "sessions", F.explode(F.array_distinct("pages")).alias("page"))
          .select("pages", "sessions", F.array("page").alias("has"), F.array_position("pages", F.col("page")).cast("int").alias("place"))
          .join(first, F.col("has") == F.col("start"), "left_semi"))
    for length in range(2, longest + 1):
        grown = (at.join(known.where(F.size("pattern") == length), F.col("has") == F.col("start"))
                 .select("pages", "sessions", F.col("pattern").alias("has"), _place_after(F.col("next"), F.col("place")).alias("place"))
                 .where("place > 0"))
        grown.write.parquet(f"{folder}/{length}")  # read by the next length and by the count
        at = spark.read.schema(grown.schema).parquet(f"{folder}/{length}")
    if longest < 2:
        return spark.createDataFrame([], "pattern array<string>, reached_sessions bigint")
    every = spark.read.schema(at.schema).parquet(*[f"{folder}/{n}" for n in range(2, longest + 1)])
    return every.groupBy(F.col("has").alias("pattern")).agg(F.sum("sessions").alias("reached_sessions"))


def page_patterns_before_leaving(t: ExportTables, least: int = 20, share: float = 0.001) -> DataFrame:
    """Page sequences frequent in sessions that browse and leave, and how often they lead to a product.

    ``left_sessions`` have the pattern and never view a product detail; ``reached_sessions``
    have it before their first one. ``leave_rate`` is the share of the former in both. A
    pattern needs ``least`` sessions that leave, and a ``share`` of all that do.
    """
    folder = new_run_dir(t.events.sparkSession, "work/session_pages")
    session_pages(session_events(t.events)).write.parquet(folder)
    pages = t.events.sparkSession.read.parquet(folder)
    left = new_run_dir(t.events.sparkSession, "work/left_patterns")
    frequent_patterns(pages.where("not reached").select("pages"), least, share).write.parquet(left)
    patterns = t.events.sparkSession.read.schema(_PATTERNS).parquet(left)
    reached = sessions_with(patterns, pages.where("reached").select("pages"))
    both = patterns.join(reached, "pattern", "left").withColumn("reached_sessions", F.coalesce("reached_sessions", F.lit(0)).cast("long"))
    return both.select(F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").cast("long").alias("length"), "left_sessions",
                       "reached_sessions", (F.col("left_sessions") / (F.col("left_sessions") + F.col("reached_sessions"))).alias("leave_rate"))

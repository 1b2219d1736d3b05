"""How sure the study's main figures are, given that one visitor may have many sessions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.orders import order_table
from funnelkit.plans.study import facts
from funnelkit.sources.export import ExportTables

FIGURES = ("ctr", "reach_rate", "purchase_rate", "aov")
#: Resamples of the visitors.
DRAWS = 2_000


def visitor_totals(t: ExportTables) -> DataFrame:
    """One row per figure and pair of totals: ``c`` and ``n`` of a cookie, and the ``cookies`` that have them.

    A figure is the sum of c over the sum of n; revenue is in cents. Cookies without n are left out.
    """
    listed, count = F.col("first_list_ts").isNotNull(), F.count(F.lit(1))

    def figure(name: str, c: Column, n: Column) -> Column:
        return F.struct(F.lit(name).alias("figure"), c.alias("c"), n.alias("n"))

    sessions = facts(t).groupBy("user_pseudo_id").agg(F.array(
        figure("ctr", F.count_if(listed & (F.col("last_detail_ts") > F.col("first_list_ts"))), F.count_if(listed)),
        figure("reach_rate", F.count_if("reached"), count), figure("purchase_rate", F.count_if("purchased"), count)).alias("totals"))
    bought = order_table(t.events).where((F.col("user_pseudo_id") != "") & F.col("revenue").isNotNull())
    orders = bought.groupBy("user_pseudo_id").agg((F.sum("revenue") * 100).cast("long").alias("c"), count.alias("n"))
    return (sessions.select(F.inline("totals")).union(orders.select(F.lit("aov"), "c", "n"))
            .where("n > 0").groupBy("figure", "c", "n").agg(count.alias("cookies")))


def _resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of c and n over this task's cookies in each resample.

    A cookie is drawn a Poisson number of times, so cookies with equal totals can be drawn
    together. The draws depend on the totals alone: a task that runs again repeats them.
    """
    sums = {figure: np.zeros((2, DRAWS), np.int64) for figure in FIGURES}
    for batch in batches:
        for figure, c, n, cookies in zip(*[batch[x].to_pylist() for x in ("figure", "c", "n", "cookies")]):
            seed = hashlib.sha256(f"{figure} {c} {n}".encode()).digest()
            drawn = np.random.default_rng(np.frombuffer(seed, np.uint32)).poisson(cookies, DRAWS)
            sums[figure] += np.array([[c], [n]]) * drawn
    for figure, (c, n) in sums.items():
        if n.any():
            yield pa.RecordBatch.from_arrays([pa.array([figure] * DRAWS), pa.array(range(DRAWS), pa.int32()), pa.array(c), pa.array(n)],
                                             ["figure", "draw", "c", "n"])


def intervals_by_visitor(t: ExportTables) -> DataFrame:
    """Click-through, reach and purchase rate and average order value, with bootstrap intervals.

    Whole cookies are resampled, since the sessions of one visitor resemble each other.
    Returns one row per figure: cookies, estimate, std_error, and low and high, the
    resamples' 2.5% and 97.5% quantiles; these three are null below two cookies.
    """
    totals = visitor_totals(t)
    # Average order values are reported in currency units, not cents.
    rate = F.try_divide(F.col("c") / F.when(F.col("figure") == "aov", 100).otherwise(1), F.col("n"))
    found = totals.groupBy("figure").agg(F.sum("cookies").alias("cookies"), F.sum(F.col("c") * F.col("cookies")).alias("c"),
                                         F.sum(F.col("n") * F.col("cookies")).alias("n")).select("figure", "cookies", rate.alias("estimate"))
    draws = (totals.mapInArrow(_resampled, "figure string, draw int, c long, n long")
             .groupBy("figure", "draw").agg(F.sum("c").alias("c"), F.sum("n").alias("n")).select("figure", rate.alias("r")))
    spread = draws.groupBy("figure").agg(F.stddev_samp("r").alias("std_error"), F.percentile("r", F.lit(0.025)).alias("low"),
                                         F.percentile("r", F.lit(0.975)).alias("high"))
    every = t.events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FIGURES))).alias("figure"))
    several = F.col("cookies") > 1
    return every.join(found, "figure", "left").join(spread, "figure", "left").select(
        "figure", F.coalesce("cookies", F.lit(0)).cast("long").alias("cookies"), "estimate",
        *[F.when(several, F.col(c)).alias(c) for c in ("std_error", "low", "high")])

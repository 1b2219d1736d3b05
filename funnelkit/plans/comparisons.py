"""Two behaviour classes compared as if the same visitors had come to both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import round_half_up
from funnelkit.operators.sessions import EXPLORED, REACHED
from funnelkit.plans.study import FACTORS, facts
from funnelkit.sources.export import ExportTables


def class_gap_at_equal_factors(t: ExportTables, a: str = EXPLORED, b: str = REACHED) -> DataFrame:
    """Depth and category interest of class ``a`` against ``b``, plain and at an equal mix of factors.

    Sessions are compared within each combination of visit type, device and channel that both
    classes have; ``adjusted_gap`` weighs these by the sessions of ``a``, and ``covered`` is
    the share of ``a`` that lies in them. One row per measure: depth, and the share of sessions
    with a page of each category.
    """
    def value(name: Column, amount: Column) -> Column:
        return F.struct(name.alias("measure"), amount.cast("long").alias("amount"))

    everyone = F.lit(None).cast("string")  # the measure that counts sessions
    measures = F.concat(F.array(value(everyone, F.lit(1)), value(F.lit("depth"), F.col("depth"))),
                        F.transform("categories", lambda c: value(F.concat(F.lit("category:"), c), F.lit(1))))
    sessions = facts(t, categories=True).where(F.col("fail_type").isin(a, b)).select("fail_type", *FACTORS, F.inline(measures))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fail_type") == name, F.col("amount"))), F.lit(0))

    cells = sessions.groupBy("measure", *FACTORS).agg(total(a).alias("a"), total(b).alias("b"))
    cell = Window.partitionBy(*FACTORS)
    in_cell = [F.max(F.when(F.col("measure").isNull(), F.col(c))).over(cell).alias(f"n{c}") for c in ("a", "b")]
    shared = (F.col("na") > 0) & (F.col("nb") > 0)
    sums = cells.select("*", *in_cell).groupBy("measure").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.when(shared, F.col("a"))).alias("shared_a"),
        F.sum(F.when(shared, F.col("a") - F.col("b") * F.col("na") / F.col("nb"))).alias("difference"))

    # Without any session the depth still has its row.
    nothing = t.events.sparkSession.range(1).select(F.explode(F.array(everyone, F.lit("depth"))).alias("measure"))
    rows = nothing.join(sums, nothing["measure"].eqNullSafe(sums["measure"]), "full").select(
        F.coalesce(nothing["measure"], sums["measure"]).alias("measure"), "a", "b", "shared_a", "difference")
    whole = Window.partitionBy()  # a row per measure
    n = {c: F.max(F.when(F.col("measure").isNull(), F.col(c))).over(whole) for c in ("a", "b", "shared_a")}
    means = rows.select("measure", F.try_divide("a", n["a"]).alias("mean_a"), F.try_divide("b", n["b"]).alias("mean_b"),
                        F.try_divide("difference", n["shared_a"]).alias("adjusted"),
                        F.try_divide(F.coalesce(n["shared_a"], F.lit(0)), n["a"]).alias("covered"))
    return means.where("measure is not null").select(
        "measure", "mean_a", "mean_b", round_half_up(F.col("mean_a") - F.col("mean_b"), 6).alias("gap"),
        round_half_up(F.col("adjusted"), 6).alias("adjusted_gap"), "covered")

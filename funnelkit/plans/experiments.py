"""A/B tests of the shop: planning a test, checking its arms and reading out its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.stats import n_per_arm
from funnelkit.operators.events import SESSION_KEY, session_events
from funnelkit.plans.study import FACTORS, PERIOD_DAYS, ctr_counts, facts, factor_values
from funnelkit.sources.export import ExportTables

#: The arm that the others are compared with.
CONTROL = "control"
#: 97.5% quantile of the standard normal distribution, for two-sided 95% intervals.
Z_95 = 1.959963984540054
#: Steps of the purchase path that a test could improve: an event and the one that should follow.
PATH_STEPS = (
    ("view_item_list", "view_item"), ("view_item", "add_to_cart"), ("add_to_cart", "begin_checkout"),
    ("begin_checkout", "add_shipping_info"), ("add_shipping_info", "add_payment_info"), ("add_payment_info", "purchase"),
)


def session_arms(assignments: DataFrame) -> DataFrame:
    """The arm of each session that was assigned to exactly one; null and empty arms are ignored."""
    known = assignments.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & (F.col("arm") != ""))
    return (known.groupBy(*SESSION_KEY).agg(F.min("arm").alias("arm"), F.max("arm").alias("other"))
                 .where(F.col("arm") == F.col("other")).drop("other"))


def ab_test_readout(t: ExportTables, assignments: DataFrame) -> DataFrame:
    """List-to-detail click-through per arm, its lift over control and a 95% confidence interval.

    ``assignments`` has user_pseudo_id, ga_session_id and arm. Sessions without an arm or
    with different arms are left out. Lift and interval are null for control, and where
    the arm or control has no clicks.
    """
    counts = ctr_counts(facts(t).join(session_arms(assignments), SESSION_KEY), ["arm"]).where("list_sessions > 0")
    rated = counts.withColumn("ctr", F.col("click_sessions") / F.col("list_sessions"))
    arms = Window.partitionBy()  # a row per arm
    control = {c: F.max(F.when(F.col("arm") == CONTROL, F.col(c))).over(arms) for c in ("ctr", "click_sessions")}
    compared = rated.withColumn("c", control["ctr"]).withColumn("k", control["click_sessions"])
    comparable = (F.col("arm") != CONTROL) & (F.col("click_sessions") > 0) & (F.col("k") > 0)
    ratio = F.col("ctr") / F.col("c")
    spread = F.lit(Z_95) * F.sqrt((1 - F.col("ctr")) / F.col("click_sessions") + (1 - F.col("c")) / F.col("k"))
    return compared.select(
        "arm", "list_sessions", "click_sessions", "ctr",
        F.when(comparable, ratio - 1).alias("lift"),
        F.when(comparable, ratio * F.exp(-spread) - 1).alias("lift_low"),
        F.when(comparable, ratio * F.exp(spread) - 1).alias("lift_high"))


def ab_test_balance(t: ExportTables, assignments: DataFrame) -> DataFrame:
    """Sessions of each arm, overall and per external factor value, against equal arms.

    Every value has a row for every arm. chi_square is Pearson's statistic of the value's
    sessions against an equal split.
    """
    assigned = facts(t).join(session_arms(assignments), SESSION_KEY).withColumn("all", F.lit("all"))
    counts = factor_values(assigned, ["all", *FACTORS]).groupBy("factor", "factor_value", "arm").agg(F.count(F.lit(1)).alias("n"))
    values = counts.groupBy("factor", "factor_value").agg(
        F.map_from_entries(F.collect_list(F.struct("arm", "n"))).alias("by_arm"), F.sum("n").alias("total"))
    every_arm = F.max(F.when(F.col("factor") == "all", F.array_sort(F.map_keys("by_arm")))).over(Window.partitionBy())
    filled = values.withColumn("arms", every_arm).withColumn("split", F.transform("arms", lambda a: F.struct(
        a.alias("arm"), F.coalesce(F.try_element_at("by_arm", a), F.lit(0)).cast("long").alias("sessions"))))
    equal = F.col("total") / F.size("arms")
    chi_square = F.aggregate("split", F.lit(0.0), lambda s, x: s + F.pow(x["sessions"] - equal, F.lit(2)) / equal)
    return (filled.select("factor", "factor_value", "total", chi_square.alias("chi_square"), F.inline("split"))
                  .select("factor", "factor_value", "arm", "sessions", (F.col("sessions") / F.col("total")).alias("share"), "chi_square"))


def ctr_design_effect(t: ExportTables) -> DataFrame:
    """How much larger a list test must be if it assigns visitors instead of sessions.

    Compares the standard error of the click-through rate over sessions with the one over
    cookies, whose sessions aren't independent.
    """
    cookies = ctr_counts(facts(t), ["user_pseudo_id"]).where("list_sessions > 0")
    n, c = F.col("list_sessions").cast("decimal(38,0)"), F.col("click_sessions").cast("decimal(38,0)")
    sums = cookies.agg(
        F.count(F.lit(1)).alias("cookies"), F.coalesce(F.sum("list_sessions"), F.lit(0)).alias("list_sessions"),
        F.sum("click_sessions").alias("clicks"), *[F.sum(x).cast("double").alias(a) for a, x in (("nn", n * n), ("nc", n * c), ("cc", c * c))])
    rated = sums.withColumn("ctr", F.when(F.col("list_sessions") > 0, F.col("clicks") / F.col("list_sessions")))
    r, total, k = F.col("ctr"), F.col("list_sessions"), F.col("cookies")
    # The sum over cookies of (c - r*n)^2, multiplied out.
    squares = F.greatest(F.col("cc") - 2 * r * F.col("nc") + r * r * F.col("nn"), F.lit(0.0))
    errors = (rated.withColumn("se_session", F.when(total > 0, F.sqrt(r * (1 - r) / total)))
                   .withColumn("se_cookie", F.when(k > 1, F.sqrt(k / (k - 1) * squares) / total)))
    effect = F.when(F.col("se_session") > 0, F.pow(F.col("se_cookie") / F.col("se_session"), F.lit(2)))
    return errors.select("cookies", "list_sessions", "ctr", "se_session", "se_cookie", effect.alias("design_effect"))


def followed_counts(events: DataFrame, pairs: Sequence[tuple[Column, Column]]) -> DataFrame:
    """For each pair of conditions on an event, the sessions that meet the first, and those
    that meet the second later than first meeting the first.

    Returns pair (its position from 0), list_sessions and click_sessions, from one
    aggregation over all pairs.
    """
    ts = F.col("event_timestamp")
    times = [x for k, (a, b) in enumerate(pairs) for x in (F.min(F.when(a, ts)).alias(f"from{k}"), F.max(F.when(b, ts)).alias(f"to{k}"))]
    cells = [F.struct(F.lit(k).alias("pair"), F.count(f"from{k}").alias("list_sessions"),
                      F.count_if(F.col(f"to{k}") > F.col(f"from{k}")).alias("click_sessions")) for k in range(len(pairs))]
    return events.groupBy(*SESSION_KEY).agg(*times).agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def test_plan_by_step(t: ExportTables, steps: Sequence[tuple[str, str]] = PATH_STEPS, lift: float = 0.10,
                      alphas: Sequence[float] = (0.05, 0.01), powers: Sequence[float] = (0.8, 0.9),
                      days: int = PERIOD_DAYS) -> DataFrame:
    """Sessions per arm and days of traffic that an A/B test of each step would need.

    A step is a pair of event names; its rate is the share of sessions with the first
    event that have the second one later.
    """
    name = F.col("event_name")
    counts = followed_counts(session_events(t.events), [(name == a, name == b) for a, b in steps])
    base = F.when(F.col("list_sessions") > 0, F.col("click_sessions") / F.col("list_sessions"))
    sizes = [F.struct(F.lit(float(a)).alias("alpha"), F.lit(float(p)).alias("power"),
                      n_per_arm(F.col("base"), F.col("base") * (1 + lift), a, p).alias("n_per_arm")) for a in alphas for p in powers]
    sized = counts.withColumn("base", base).select("*", F.inline(F.array(*sizes)))
    pair = F.element_at(F.array(*[F.struct(F.lit(a).alias("from_event"), F.lit(b).alias("to_event")) for a, b in steps]), F.col("pair") + 1)
    needed = F.when(F.col("n_per_arm").isNotNull(), F.ceil(F.col("n_per_arm") * 2 * F.lit(days) / F.col("list_sessions")).cast("long"))
    return sized.withColumn("step", pair).select(
        "step.from_event", "step.to_event", "alpha", "power", F.col("list_sessions").alias("from_sessions"),
        F.col("click_sessions").alias("to_sessions"), "n_per_arm", needed.alias("days"))

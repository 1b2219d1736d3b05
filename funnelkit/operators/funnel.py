"""Purchase funnel: sessions reaching each stage, and the funnel's rates.

Three stage rules are supported:

* ``open``: the session has an event of the stage;
* ``closed``: it has events of the stage and of every earlier stage, in any order;
* ``ordered``: it has one event per stage whose timestamps do not decrease in
  stage order (equal timestamps count as in order).

Open and closed counts come from per-session flags (one partial-aggregating
``groupBy``). The ordered rule is evaluated greedily: a session's chosen event of stage k
is the earliest one at or after its chosen event of stage k-1 (see ``ordered_times``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import pct, pct_units
from funnelkit.functions.timeutil import epoch_micros
from funnelkit.operators.events import SESSION_KEY
from funnelkit.operators.sessions import FUNNEL_STAGES


def _closed_flag(k: int) -> Column:
    """Session reached stage ``k`` (1-based) under the closed rule."""
    if k == 1:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.col(f"has_{s}") for s in FUNNEL_STAGES[1:k]])


def _open_flag(k: int) -> Column:
    return F.lit(True) if k == 1 else F.col(f"has_{FUNNEL_STAGES[k - 1]}")


def _unpivot_steps(wide: DataFrame, group_cols: list[str], prefix: str = "c") -> DataFrame:
    """``c1..c7`` columns into (step, stage, cnt) rows."""
    rows = F.array(*[
        F.struct(F.lit(k).cast("long").alias("step"), F.lit(s).alias("stage"),
                 F.col(f"{prefix}{k}").cast("long").alias("cnt"))
        for k, s in enumerate(FUNNEL_STAGES, start=1)
    ])
    return wide.select(*group_cols, F.inline(rows))


def stage_counts(facts: DataFrame, mode: str = "closed", group_cols: list[str] | None = None) -> DataFrame:
    """Sessions per stage under the ``open`` or ``closed`` rule, optionally per group.

    One output row per (group, stage) for every group with a session, zeros kept.
    """
    group_cols = list(group_cols or [])
    flag = {"closed": _closed_flag, "open": _open_flag}[mode]
    counts = [F.count_if(flag(k)).alias(f"c{k}") for k in range(1, len(FUNNEL_STAGES) + 1)]
    wide = facts.groupBy(*group_cols).agg(*counts) if group_cols else facts.agg(*counts)
    return _unpivot_steps(wide, group_cols)


def ordered_times(events: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Each session's chosen event times under the ``ordered`` rule.

    ``events`` are session events with the columns that ``conditions`` read. Returns the
    key and ``times``: the times of the steps that the session reaches, in order. Sessions
    that meet no condition are left out. An event serves one step only, also where it meets
    several; events of a session that meet the same steps at the same instant count as one.

    Each minute of a session is first reduced to what it adds to a session that enters it
    with 0, 1, 2, ... steps done; then the minutes are joined up in order. So a busy session
    is spread over many tasks, and the export is scanned once.
    """
    met = F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in enumerate(conditions)]))
    minute = F.floor(epoch_micros(F.col("event_timestamp")) / 60_000_000).alias("minute")
    marks = (events.where(reduce(Column.__or__, conditions))
                   .select(*SESSION_KEY, minute, F.col("event_timestamp").alias("ts"), met.alias("steps")))
    nothing = F.array().cast("array<timestamp_ntz>")

    def add(after: Column, mark: Column) -> Column:
        return F.transform(after, lambda times, done: F.when(
            F.array_contains(mark["steps"], done + F.size(times)), F.array_append(times, mark["ts"])).otherwise(times))

    minutes = (marks.groupBy(*SESSION_KEY, "minute").agg(F.array_sort(F.collect_set(F.struct("ts", "steps"))).alias("marks"))
                    .select(*SESSION_KEY, "minute", F.aggregate("marks", F.array_repeat(nothing, len(conditions)), add).alias("after")))
    joined = F.aggregate(F.array_sort("minutes"), nothing, lambda times, m: F.when(
        F.size(times) < len(conditions), F.concat(times, F.get(m["after"], F.size(times)))).otherwise(times))
    return (minutes.groupBy(*SESSION_KEY).agg(F.collect_list(F.struct("minute", "after")).alias("minutes"))
                   .select(*SESSION_KEY, joined.alias("times")))


def ordered_stage_times(events: DataFrame) -> DataFrame:
    """``ordered_times`` of the purchase funnel's stages 2 to 7."""
    return ordered_times(events, [F.col("event_name") == F.lit(s) for s in FUNNEL_STAGES[1:]])


def ordered_counts(events: DataFrame, sessions: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Sessions per ``step`` under the ``ordered`` rule; ``sessions`` has one row per session and gives step 1."""
    reached = [F.struct(F.lit(k).alias("step"), F.count_if(F.size("times") >= k - 1).alias("cnt")) for k in range(2, len(conditions) + 2)]
    later = ordered_times(events, conditions).agg(F.array(*reached).alias("cells")).select(F.inline("cells"))
    return sessions.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(1).alias("step"), "cnt").union(later)


def step_counts(events: DataFrame, first: str, steps: Sequence[tuple[str, Column]], mode: str = "closed") -> DataFrame:
    """Sessions per step of a funnel that the caller defines, under one of the three rules.

    ``first`` names step 1, which every session reaches. Each further step is a name and a
    condition on a session event. Returns step, stage (its name) and cnt, zeros kept.
    """
    names, conditions = [first, *(n for n, _ in steps)], [c for _, c in steps]
    if mode == "ordered":
        counts = ordered_counts(events, events.select(*SESSION_KEY).distinct(), conditions)
    else:
        met = [F.coalesce(F.bool_or(c), F.lit(False)).alias(f"met{k}") for k, c in enumerate(conditions)]
        flags = [F.col(f"met{k}") for k in range(len(conditions))]
        if mode == "closed":
            flags = list(accumulate(flags, Column.__and__))
        elif mode != "open":
            raise ValueError(f"mode must be 'open', 'closed' or 'ordered', not {mode!r}")
        cells = [F.struct(F.lit(k).alias("step"), F.count_if(flag).alias("cnt")) for k, flag in enumerate([F.lit(True), *flags], 1)]
        counts = events.groupBy(*SESSION_KEY).agg(*met).agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    stage = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("step"))
    return counts.select(F.col("step").cast("long").alias("step"), stage.alias("stage"), F.col("cnt").cast("long").alias("cnt"))


def ordered_stage_counts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions per stage under the ``ordered`` rule.

    ``events`` are session events (key, ``event_name``, ``event_timestamp``);
    ``sessions`` has one row per session and gives the step-1 count.
    """
    counts = ordered_counts(events, sessions, [F.col("event_name") == F.lit(s) for s in FUNNEL_STAGES[1:]])
    return counts.select(F.col("step").cast("long").alias("step"), stage_name(F.col("step")), F.col("cnt").cast("long").alias("cnt"))


def flag_counts(facts: DataFrame) -> DataFrame:
    """``stage_counts`` under both the ``open`` and the ``closed`` rule, from one aggregation.

    One row per (``mode``, ``step``).
    """
    steps = range(1, len(FUNNEL_STAGES) + 1)
    flags = {(mode, k): flag(k) for mode, flag in (("open", _open_flag), ("closed", _closed_flag)) for k in steps}
    wide = facts.agg(*[F.count_if(flag).alias(f"{mode}{k}") for (mode, k), flag in flags.items()])
    rows = F.array(*[F.struct(F.lit(mode).alias("mode"), F.lit(k).cast("long").alias("step"),
                              F.col(f"{mode}{k}").cast("long").alias("cnt")) for mode, k in flags])
    return wide.select(F.inline(rows)).select("mode", "step", stage_name(F.col("step")), "cnt")


def stage_name(step: Column) -> Column:
    """The stage called ``step`` (1-based) of the funnel, as column ``stage``."""
    names = F.array(*[F.lit(s) for s in FUNNEL_STAGES])
    return F.element_at(names, step.cast("int")).alias("stage")


def with_rates(counts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``prev_cnt``, ``retention_rate``, ``drop_off_rate`` and ``cumulative_rate``.

    Retention is 100*cnt/prev_cnt at 2 decimals half up, drop-off its complement
    to 100 (exact); both are null on step 1 or when ``prev_cnt`` is 0. The
    cumulative rate is over the group's step-1 count, at 1 decimal. The windows
    run over the already aggregated step rows only.
    """
    group_cols = list(group_cols or [])
    by_step = Window.partitionBy(*group_cols).orderBy("step")
    whole = Window.partitionBy(*group_cols)
    units = pct_units(F.col("cnt"), F.col("prev_cnt"), 2)
    return (counts
            .withColumn("prev_cnt", F.lag("cnt").over(by_step))
            .withColumn("_u", units)
            .withColumn("retention_rate", F.col("_u").cast("double") / F.lit(100.0))
            .withColumn("drop_off_rate", (F.lit(10000) - F.col("_u")).cast("double") / F.lit(100.0))
            .withColumn("cumulative_rate",
                        pct(F.col("cnt"), F.max(F.when(F.col("step") == 1, F.col("cnt"))).over(whole), 1))
            .drop("_u"))


REPORT_COLUMNS = ["step", "stage", "cnt", "prev_cnt", "retention_rate", "drop_off_rate", "cumulative_rate"]


def bottleneck(report: DataFrame) -> DataFrame:
    """The worst step by sessions lost and by drop-off rate, one row per measure.

    Only steps with a previous count and a drop-off rate qualify; ties go to the
    smaller step. The input is the seven-row funnel report.
    """
    rated = (report.where(F.col("prev_cnt").isNotNull() & F.col("drop_off_rate").isNotNull())
                   .withColumn("lost", F.col("prev_cnt") - F.col("cnt")))
    measures = F.array(
        F.struct(F.lit("lost").alias("measure"), F.col("lost").cast("double").alias("score")),
        F.struct(F.lit("rate").alias("measure"), F.col("drop_off_rate").alias("score")),
    )
    scored = rated.select("step", "stage", "lost", "drop_off_rate", F.inline(measures))
    best = Window.partitionBy("measure").orderBy(F.desc("score"), F.asc("step"))
    return (scored.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
                  .select("measure", "step", "stage", "lost", "drop_off_rate"))

"""The ordered funnel and its step times against a plain greedy scan of each
session, on random sessions with ties, stages out of order, repeated rows and one
very busy session."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from funnelkit.operators.sessions import FUNNEL_STAGES
from funnelkit.plans import segments, study
from tests.helpers import event, tables


def _random_events(seed: int):
    """(user, session id, event name, second) tuples; names and ids are made up for the test."""
    rng = random.Random(seed)
    out = []
    for s in range(40):
        user, n = ("busy", 300) if s == 0 else (f"u{s}", rng.randrange(1, 12))
        sid = 100 + s
        out.append((user, sid, "session_start", 0))
        for _ in range(n):
            out.append((user, sid, rng.choice(FUNNEL_STAGES[1:] + ["page_view", "scroll"]), rng.randrange(0, 50)))
        out.append(out[-1])  # a double send
    return out


def _greedy(events):
    """Per session: chosen second of stages 1..k under the ordered rule (stage 1 = first event)."""
    per = {}
    for user, sid, name, sec in events:
        per.setdefault((user, sid), []).append((sec, name))
    chosen = {}
    for key, evs in per.items():
        t = min(sec for sec, _ in evs)
        chain = [t]
        for stage in FUNNEL_STAGES[1:]:
            later = [sec for sec, name in evs if name == stage and sec >= t]
            if not later:
                break
            t = min(later)
            chain.append(t)
        chosen[key] = chain
    return chosen


def _lower(values, tenths):
    """The smallest value with at least tenths/10 of the values at or below it."""
    values = sorted(values)
    need = max(1, -(-len(values) * tenths // 10))
    return values[need - 1]


def test_ordered_counts_and_step_times_match_a_greedy_scan(spark):
    events = _random_events(7)
    t = tables(spark, [event(u, sid, name, sec) for u, sid, name, sec in events])
    chosen = _greedy(events)
    counts = {r.step: r.cnt for r in study.funnel_counts(t).collect() if r.mode == "ordered"}
    for k in range(1, len(FUNNEL_STAGES) + 1):
        assert counts[k] == sum(1 for c in chosen.values() if len(c) >= k), k
    timing = {r.step: r for r in segments.funnel_stage_timing(t).collect()}
    for k in range(2, len(FUNNEL_STAGES) + 1):
        gaps = [float(c[k - 1] - c[k - 2]) for c in chosen.values() if len(c) >= k]
        if not gaps:
            assert k not in timing
            continue
        assert timing[k].sessions == len(gaps)
        assert timing[k].median_sec == _lower(gaps, 5)
        assert timing[k].p90_sec == _lower(gaps, 9)


def test_an_event_serves_one_step_only(spark):
    rows = [event("once", 1, "page_view", 0, "/"), event("twice", 1, "page_view", 0, "/"), event("twice", 1, "page_view", 70, "/"),
            event("tied", 1, "page_view", 0, "/"), event("tied", 1, "page_view", 0, "/a"), event("wrong order", 1, "page_view", 0, "/a"),
            event("wrong order", 1, "page_view", 1, "/")]
    page = F.col("event_name") == "page_view"
    counts = study.custom_funnel(tables(spark, rows * 2), steps=[("home", page & (F.col("page_path") == "/")), ("any page", page)])
    assert {r.stage: r.cnt for r in counts.collect()} == {"session": 4, "home": 4, "any page": 2}

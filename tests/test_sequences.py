"""Skew-safe order operators against brute-force versions on random rows.

The rows include one very busy key whose events span many time buckets, ties on
the timestamp, and gaps of exactly the session gap.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from funnelkit.operators.sequences import consecutive_pairs, gap_sessions, lower_quantile, running

T0 = dt.datetime(2025, 11, 1)


def _random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        step = rng.choice([0, 0, 1, 30, 59, 60, 61, 1799, 1800, 1801, 5000])
        rows.append((key, rng.randrange(0, 4000) * 7 + step, f"/p{rng.randrange(6)}"))
    # Exactly one gap apart, and one gap plus a microsecond apart.
    rows += [("edge", 0, "/a"), ("edge", 1800, "/b"), ("edge", 3600, "/c")]
    rows += [("edge2", 0, "/a")]
    return [(k, T0 + dt.timedelta(seconds=s), p) for k, s, p in rows] + [
        ("edge2", T0 + dt.timedelta(seconds=1800, microseconds=1), "/b")]


def test_consecutive_pairs_match_sorting(spark):
    rows = _random_rows(1)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, p string")
    got = sorted(map(tuple, consecutive_pairs(df, ["k"], "ts", ["p"], "p", bucket_seconds=60).collect()))
    want = []
    for key in {r[0] for r in rows}:
        seq = sorted((r[1], r[2]) for r in rows if r[0] == key)
        want += [(key, a[1], b[1]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)


def test_gap_sessions_match_a_sequential_scan(spark):
    rows = _random_rows(2)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, p string")
    got = sorted(map(tuple, gap_sessions(df, "k", "ts", 1800).collect()))
    want = []
    for key in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == key)
        seq, start, prev, n = 1, ts[0], ts[0], 0
        for t in ts:
            if t - prev > dt.timedelta(seconds=1800):
                want.append((key, seq, start, prev, n))
                seq, start, n = seq + 1, t, 0
            prev, n = t, n + 1
        want.append((key, seq, start, prev, n))
    assert got == sorted(want)
    edge = [r for r in got if r[0] == "edge"]
    assert len(edge) == 1
    assert len([r for r in got if r[0] == "edge2"]) == 2


def test_lower_quantile_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("a" if rng.random() < 0.7 else "b", round(rng.expovariate(0.05), 6)) for _ in range(2000)]
    rows += [("c", 5.0)] * 4 + [("c", 1.0)] * 4
    df = spark.createDataFrame(rows, "g string, v double")
    for level in (0.5, 0.9, 0.99):
        got = {r.g: r.v for r in lower_quantile(df, ["g"], "v", level).collect()}
        for g in ("a", "b", "c"):
            vals = sorted(v for k, v in rows if k == g)
            need = max(int(np.ceil(level * len(vals))), 1)
            assert got[g] == vals[need - 1]


def test_running_totals_match_a_sequential_scan(spark):
    rows = [(k, ts, i, None if i % 5 == 0 else i) for i, (k, ts, _) in enumerate(_random_rows(3))]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, i int, v int")
    values = {"total": ("sum", F.col("v")), "least": ("min", F.col("v")), "most": ("max", F.col("v"))}
    for backward in (False, True):
        got = {r.i: (r.total, r.least, r.most) for r in running(df, ["k"], "ts", ["i"], values, backward, bucket_seconds=60).collect()}
        want = {}
        for key in {r[0] for r in rows}:
            seen = []
            for _, _, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]), reverse=backward):
                seen += [] if v is None else [v]
                want[i] = (sum(seen), min(seen), max(seen)) if seen else (None, None, None)
        assert got == want

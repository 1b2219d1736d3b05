"""Approximate and model-based analyses against exact or brute-force answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.plans import estimates, navigation, study
from funnelkit.sources.export import load_export
from tests.helpers import event, tables


def _t(spark, data_dir):
    return load_export(spark, os.path.join(data_dir, "sf0.01"))


def test_daily_cookie_estimates_within_five_percent(spark, data_dir):
    t = _t(spark, data_dir)
    est = {r.event_date: r.cookies_est for r in estimates.approx_daily_cookies(t).collect()}
    exact = {r.event_date: r.n for r in t.events.where(F.col("user_pseudo_id").isNotNull())
             .groupBy("event_date").agg(F.count_distinct("user_pseudo_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] and est[d] > 0 for d in exact)


def test_category_session_estimates_within_bounds(spark, data_dir):
    t = _t(spark, data_dir)
    est = {(r.fail_type, r.category): r.session_est for r in estimates.approx_category_sessions(t).collect()}
    exact = {(r.fail_type, r.category): r.session_cnt for r in study.category_demand(t).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 * n if n >= 1000 else 50)


def test_depth_quantiles_within_rank_error(spark, data_dir):
    t = _t(spark, data_dir)
    depths = {}
    for r in study.facts(t).select("fail_type", "depth").collect():
        depths.setdefault(r.fail_type, []).append(r.depth)
    for r in estimates.approx_depth_quantiles(t).collect():
        vals = sorted(depths[r.fail_type])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.depth]
        assert ranks, "the estimate must be a depth that occurs"
        assert min(abs(rk - r.level * n) for rk in ranks) <= 0.01 * n + 1


def test_sampled_funnel_scales_a_cookie_sample(spark, data_dir):
    t = _t(spark, data_dir)
    s = sorted(estimates.sampled_funnel(t).collect(), key=lambda r: r.step)
    full = sorted(study.funnel_report(t).collect(), key=lambda r: r.step)
    assert len(s) == 7
    assert all(a.sampled_cnt <= b.cnt for a, b in zip(s, full))
    assert abs(s[0].est_cnt - full[0].cnt) <= 0.35 * full[0].cnt


def test_reach_probabilities_solve_the_chain(spark, data_dir):
    t = _t(spark, data_dir)
    moves = navigation.page_group_moves(t).toPandas()
    got = {r.page_group: r.reach_probability for r in navigation.page_group_reach_probability(t).collect()}
    # Brute force: iterate p <- P p with p(product)=1, p(exit)=0 until it settles.
    out = moves.groupby("src")["moves"].sum()
    edges = {s: [(d, m / out[s]) for d, m in moves[moves.src == s][["dst", "moves"]].itertuples(index=False)]
             for s in out.index}
    p = {s: 0.0 for s in out.index}
    for _ in range(3000):
        p = {s: sum(w * (1.0 if d == "product" else p.get(d, 0.0)) for d, w in edges[s]) for s in edges}
    assert set(got) <= set(p)
    assert all(abs(got[s] - p[s]) < 1e-6 and 0.0 <= got[s] <= 1.0 for s in got)


def test_reach_factor_model_fits(spark, data_dir):
    t = _t(spark, data_dir)
    m = estimates.reach_factor_model(t).collect()
    names = [r.feature for r in m]
    assert names[0] == "intercept" and len(names) > 3
    assert all(np.isfinite(r.coefficient) for r in m)


def test_reach_factor_model_finds_the_known_odds(spark):
    """Mobile sessions reach a product 1 time in 4, desktop sessions 3 in 4: log odds of -ln 3 and ln 3."""
    rows = []
    for device, reached in (("mobile", 10), ("desktop", 30)):
        for i in range(40):
            rows.append(event(f"{device}{i}", 1, "view_item" if i < reached else "page_view", device=device))
    got = {r.feature: r.coefficient for r in estimates.reach_factor_model(tables(spark, rows)).collect()}
    assert abs(got["intercept"] + np.log(3)) < 1e-3
    assert abs(got["device=desktop"] - 2 * np.log(3)) < 1e-3


@pytest.mark.parametrize("events,expected", [
    ([], []), ([event("a", 1, "view_item")], [("intercept", math.inf, math.inf)]), ([event("a", 1, "page_view")], [("intercept", -math.inf, 0.0)]),
    ([event("a", 1, "view_item"), event("b", 1, "page_view"), event("c", 1, "page_view")], [("intercept", math.log(0.5), 0.5)]),
])
def test_factor_model_without_a_factor_that_varies(spark, events, expected):
    assert [tuple(r) for r in estimates.reach_factor_model(tables(spark, events)).collect()] == expected

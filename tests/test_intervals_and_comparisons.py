"""Bootstrap intervals against the exact spread over visitors, and class gaps that factors explain."""

from __future__ import annotations

import math
import random

from funnelkit.plans import comparisons, experiments, intervals
from tests.helpers import event, item, rows_of, tables


def _visitors(spark, count: int):
    """Visitors with one to six sessions; some click in all of theirs, others in few."""
    rng, rows = random.Random(4), []
    for u in range(count):
        keen = rng.choice([0.1, 0.9])
        for s in range(rng.randint(1, 6)):
            rows.append(event(f"u{u}", s, "view_item_list", s * 100))
            if rng.random() < keen:
                rows.append(event(f"u{u}", s, "view_item", s * 100 + 5))
            if rng.random() < 0.3:
                rows.append(event(f"u{u}", s, "purchase", s * 100 + 9, tid=f"T{u}-{s}", revenue=rng.choice([5.0, 20.5, 99.99])))
    return tables(spark, rows + rows[:50]), rows


def test_intervals_match_the_spread_over_visitors(spark):
    t, rows = _visitors(spark, 600)
    got = {r.figure: r for r in intervals.intervals_by_visitor(t).collect()}
    exact = experiments.ctr_design_effect(t).first()
    assert got["ctr"].cookies == 600 and got["ctr"].estimate == exact.ctr == got["reach_rate"].estimate
    assert abs(got["ctr"].std_error / exact.se_cookie - 1) < 0.15

    orders = {}
    for r in rows:
        if r[2] == "purchase":
            c, n = orders.get(r[6], (0, 0))
            orders[r[6]] = c + r[13][3], n + 1
    total, n, k = sum(c for c, _ in orders.values()), sum(n for _, n in orders.values()), len(orders)
    error = math.sqrt(k / (k - 1) * sum((c - total / n * m) ** 2 for c, m in orders.values())) / n
    aov = got["aov"]
    assert aov.cookies == k and math.isclose(aov.estimate, total / n) and abs(aov.std_error / error - 1) < 0.15
    for r in got.values():
        assert abs(r.low - (r.estimate - 1.96 * r.std_error)) < r.std_error / 2 and abs(r.high - (r.estimate + 1.96 * r.std_error)) < r.std_error / 2
    assert rows_of(intervals.intervals_by_visitor(t)) == rows_of(intervals.intervals_by_visitor(t))


def test_intervals_of_a_single_visitor(spark):
    t = tables(spark, [event("u", 1, "view_item"), event("", None, "purchase", tid="T1", revenue=1.0)])
    assert rows_of(intervals.intervals_by_visitor(t)) == [
        ("aov", 0, None, None, None, None), ("ctr", 0, None, None, None, None),
        ("purchase_rate", 1, 0.0, None, None, None), ("reach_rate", 1, 1.0, None, None, None)]


def test_a_gap_that_the_device_explains(spark):
    # On phones every session views one page, on desktops three; the classes differ in their devices only.
    rows = []
    for reached, device, sessions in ((False, "mobile", 6), (False, "desktop", 2), (True, "mobile", 1), (True, "desktop", 3), (False, "tablet", 2)):
        for s in range(sessions):
            user = f"{reached}{device}{s}"
            rows += [event(user, 1, "page_view", i, page, device=device) for i, page in enumerate(["/store/bags", "/a", "/b"][:3 if device == "desktop" else 1])]
            rows += [event(user, 1, "view_item", 9, device=device, items=[item("a")])] if reached else []
    got = {r.measure: tuple(r)[1:] for r in comparisons.class_gap_at_equal_factors(tables(spark, rows * 2)).collect()}
    assert got == {"depth": (1.4, 2.5, -1.1, 0.0, 0.8), "category:Bags": (1.0, 1.0, 0.0, 0.0, 0.8)}


def test_no_sessions_to_compare(spark):
    t = tables(spark, [event("u", 1, "session_start")])
    assert rows_of(comparisons.class_gap_at_equal_factors(t)) == [("depth", None, None, None, None, None)]

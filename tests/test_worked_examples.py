"""Analyses whose every expected figure was worked out by hand from a few rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelkit.plans import cohorts, commerce, navigation, quality, segments, study
from tests.helpers import BASE, event, item, tables

DAY = 86_400


def _found(df, *key):
    """The other columns' values by those of ``key``."""
    return {tuple(r[k] for k in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in df.collect()}


def _heavy_log(spark):
    robot = [event("robot", i % 2, "page_view", i) for i in range(7)] + [event("robot", None, "purchase", 7)]
    return tables(spark, robot * 2 + [event("u1", 1, "view_item", 0), event("u2", 1, "add_to_cart", 0), event("", 1, "page_view", 0)])


def test_heavy_cookies(spark):
    assert _found(quality.heavy_cookies(_heavy_log(spark), 0.5), "user_pseudo_id") == {("robot",): (8, 0.8, 2, 7, 0, 1)}
    assert len(_found(quality.heavy_cookies(_heavy_log(spark), 0.1), "user_pseudo_id")) == 3


def test_funnel_without_heavy_cookies(spark):
    counts = {r.stage: r.cnt for r in quality.funnel_without_heavy_cookies(_heavy_log(spark), 0.5).collect()}
    assert counts == {"session_start": 3, "view_item": 1, "add_to_cart": 0, "begin_checkout": 0,
                      "add_shipping_info": 0, "add_payment_info": 0, "purchase": 0}


def test_cookie_summary(spark):
    touch = BASE - dt.timedelta(days=3)
    rows = [event("u1", 1, "view_item", 0, first_touch=BASE), event("u1", 2, "purchase", 60, tid="T1", revenue=10.1, first_touch=touch),
            event("u1", 2, "purchase", 90, tid="T1", revenue=99.0), event("u1", 2, "purchase", 95, tid="(not set)", revenue=5.0),
            event("u1", None, "page_view", 100), event("u2", None, "page_view", 0), event(None, 1, "page_view", 0)]
    at = lambda s: BASE + dt.timedelta(seconds=s)
    assert _found(quality.cookie_summary(tables(spark, rows + rows[:1])), "user_pseudo_id") == {
        ("u1",): (at(0), at(100), 5, 2, 1, 1, Decimal("10.10"), touch), ("u2",): (at(0), at(0), 1, 0, 0, 0, Decimal("0.00"), None)}


def test_first_touch_cohorts(spark):
    # Rows fall into week 1 (10 October) and week 2; first touches into week 1 and before week 0.
    before = dt.datetime(2025, 9, 30)
    rows = [event("u1", 1, "page_view", 0, first_touch=BASE), event("u1", 2, "purchase", 7 * DAY), event("u2", 1, "x", 0, first_touch=BASE),
            event("old", 1, "purchase", 0, first_touch=before), event("untouched", 1, "x", 0)]
    assert _found(cohorts.first_touch_cohorts(tables(spark, rows)), "cohort_week", "activity_week") == {
        (1, 1): (2, 2, 0, 100.0), (1, 2): (2, 1, 1, 50.0), (-1, 1): (1, 1, 1, 100.0)}


def test_event_validation_gives_the_first_reason(spark):
    rows = [event("good", 1, "x"), event("", None, "cookie", date="bad"), event("u", None, "session", date="bad"),
            event("u", 1, "date", date="20251332"), event("u", 1, "short", date="2025101"), event("u", 1, "mismatch", date="20251011"),
            event("u", 1, "late", 90 * DAY), event("u", 1, "late", 90 * DAY)]
    found = sorted((r.event_name, r.reason) for r in quality.event_validation(tables(spark, rows)).collect())
    assert found == [("cookie", "no_cookie"), ("date", "bad_date"), ("late", "out_of_period"), ("late", "out_of_period"),
                     ("mismatch", "date_mismatch"), ("session", "no_session"), ("short", "bad_date")]


def test_list_position_ctr(spark):
    shown = [item("a", index="1"), item("b", index="2"), item("c"), item("(not set)", index="1")]
    rows = [event("u1", 1, "view_item_list", 0, items=shown), event("u1", 1, "view_item_list", 10, items=shown[:1]),
            event("u1", 1, "view_item", 10, items=[item("a")]), event("u1", 2, "view_item", 20, items=[item("b")])]
    assert _found(commerce.list_position_ctr(tables(spark, rows * 2)), "position") == {("1",): (2, 1, 50.0), ("2",): (1, 0, 0.0)}


def test_group_gap(spark):
    # explore_fail: three desktops and one phone; pass_to_view_item: one desktop and one phone.
    rows = [event(f"e{i}", 1, "page_view", 0, "/", device="mobile" if i == 0 else "desktop") for i in range(4)]
    rows += [event(f"r{d}", 1, "view_item", 0, device=d) for d in ("mobile", "desktop")]
    found = _found(study.group_gap(tables(spark, rows)), "factor", "factor_value")
    assert found["device", "desktop"] == (75.0, 50.0, 25.0, 0.25) and found["device", "mobile"] == (25.0, 50.0, -25.0, 0.25)
    assert found["channel", "organic"] == (100.0, 100.0, 0.0, 0.0)


def test_item_performance(spark):
    rows = [event("u1", 1, "view_item_list", 0, items=[item("a"), item("b"), item(None)]), event("u1", 1, "view_item", 1, items=[item("a")]),
            event("u1", 1, "add_to_cart", 2, items=[item("a", quantity=2), item("a", quantity=None)]),
            event("u1", 1, "purchase", 3, tid="T1", items=[item("a", quantity=2, revenue=19.99)]),
            event("u1", 1, "purchase", 4, tid="T1", items=[item("a", quantity=5, revenue=50.0)])]
    catalog = [("a", None, None, None, None, None, 10.0, True, BASE)]
    assert _found(commerce.item_performance(tables(spark, rows * 2, catalog=catalog)), "item_id") == {
        ("a",): (1, 1, 2, 2, Decimal("19.99"), True), ("b",): (1, 0, 0, 0, Decimal("0.00"), False)}


def test_search_sessions(spark):
    rows = [event("u1", 1, "page_view", 0, "/search?q=bag"), event("u1", 1, "view_item", 1), event("u2", 1, "page_view", 0, "/search/bags"),
            event("u3", 1, "page_view", 0, "/searching"), event("u3", 1, "purchase", 1)]
    assert _found(segments.search_sessions(tables(spark, rows)), "used_search") == {
        (True,): (2, 1, 0, 50.0, 0.0), (False,): (1, 0, 1, 0.0, 100.0)}


def test_exit_pages_by_class(spark):
    rows = [event("u1", 1, "page_view", 0, "/"), event("u1", 1, "page_view", 5, "/cart"), event("u1", 1, "scroll", 9, "/"),
            event("u2", 1, "page_view", 0, "/b"), event("u2", 1, "page_view", 0, "/a"), event("u3", 1, "page_view", 0, "/a/"),
            event("u4", 1, "scroll", 0, "/")]
    assert _found(navigation.exit_pages_by_class(tables(spark, rows)), "fail_type", "page_path") == {
        ("explore_fail", "/cart"): (1, 33.33), ("explore_fail", "/a"): (2, 66.67)}


def test_promotion_conversion(spark):
    catalog = [("a", None, None, None, None, None, 10.0, True, BASE)]
    rows = [event("u1", 1, "view_item", 0, items=[item("a", price=8.0)]), event("u1", 1, "add_to_cart", 5, items=[item("a")]),
            event("u2", 1, "view_item", 0, items=[item("a", price=8.0), item("unknown", price=1.0)]),
            event("u3", 1, "add_to_cart", 0, items=[item("a")]), event("u3", 1, "view_item", 5, items=[item("a", price=10.0)]),
            event("u3", 1, "purchase", 9, items=[item("a")])]
    found = _found(commerce.promotion_conversion(tables(spark, rows, catalog=catalog)), "price_status")
    assert sorted(found.values()) == [(1, 0, 1, 0.0, 100.0), (2, 1, 0, 50.0, 0.0)]


def test_time_to_purchase_of_a_busy_session(spark):
    rows = [event("u1", 1, "page_view" if i % 2 else "scroll", i) for i in range(101)]
    rows += [event("u1", 1, "purchase", 100), event("u1", 1, "purchase", 200), event("u2", 1, "purchase", 0), event("u3", 1, "page_view", 0)]
    found = _found(segments.time_to_purchase(tables(spark, rows * 2)).drop("start_ts", "first_purchase_ts"), "user_pseudo_id", "ga_session_id")
    assert found == {("u1", 1): (100.0, 100, 50), ("u2", 1): (0.0, 0, 0)}

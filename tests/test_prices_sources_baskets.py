"""Price causes, revenue by traffic source and products viewed together, with hand-worked figures."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from funnelkit.plans import attribution, baskets, commerce, pricing
from funnelkit.sources.export import PRICE_HISTORY_SCHEMA
from tests.helpers import BASE, event, item, tables


def test_price_change_causes(spark):
    at = lambda s: BASE + dt.timedelta(seconds=s)
    catalog = [("a", None, None, None, None, None, 10.0, True, BASE), ("b", None, None, None, None, None, 5.0, True, BASE)]
    # Prices of "a": 10 until 100 and never closed, 12 from 100 to 200; a gap for "b" from 50 on.
    history = spark.createDataFrame(
        [(1, "a", 10.0, at(0), None), (2, "a", 12.0, at(100), at(200)), (3, "a", 11.0, at(100), at(200)), (4, "b", 5.0, at(0), at(50))],
        PRICE_HISTORY_SCHEMA)
    shown = [(0, "a", 10.0), (99, "a", 9.5), (100, "a", 11.0), (150, "a", 10.0), (199, "a", 13.004), (200, "a", 10.004),
             (49, "b", 5.0), (50, "b", 5.0), (60, "unknown", 5.0), (70, "a", None)]
    rows = [event("u", 1, "view_item", s, items=[item(i, price=p)]) for s, i, p in shown]
    t = tables(spark, rows + rows[:3], catalog=catalog)
    found = {(r.item_id, r.cause): (r.entries, r.mean_gap) for r in pricing.price_change_causes(t, history).collect()}
    assert found == {("a", "unchanged"): (2, 0.0), ("a", "promotion"): (2, -0.75), ("a", "list_change"): (1, 0.0),
                     ("a", "above_list"): (1, 2.0), ("b", "unchanged"): (1, 0.0), ("b", "no_list_price"): (1, None)}
    drift = {r.item_id: r.entries for r in commerce.catalog_price_drift(t).collect()}
    assert drift == {"a": 6, "b": 2}


def _visit(user, sid, seconds, url, referrer=None):
    """A page view that opens a session; the referrer goes in as an event parameter."""
    row = list(event(user, sid, "page_view", seconds, url))
    if referrer:
        row[3] = row[3] + [("page_referrer", (referrer, None, None))]
    return tuple(row)


def test_revenue_attribution(spark):
    buy = lambda user, s, tid, revenue: event(user, None, "purchase", s, tid=tid, revenue=revenue)
    shop = "https://shop.example/"
    rows = [
        _visit("u1", 1, 0, shop + "?x=1&utm_medium=Email#utm_medium=no"), _visit("u1", 2, 100, shop, "https://News.example:80/a"),
        _visit("u1", 3, 200, shop, "https://shop.example/home"), buy("u1", 200, "T1", 30.0), buy("u1", 300, "T2", 3.0),
        _visit("u1", 4, 300.5, shop + "?utm_medium=cpc"),
        buy("u2", 0, "T3", 7.0), buy("u2", 5, "T4", None), _visit("u2", 1, 1, shop),
        buy(None, 0, "T5", 2.0), _visit("u3", 1, 0, shop + "?utm_medium="), buy("u3", 1, "T6", 1.0),
    ]
    found = {r.source: (r.first_revenue, r.last_revenue, round(r.linear_revenue, 9))
             for r in attribution.revenue_attribution(tables(spark, rows * 2)).collect()}
    d = Decimal
    assert found == {"email": (d(33), d(0), 11.0), "news.example": (d(0), d(33), 11.0), "direct": (d(1), d(1), 12.0), "unknown": (d(9), d(9), 9.0)}


def test_sessions_that_view_thousands_of_items_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 3)
    viewed = {("robot", 1): [f"i{n:02}" for n in range(11)], ("u1", 1): ["i00", "i07"], ("u2", 1): ["i07", "i10", "i00"], ("u3", 1): ["i03"]}
    rows = [event(u, s, "view_item", n, items=[item(i), item("(not set)"), item(None)]) for (u, s), ids in viewed.items() for n, i in enumerate(ids)]
    rows += [event("u3", 1, "page_view", 0, items=[item("i00")]), event("u3", 1, "view_item", 9)]
    both, single = defaultdict(int), defaultdict(int)
    for ids in viewed.values():
        for i in ids:
            single[i] += 1
        for pair in combinations(sorted(ids), 2):
            both[pair] += 1
    t = tables(spark, rows + rows[:4])
    found = {(r.item_a, r.item_b): (r.sessions, r.a_sessions, r.b_sessions, r.lift) for r in baskets.items_viewed_together(t).collect()}
    assert found == {(a, b): (n, single[a], single[b], n * 4 / (single[a] * single[b])) for (a, b), n in both.items()}

    bound = {(r.item_a, r.item_b): (r.sessions, r.visitor_sessions, r.visitor_lift)
             for r in baskets.items_viewed_with_bound(t, min_share=0.5).collect()}
    assert set(bound) == set(found)
    assert bound["i00", "i07"] == (3, 2, 2 * 3 / (2 * 2)) and bound["i00", "i10"] == (2, 1, 1 * 3 / (2 * 1))
    assert bound["i00", "i03"] == (1, 0, 0.0) and bound["i01", "i02"] == (1, 0, None)


def test_no_views_give_no_pairs(spark):
    assert baskets.items_viewed_together(tables(spark, [event("u", 1, "page_view")])).collect() == []

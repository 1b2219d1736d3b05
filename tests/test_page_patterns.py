"""Page patterns before leaving against a count of all subsequences."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from funnelkit.plans.patterns import page_patterns_before_leaving
from tests.helpers import event, tables


def _patterns(pages: list[str]) -> set[tuple[str, ...]]:
    pages = [p for i, p in enumerate(pages) if i == 0 or p != pages[i - 1]]
    return {c for n in range(2, len(pages) + 1) for c in combinations(pages, n)}


def test_counts_match_all_subsequences(spark):
    rng = random.Random(4)
    rows, left, reached = [], Counter(), Counter()
    for sid in range(60):
        pages = [rng.choice(["/a", "/b", "/c", "/d"]) for _ in range(rng.randint(1, 6))]
        rows += [event("1.1", sid, "page_view", i, f"https://shop.example{p}?q={i}") for i, p in enumerate(pages)]
        if sid % 3 == 0:  # a product view at the time of the last page, which therefore doesn't count
            rows.append(event("1.1", sid, "view_item", len(pages) - 1))
            reached.update(_patterns(pages[:-1]))
        else:
            left.update(_patterns(pages))
    # An automated session of made-up length, which reaches a product at its end.
    long = [rng.choice(["/a", "/b", "/c", "/d", "/e"]) for _ in range(400)]
    rows += [event("2.2", 1, "page_view", i, f"https://shop.example{p}") for i, p in enumerate(long)] + [event("2.2", 1, "view_item", 400)]
    rows += rows[:50]  # repeated rows change nothing
    got = page_patterns_before_leaving(tables(spark, rows), least=3).collect()
    expected = {p: n for p, n in left.items() if n >= 3}
    assert {r.pattern: r.left_sessions for r in got} == {" > ".join(p): n for p, n in expected.items()}
    assert len(got) == len(expected) > 20
    for r in got:
        also = reached[tuple(r.pattern.split(" > "))] + 1  # the long session has every short pattern
        assert (r.length, r.reached_sessions, r.leave_rate) == (r.pattern.count(" > ") + 1, also, r.left_sessions / (r.left_sessions + also))


def test_no_frequent_pattern(spark):
    assert page_patterns_before_leaving(tables(spark, [])).count() == 0
    assert page_patterns_before_leaving(tables(spark, [event("1.1", 1, "page_view", 0, "https://shop.example/a")]), least=1).count() == 0

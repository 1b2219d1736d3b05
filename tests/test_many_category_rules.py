"""Category rules as data: the same categories as by column expression, for any number of rules."""

from __future__ import annotations

import re
import time

from funnelkit.operators import events
from funnelkit.operators.events import CategoryRule
from funnelkit.plans import navigation, study
from tests.helpers import event, rows_of, tables


def test_rules_as_data_give_the_same_categories(spark, monkeypatch):
    urls = ["https://shop.example/store/sale/kids", "https://shop.example/store/bags?x=1", "https://shop.example/about", None,
            "https://shop.example/KIDS/", "https://shop.example/store/salesroom"]
    t = tables(spark, [event(f"1.{i}", i, "page_view", url=u) for i, u in enumerate(urls * 2)])
    analyses = [navigation.page_categories, study.category_demand, study.event_flatten]
    as_column = [rows_of(a(t)) for a in analyses]
    monkeypatch.setattr(events, "COLUMN_RULES", 0)
    assert [rows_of(a(t)) for a in analyses] == as_column


def test_three_thousand_rules(spark):
    rules = [CategoryRule(i, f"^/p{i % 1500}(/|$)" if i % 2 else f"x{i}$", f"c{i}") for i in range(3000)]
    paths = [f"/p{i}/x{i * 2}" for i in range(1500)] + ["/none", None]
    df = spark.createDataFrame([(p,) for p in paths * 3], "page_path string")
    begin = time.monotonic()
    got = events.with_category(df, rules).collect()
    assert time.monotonic() - begin < 60
    compiled = [(r, re.compile(r.pattern)) for r in rules]
    first = {p: next((r for r, c in compiled if p and c.search(p)), None) for p in paths}
    assert len(got) == 3 * len(paths)
    for row in got:
        rule = first[row.page_path]
        assert (row.rule_order, row.category) == ((rule.rule_order, rule.category) if rule else (None, None))

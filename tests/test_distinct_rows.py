"""Exact de-duplication of raw rows without shuffling them whole."""

from __future__ import annotations

import pytest

from funnelkit.operators.events import distinct_rows, enrich
from funnelkit.plans import cohorts, navigation, quality, segments, study
from tests.helpers import event, item, tables


def shuffled_columns(df) -> set[str]:
    """Names of all columns that the plan of ``df`` shuffles."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found, nodes = set(), [df.select("*")._jdf.queryExecution().executedPlan()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found |= {node.output().apply(i).name() for i in range(node.output().size())}
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


@pytest.mark.parametrize("query", [
    study.event_flatten,
    segments.time_to_purchase,
    quality.cookie_summary,
    quality.events_with_class,
    study.session_rollup,
    quality.funnel_without_heavy_cookies,
    segments.session_duration_by_class,
    quality.daily_event_counts,
    cohorts.inactivity_sessions,
    segments.engagement_by_class,
    quality.heavy_cookies,
    navigation.page_categories,
    quality.late_arrival_report,
    quality.duplicate_rate_by_date,
])
def test_whole_rows_are_not_shuffled(spark, query):
    t = tables(spark, [event("a", 1, "page_view", url="https://shop.example/")])
    shuffled = shuffled_columns(query(t))
    assert shuffled and not shuffled & {"event_params", "items", "ecommerce", "device"}


def test_rows_differing_in_one_field_stay_apart(spark):
    rows = [event("a", 1, "view_item", items=[item("x", price=0.0)]), event("a", 1, "view_item", items=[item("x", price=-0.0)]),
            event("a", 1, "view_item", items=[item("x", price=None)]), event("a", 1, "view_item", items=[]),
            event("a", 1, "view_item"), event("a", 1, "view_item"), event("a", 1, "view_item", seconds=1e-6), event("a", None, "-0.0"),
            event("a", None, "-0.0")]
    raw = tables(spark, rows).events
    assert distinct_rows(enrich(raw), ["event_name"]).count() == raw.distinct().count() == 6

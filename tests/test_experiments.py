"""Test planning and readout, custom funnels, follow-up visits and social proof, by hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.sessions import FUNNEL_STAGES
from funnelkit.plans import cohorts, commerce, experiments, jobs, study
from tests.helpers import event, item, rows_of, tables

DAY = 86_400


def _assignments(spark, rows):
    return spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, arm string")


def _list_sessions(spark):
    """Six sessions with a list view; a1, b1 and b2 go on to a product."""
    rows = [event(u, 1, "view_item_list", 0) for u in ("a1", "a2", "b1", "b2", "b3", "both")]
    return tables(spark, rows + [event(u, 1, "view_item", 5) for u in ("a1", "b1", "b2", "both")] * 2)


ARMS = [("a1", 1, "control"), ("a1", 1, "control"), ("a2", 1, "control"), ("b1", 1, "proof"), ("b2", 1, "proof"),
        ("b3", 1, "proof"), ("b3", 1, None), ("b3", 1, ""), ("both", 1, "control"), ("both", 1, "proof"), (None, 1, "proof")]


def test_readout_compares_arms_with_control(spark):
    control, proof = sorted(experiments.ab_test_readout(_list_sessions(spark), _assignments(spark, ARMS)).collect())
    assert tuple(control) == ("control", 2, 1, 0.5, None, None, None)
    assert tuple(proof[:3]) == ("proof", 3, 2) and math.isclose(proof.lift, 1 / 3)
    half = 1.959963984540054 * math.sqrt((1 - 2 / 3) / 2 + 0.5 / 1)
    assert math.isclose(proof.lift_low, 4 / 3 * math.exp(-half) - 1)
    assert math.isclose(proof.lift_high, 4 / 3 * math.exp(half) - 1)


def test_readout_without_control_has_no_lift(spark):
    found = experiments.ab_test_readout(_list_sessions(spark), _assignments(spark, [("b1", 1, "proof")])).collect()
    assert [tuple(r) for r in found] == [("proof", 1, 1, 1.0, None, None, None)]


def test_balance_has_every_arm_for_every_value(spark):
    rows = [event("u1", 1, "x", device="mobile"), event("u2", 1, "x"), event("u3", 1, "x"), event("u4", 1, "x")]
    arms = [("u1", 1, "a"), ("u2", 1, "a"), ("u3", 1, "a"), ("u4", 1, "b")]
    found = {tuple(r[:3]): tuple(r[3:]) for r in experiments.ab_test_balance(tables(spark, rows), _assignments(spark, arms)).collect()}
    assert found["all", "all", "a"] == (3, 0.75, 1.0) and found["all", "all", "b"] == (1, 0.25, 1.0)
    assert found["device", "mobile", "b"] == (0, 0.0, 1.0)
    assert len(found) == 2 * (1 + 1 + 2 + 1)


def test_design_effect_of_one_session_each(spark):
    r = experiments.ctr_design_effect(_list_sessions(spark)).first()
    assert (r.cookies, r.list_sessions) == (6, 6) and math.isclose(r.design_effect, 6 / 5)


def test_design_effect_of_visitors_who_repeat_themselves(spark):
    rows = [event(u, s, "view_item_list", s) for u in ("u1", "u2") for s in (100, 200)]
    r = experiments.ctr_design_effect(tables(spark, rows + [event("u1", s, "view_item", s + 1) for s in (100, 200)])).first()
    # Rate 1/2; each cookie is off by one session: sqrt(2/1 * 2) / 4 against sqrt(1/4 / 4).
    assert (r.ctr, r.se_session, r.se_cookie, r.design_effect) == (0.5, 0.25, 0.5, 4.0)


def test_design_effect_without_list_views(spark):
    r = experiments.ctr_design_effect(tables(spark, [event("u1", 1, "page_view")])).first()
    assert tuple(r) == (0, 0, None, None, None, None)


def test_plan_by_step_agrees_with_the_click_through_test(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = {(r.from_event, r.alpha, r.power): r for r in jobs.test_plan_by_step(spark, folder).collect()}
    size = jobs.ab_sample_size(spark, folder).where("lift = 0.1").first()
    first = plan["view_item_list", 0.05, 0.8]
    assert len(plan) == 24 and (first.n_per_arm, first.days) == (size.n_per_arm, size.days)
    assert all(r.n_per_arm is None or plan[k[0], 0.01, k[2]].n_per_arm >= r.n_per_arm for k, r in plan.items())


def test_plan_by_step_without_traffic(spark):
    found = experiments.test_plan_by_step(tables(spark, [event("u1", 1, "page_view")]), [("a", "b")], alphas=[0.05], powers=[0.8])
    assert [tuple(r) for r in found.collect()] == [("a", "b", 0.05, 0.8, 0, 0, None, None)]


@pytest.mark.parametrize("mode,counts", [("open", [3, 2, 2]), ("closed", [3, 2, 1]), ("ordered", [3, 2, 0])])
def test_custom_funnel_counts_by_rule(spark, mode, counts):
    rows = [event("u1", 1, "cart", 0), event("u1", 1, "look", 5), event("u2", 1, "look", 0), event("u3", 1, "cart", 0)]
    steps = [("looked", F.col("event_name") == "look"), ("carted", F.col("event_name") == "cart")]
    found = study.custom_funnel(tables(spark, rows), "all", steps, mode).orderBy("step").collect()
    assert [(r.stage, r.cnt) for r in found] == list(zip(["all", "looked", "carted"], counts))


def test_custom_funnel_of_the_purchase_stages_is_the_funnel_report(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    steps = [(s, F.col("event_name") == s) for s in FUNNEL_STAGES[1:]]
    custom = jobs.on_folder(lambda t: study.custom_funnel(t, FUNNEL_STAGES[0], steps, "closed"))
    assert rows_of(custom(spark, folder)) == rows_of(jobs.funnel_report(spark, folder))


def test_return_after_leaving(spark):
    rows = [event("u1", 1, "page_view", 0, "/"), event("u1", 2, "view_item", 30 * DAY),  # exactly 30 days later
            event("u2", 1, "page_view", 0, "/"), event("u2", 2, "purchase", 30 * DAY + 1),  # a second too late
            event("u3", 1, "page_view", 0, "/"), event("u3", 2, "page_view", 0, "/"),  # at the same time
            event("u4", 1, "page_view", 0, "/"), event("u4", 2, "x", 60), event("u4", 3, "purchase", 7200),
            event("late", 1, "x", 31 * DAY)]
    found = {r.fail_type: tuple(r)[1:] for r in cohorts.return_after_leaving(tables(spark, rows)).collect()}
    assert found == {"explore_fail": (5, 2, 1, 1, 40.0, 20.0, 20.0), "instantly_fail": (2, 1, 0, 1, 50.0, 0.0, 50.0)}


def test_social_proof_counts_each_visitor_once_per_window(spark):
    bag = [item("bag")]
    rows = [event("u1", 1, "view_item", 0, items=bag), event("u1", 2, "view_item", 2 * DAY, items=bag),
            event("u2", 1, "view_item", 2 * DAY, items=bag * 2), event("u2", 1, "purchase", 3 * DAY, items=bag),
            event("", 1, "view_item", 0, items=bag), event("u3", 1, "view_item", 0, items=[item("(not set)")]),
            event("u3", 1, "page_view", 9 * DAY)]
    found = {r.day: (r.viewers, r.buyers) for r in commerce.social_proof_counts(tables(spark, rows)).collect()}
    first = dt.date(2025, 10, 10)
    expected = [(1, 0), (1, 0), (2, 0), *[(2, 1)] * 6, (0, 1)]
    assert found == {first + dt.timedelta(days=i): n for i, n in enumerate(expected)}

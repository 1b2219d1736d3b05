"""Hand-built export rows for the rules that the shop's tables rarely exercise."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelkit.functions.rounding import frac, pct
from funnelkit.functions.stats import n_per_arm
from funnelkit.operators.sessions import depth_bin
from funnelkit.plans import commerce, navigation, segments, study
from tests.helpers import event, item, tables


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_detail_view_without_page_view_is_reached_with_depth_zero(spark):
    t = tables(spark, [event("u1", 1, "session_start", 0, "https://shop.test/"),
                       event("u1", 1, "view_item", 5, "https://shop.test/store/bags/x")])
    s = study.session_rollup(t).collect()
    assert len(s) == 1 and s[0].fail_type == "pass_to_view_item" and s[0].depth == 0


def test_revisits_and_spellings_of_one_page_add_no_depth(spark):
    urls = ["https://shop.test/store/Bags/", "https://shop.test/store/bags?x=1", "https://shop.test/store/bags#top"]
    t = tables(spark, [event("u1", 1, "page_view", i, u) for i, u in enumerate(urls)])
    s = study.session_rollup(t).collect()[0]
    assert (s.fail_type, s.depth, s.categories) == ("explore_fail", 1, ["Bags"])


def test_categorised_event_without_page_view_counts_in_demand(spark):
    t = tables(spark, [event("u1", 1, "scroll", 0, "https://shop.test/store/sale/")])
    s = study.session_rollup(t).collect()[0]
    assert s.fail_type == "instantly_fail"
    d = study.category_demand(t).collect()
    assert [(r.fail_type, r.category, r.session_cnt, r.ratio, r.reach) for r in d] == [
        ("instantly_fail", "Sale", 1, 1.0, 1.0)]


def test_first_enabled_rule_wins_and_disabled_rules_never_apply(spark):
    t = tables(spark, [event("u1", 1, "page_view", 0, "https://shop.test/store/bags/kids-pack"),
                       event("u1", 1, "page_view", 1, "https://shop.test/kids/")])
    cats = {r.page_path: (r.rule_order, r.category) for r in
            navigation.page_categories(t).collect()}
    assert cats == {"/store/bags/kids-pack": (20, "Bags"), "/kids": (30, "Kids")}


def test_one_session_with_two_categories(spark):
    t = tables(spark, [event("u1", 1, "page_view", 0, "https://shop.test/store/bags"),
                       event("u1", 1, "page_view", 1, "https://shop.test/store/sale")])
    d = study.category_demand(t).collect()
    assert sorted((r.category, r.ratio, r.reach) for r in d) == [("Bags", 0.5, 1.0), ("Sale", 0.5, 1.0)]


def test_depth_bins(spark):
    df = spark.createDataFrame([(4,), (5,), (6,), (None,)], "d long")
    assert [r[0] for r in df.select(depth_bin(F.col("d"))).collect()] == ["4", "5+", "5+", None]


def test_funnel_modes(spark):
    rows = [
        # cart without a product view: open only
        event("a", 1, "add_to_cart", 0),
        # cart before the product view: open and closed, not ordered
        event("b", 1, "add_to_cart", 0), event("b", 1, "view_item", 10),
        # equal timestamps count as in order
        event("c", 1, "view_item", 0), event("c", 1, "add_to_cart", 0),
    ]
    t = tables(spark, rows)
    got = {(r.mode, r.step): r.cnt for r in study.funnel_counts(t).collect()}
    assert got[("open", 3)] == 3 and got[("closed", 3)] == 2 and got[("ordered", 3)] == 1
    assert got[("open", 1)] == got[("closed", 1)] == got[("ordered", 1)] == 3


def test_ordered_funnel_uses_earliest_usable_events(spark):
    rows = [event("a", 1, "view_item", 10), event("a", 1, "add_to_cart", 5), event("a", 1, "view_item", 1),
            event("a", 1, "begin_checkout", 6)]
    got = {(r.mode, r.step): r.cnt for r in study.funnel_counts(tables(spark, rows)).collect()}
    assert got[("ordered", 3)] == 1 and got[("ordered", 4)] == 1 and got[("ordered", 5)] == 0


def test_same_session_id_of_two_cookies_is_two_sessions(spark):
    t = tables(spark, [event("u1", 7, "page_view", 0, "https://shop.test/"),
                       event("u2", 7, "page_view", 0, "https://shop.test/")])
    assert study.session_rollup(t).count() == 2


def test_rows_without_cookie_or_session_are_ignored(spark):
    t = tables(spark, [event(None, 7, "view_item", 0), event("u1", None, "view_item", 0),
                       event("u2", 3, "page_view", 0, "https://shop.test/")])
    r = study.funnel_report(t).collect()
    assert r[0].cnt == 1 and r[1].cnt == 0


def test_unreached_stage_keeps_zero_and_nulls_following_rates(spark):
    t = tables(spark, [event("u1", 1, "page_view", 0, "https://shop.test/")])
    r = sorted(study.funnel_report(t).collect(), key=lambda x: x.step)
    assert [x.cnt for x in r] == [1, 0, 0, 0, 0, 0, 0]
    assert r[1].retention_rate == 0.0 and r[1].drop_off_rate == 100.0
    assert all(x.retention_rate is None and x.drop_off_rate is None for x in r[2:])


def test_no_events_at_all_gives_seven_zero_rows(spark):
    r = study.funnel_report(tables(spark, [])).collect()
    assert len(r) == 7 and all(x.cnt == 0 for x in r)
    assert all(x.cumulative_rate is None for x in r)


def test_exact_repeats_change_nothing(spark):
    rows = [event("u1", 1, "page_view", 0, "https://shop.test/a"), event("u1", 1, "view_item", 3)]
    once = study.session_rollup(tables(spark, rows)).collect()
    twice = study.session_rollup(tables(spark, rows + rows)).collect()
    assert once == twice and once[0].event_cnt == 2


def test_detail_view_only_before_list_view_is_not_a_click(spark):
    t = tables(spark, [event("u1", 1, "view_item", 0), event("u1", 1, "view_item_list", 5),
                       event("u2", 1, "view_item_list", 0), event("u2", 1, "view_item", 0)])
    r = study.baseline_ctr(t).collect()[0]
    assert (r.list_sessions, r.click_sessions, r.ctr) == (2, 0, 0.0)


def test_resent_purchase_is_one_order(spark):
    rows = [event("u1", 1, "purchase", 0, tid="T1", revenue=10.005, bundle=5),
            event("u1", 1, "purchase", 3600, tid="T1", revenue=10.005, bundle=9),
            event("u1", 1, "purchase", 10, tid="(not set)", revenue=99.0)]
    t = tables(spark, rows)
    r = study.average_order_value(t).collect()[0]
    assert r.orders == 1 and float(r.revenue) == 10.01
    o = commerce.order_table(t).collect()
    assert len(o) == 1 and o[0].send_count == 2


def test_half_up_rounding(spark):
    r = spark.range(1).select(pct(F.lit(1), F.lit(16), 1), pct(F.lit(23), F.lit(4000), 2),
                              frac(F.lit(1), F.lit(8), 2), pct(F.lit(1), F.lit(0), 2)).collect()[0]
    assert tuple(r) == (6.3, 0.58, 0.13, None)


def test_sample_size_check_values(spark):
    df = spark.createDataFrame([(0.2277, 0.1), (0.95, 0.1), (0.2, 0.0)], "b double, lift double")
    out = df.select(n_per_arm(F.col("b"), F.col("b") * (F.lit(1.0) + F.col("lift")))).collect()
    assert [r[0] for r in out] == [5506, None, None]


def test_visit_type_device_and_channel_from_first_row(spark):
    rows = [event("u1", 1, "page_view", 5, "https://shop.test/", number=2, device="mobile", medium="cpc"),
            event("u1", 1, "session_start", 0, "https://shop.test/", number=2, device="", medium=None)]
    s = study.session_rollup(tables(spark, rows)).collect()[0]
    assert (s.visit_type, s.device, s.channel) == ("returning", "unknown", "unknown")


def test_abandoned_cart_counts_only_same_session_purchases(spark):
    rows = [event("u1", 1, "add_to_cart", 0, items=[item("A")]),
            event("u1", 2, "purchase", 10, tid="T", revenue=1.0, items=[item("A")]),
            event("u2", 1, "add_to_cart", 0, items=[item("A"), item("(not set)")]),
            event("u2", 1, "purchase", 5, tid="T2", revenue=1.0, items=[item("A")])]
    r = commerce.abandoned_cart_items(tables(spark, rows)).collect()
    assert [(x.item_id, x.cart_sessions, x.bought_sessions, x.abandon_rate) for x in r] == [("A", 2, 1, 50.0)]


def test_median_duration_is_the_lower_median(spark):
    rows = []
    for i, length in enumerate([10, 20, 30, 40]):
        rows += [event(f"u{i}", 1, "page_view", 0, "https://shop.test/a"),
                 event(f"u{i}", 1, "page_view", length, "https://shop.test/a")]
    r = segments.session_duration_by_class(tables(spark, rows)).collect()[0]
    assert (r.sessions, r.median_duration, r.max_duration, r.mean_duration) == (4, 20.0, 40.0, 25.0)


def test_summary_csv_round_trip_keeps_text_nulls_and_bins(spark, tmp_path):
    from funnelkit.sources.summary_csv import read_summary_csv, write_summary_csv
    # Labels are the study's own display names; the numbers are made up for the test.
    df = spark.createDataFrame([("탐색 후 이탈", "5+", None, 1.5), ("도달", "0", 3, None)],
                               "label string, depth_bin string, n bigint, pct double")
    path = str(tmp_path / "out")
    write_summary_csv(df, path)
    back = read_summary_csv(spark, path, "label string, depth_bin string, n bigint, pct double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_stage_timing_follows_the_ordered_chain(spark):
    rows = [
        # session a: start at 0, the cart at 1 precedes the first view (ignored), the view at 2 is chosen
        event("a", 1, "session_start", 0), event("a", 1, "add_to_cart", 1), event("a", 1, "view_item", 2),
        event("a", 1, "add_to_cart", 12), event("a", 1, "add_to_cart", 12),
        # session b: view and cart at the same instant (in order), 4 s after start
        event("b", 1, "session_start", 0), event("b", 1, "view_item", 4), event("b", 1, "add_to_cart", 4),
        # session c: never views a product
        event("c", 1, "session_start", 0), event("c", 1, "add_to_cart", 3),
    ]
    got = {r.step: r for r in segments.funnel_stage_timing(tables(spark, rows)).collect()}
    assert sorted(got) == [2, 3]
    assert got[2].sessions == 2 and got[2].median_sec == 2.0 and got[2].p90_sec == 4.0
    assert got[3].sessions == 2 and got[3].median_sec == 0.0 and got[3].p90_sec == 10.0


def test_weekly_trend_compares_each_step_with_the_previous_week(spark):
    day = 86400
    rows = [
        # two sessions in the week of Monday 2025-10-06, one of them views a product; a malformed export day is no matter
        event("a", 1, "session_start", 0), event("a", 1, "view_item", 1), event("b", 1, "session_start", 0, date="2025-1"),
        # one session the following week, which views a product
        event("c", 1, "session_start", 3 * day), event("c", 1, "view_item", 3 * day + 1),
        # and one two weeks later
        event("d", 1, "session_start", 17 * day), event("d", 1, "view_item", 17 * day + 1),
    ]
    got = {(str(r.week_start), r.step): r for r in segments.weekly_funnel_trend(tables(spark, rows)).collect()}
    assert got[("2025-10-06", 2)].retention_rate == 50.0 and got[("2025-10-06", 2)].wow_change_pp is None
    assert got[("2025-10-13", 2)].retention_rate == 100.0 and got[("2025-10-13", 2)].wow_change_pp == 50.0
    assert got[("2025-10-13", 1)].cnt == 1
    assert got[("2025-10-27", 2)].retention_rate == 100.0 and got[("2025-10-27", 2)].wow_change_pp is None


def test_sample_size_follows_level_and_power(spark):
    rates = spark.createDataFrame([(0.10, 0.11)], "b double, t double")
    sizes = rates.select(n_per_arm(F.col("b"), F.col("t")), n_per_arm(F.col("b"), F.col("t"), 0.01, 0.9)).first()
    # 2 * (z / h)^2 with h = 0.0326294: z = 1.95996 + 0.84162, and z = 2.57583 + 1.28155
    assert tuple(sizes) == (14745, 27951)


def test_item_list_funnel_counts_actions_after_the_first_impression(spark):
    def shown(item_id, list_name):
        return (item_id, None, None, None, "Bags", 10.0, None, None, list_name, "1")

    rows = [
        # p1 is shown twice in "Bags" (one row sent twice), then viewed and carted
        event("a", 1, "view_item_list", 10, items=[shown("p1", "Bags"), shown("p2", "Bags")]),
        event("a", 1, "view_item_list", 10, items=[shown("p1", "Bags"), shown("p2", "Bags")]),
        event("a", 1, "view_item", 20, items=[item("p1")]),
        event("a", 1, "add_to_cart", 30, items=[item("p1")]),
        # p2 was viewed only before it was shown
        event("a", 1, "view_item", 5, items=[item("p2")]),
        # an entry without a list name is no impression of any list
        event("b", 1, "view_item_list", 0, items=[shown("p1", "(not set)")]),
        event("b", 1, "view_item", 1, items=[item("p1")]),
    ]
    got = {r.item_list_name: r for r in commerce.item_list_funnel(tables(spark, rows)).collect()}
    assert list(got) == ["Bags"]
    r = got["Bags"]
    assert (r.impressions, r.shown_pairs, r.clicked_pairs, r.carted_pairs) == (2, 2, 1, 1)
    assert r.click_rate == 50.0 and r.cart_rate == 50.0

"""Runnable jobs: each takes a Spark session and the folder holding the export
tables (``ga_events.parquet``, ``category_rules.parquet``, ``item_catalog.parquet``)
and returns the lazy result DataFrame of one analysis."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelkit.plans import (
    attribution, baskets, cohorts, commerce, comparisons, estimates, experiments, intervals, navigation, patterns, pricing, quality,
    reports, segments, study,
)
from funnelkit.sources.export import ExportTables, load_export, read_price_history
from funnelkit.sources.publish import publish_csv, publish_table

Job = Callable[[SparkSession, str], DataFrame]


def on_folder(analysis: Callable[[ExportTables], DataFrame],
              publish: Callable[[DataFrame, str, str], DataFrame] | None = None) -> Job:
    """Turn an analysis of the export tables into a job over a folder.

    With ``publish`` (``publish_table`` or ``publish_csv``) the job writes its
    result under the shared folder and returns what it wrote, read back.
    """

    def run(spark: SparkSession, folder: str) -> DataFrame:
        result = analysis(load_export(spark, folder))
        return publish(result, analysis.__name__, folder) if publish else result

    run.__name__ = analysis.__name__
    run.__qualname__ = analysis.__name__
    run.__doc__ = analysis.__doc__
    return run


funnel_report = on_folder(study.funnel_report, publish_csv)
funnel_counts = on_folder(study.funnel_counts)
custom_funnel = on_folder(study.custom_funnel)
funnel_bottleneck = on_folder(study.funnel_bottleneck)
segment_report = on_folder(study.segment_report, publish_csv)
category_demand = on_folder(study.category_demand, publish_csv)
depth_distribution = on_folder(study.depth_distribution, publish_csv)
external_factors = on_folder(study.external_factors, publish_csv)
group_gap = on_folder(study.group_gap)
baseline_ctr = on_folder(study.baseline_ctr, publish_csv)
average_order_value = on_folder(study.average_order_value, publish_csv)
ab_sample_size = on_folder(study.ab_sample_size)
session_rollup = on_folder(study.session_rollup, publish_table)
event_flatten = on_folder(study.event_flatten)

channel_session_share = on_folder(segments.channel_session_share)
country_conversion = on_folder(segments.country_conversion)
search_sessions = on_folder(segments.search_sessions)
returning_user_conversion = on_folder(segments.returning_user_conversion)
hourly_session_profile = on_folder(segments.hourly_session_profile)
engagement_by_class = on_folder(segments.engagement_by_class)
category_demand_by_device = on_folder(segments.category_demand_by_device)
session_duration_by_class = on_folder(segments.session_duration_by_class)
depth_vs_reach = on_folder(segments.depth_vs_reach)
category_reach_rate = on_folder(segments.category_reach_rate)
funnel_by_factor = on_folder(segments.funnel_by_factor, publish_csv)
daily_funnel = on_folder(segments.daily_funnel)
ctr_by_factor = on_folder(segments.ctr_by_factor)
ctr_by_list_category = on_folder(segments.ctr_by_list_category)
funnel_stage_timing = on_folder(segments.funnel_stage_timing)
weekly_funnel_trend = on_folder(segments.weekly_funnel_trend)
aov_by_channel = on_folder(segments.aov_by_channel, publish_csv)
ab_sample_size_by_channel = on_folder(segments.ab_sample_size_by_channel)
time_to_purchase = on_folder(segments.time_to_purchase)

page_categories = on_folder(navigation.page_categories)
landing_page_report = on_folder(navigation.landing_page_report)
page_exit_rates = on_folder(navigation.page_exit_rates)
top_exit_pages = on_folder(navigation.top_exit_pages)
exit_pages_by_class = on_folder(navigation.exit_pages_by_class)
page_transitions = on_folder(navigation.page_transitions)
page_patterns_before_leaving = on_folder(patterns.page_patterns_before_leaving)
page_group_reach_probability = on_folder(navigation.page_group_reach_probability)

order_table = on_folder(commerce.order_table, publish_table)
order_revenue_check = on_folder(commerce.order_revenue_check)
abandoned_cart_items = on_folder(commerce.abandoned_cart_items)
list_position_ctr = on_folder(commerce.list_position_ctr)
category_funnel = on_folder(commerce.category_funnel)
item_list_funnel = on_folder(commerce.item_list_funnel)
item_performance = on_folder(commerce.item_performance)
revenue_by_category = on_folder(commerce.revenue_by_category)
catalog_category_clean = on_folder(commerce.catalog_category_clean)
items_unknown_to_catalog = on_folder(commerce.items_unknown_to_catalog)
catalog_price_drift = on_folder(commerce.catalog_price_drift)
promotion_conversion = on_folder(commerce.promotion_conversion)
social_proof_counts = on_folder(commerce.social_proof_counts, publish_table)
first_purchase_per_user = on_folder(commerce.first_purchase_per_user)
revenue_attribution = on_folder(attribution.revenue_attribution)
items_viewed_together = on_folder(baskets.items_viewed_together)
items_viewed_with_bound = on_folder(baskets.items_viewed_with_bound)


def price_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """``pricing.price_change_causes`` with the list prices in the folder's ``item_price_history``."""
    return pricing.price_change_causes(load_export(spark, folder), read_price_history(spark, os.path.join(folder, "item_price_history.parquet")))


def event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows that fail a rule, with the first rule they fail.

    The other rows are published unchanged as ``valid_events``, for jobs that need a
    checked log (see ``latest_table``).
    """
    t = load_export(spark, folder)
    publish_table(quality.split_valid(t.events)[0], "valid_events", folder)
    return publish_table(quality.event_validation(t), "event_validation", folder)


duplicate_rate_by_date = on_folder(quality.duplicate_rate_by_date)
late_arrival_report = on_folder(quality.late_arrival_report)
daily_event_counts = on_folder(quality.daily_event_counts)
heavy_cookies = on_folder(quality.heavy_cookies, publish_table)
funnel_without_heavy_cookies = on_folder(quality.funnel_without_heavy_cookies)
cookie_summary = on_folder(quality.cookie_summary, publish_table)
event_scan_period = on_folder(quality.event_scan_period)
purchase_events = on_folder(quality.purchase_events)
events_with_class = on_folder(quality.events_with_class)

inactivity_sessions = on_folder(cohorts.inactivity_sessions)
first_touch_cohorts = on_folder(cohorts.first_touch_cohorts)
return_after_leaving = on_folder(cohorts.return_after_leaving)

class_gap_at_equal_factors = on_folder(comparisons.class_gap_at_equal_factors)
intervals_by_visitor = on_folder(intervals.intervals_by_visitor)

test_plan_by_step = on_folder(experiments.test_plan_by_step)
ctr_design_effect = on_folder(experiments.ctr_design_effect)


def ab_test_readout(spark: SparkSession, folder: str) -> DataFrame:
    """``experiments.ab_test_readout`` with the arms in the folder's ``experiment_sessions``."""
    return experiments.ab_test_readout(load_export(spark, folder), read_assignments(spark, folder))


def ab_test_balance(spark: SparkSession, folder: str) -> DataFrame:
    """``experiments.ab_test_balance`` with the arms in the folder's ``experiment_sessions``."""
    return experiments.ab_test_balance(load_export(spark, folder), read_assignments(spark, folder))


def read_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The arm that each session of a running test was given."""
    return spark.read.parquet(os.path.join(folder, "experiment_sessions.parquet"))


approx_daily_cookies = on_folder(estimates.approx_daily_cookies)
approx_depth_quantiles = on_folder(estimates.approx_depth_quantiles)
approx_category_sessions = on_folder(estimates.approx_category_sessions)
sampled_funnel = on_folder(estimates.sampled_funnel)
reach_factor_model = on_folder(estimates.reach_factor_model)

rated_funnel_steps = on_folder(reports.rated_funnel_steps)
category_class_matrix = on_folder(reports.category_class_matrix)
category_rank_by_reached = on_folder(reports.category_rank_by_reached)
present_depth_bins = on_folder(reports.present_depth_bins)
segment_display_order = on_folder(reports.segment_display_order)
segment_captions = on_folder(reports.segment_captions)
compared_sessions = on_folder(reports.compared_sessions)
summary_csv_roundtrip = on_folder(reports.summary_csv_roundtrip)
study_export = on_folder(reports.study_export)

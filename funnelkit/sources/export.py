"""Readers for the shop's raw web-analytics export and its two lookups.

All readers are lazy ``spark.read.parquet`` scans, so later filters and column
selections reach the Parquet reader (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


# Schema of the raw export, one row per tracked browser event.
GA_EVENTS_SCHEMA = (
    "event_date STRING, event_timestamp TIMESTAMP_NTZ, event_name STRING, "
    "event_params ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, "
    "double_value: DOUBLE>>>, event_server_timestamp_offset BIGINT, event_bundle_sequence_id BIGINT, "
    "user_pseudo_id STRING, user_first_touch_timestamp TIMESTAMP_NTZ, "
    "device STRUCT<category: STRING, mobile_brand_name: STRING, operating_system: STRING, browser: STRING, "
    "language: STRING>, geo STRUCT<continent: STRING, country: STRING, region: STRING, city: STRING>, "
    "traffic_source STRUCT<name: STRING, medium: STRING, source: STRING>, stream_id STRING, platform STRING, "
    "ecommerce STRUCT<transaction_id: STRING, total_item_quantity: BIGINT, unique_items: BIGINT, "
    "purchase_revenue_in_usd: DOUBLE, shipping_value_in_usd: DOUBLE, tax_value_in_usd: DOUBLE>, "
    "items ARRAY<STRUCT<item_id: STRING, item_name: STRING, item_brand: STRING, item_variant: STRING, "
    "item_category: STRING, price_in_usd: DOUBLE, quantity: BIGINT, item_revenue_in_usd: DOUBLE, "
    "item_list_name: STRING, item_list_index: STRING>>"
)
CATEGORY_RULES_SCHEMA = "rule_order BIGINT, pattern STRING, category STRING, enabled BOOLEAN"
ITEM_CATALOG_SCHEMA = (
    "item_id STRING, item_name STRING, item_brand STRING, item_category STRING, item_category2 STRING, "
    "item_variant STRING, price_in_usd DOUBLE, is_active BOOLEAN, updated_at TIMESTAMP_NTZ"
)

PRICE_HISTORY_SCHEMA = "price_id BIGINT, item_id STRING, list_price_in_usd DOUBLE, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


def read_ga_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event export: one row per tracked browser event, nested columns kept."""
    return spark.read.parquet(path)


def read_category_rules(spark: SparkSession, path: str) -> DataFrame:
    """Ordered regular-expression rules that give a page path its category."""
    return spark.read.parquet(path)


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog, one row per item id."""
    return spark.read.parquet(path)


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """List prices over time, one row per price and period."""
    return spark.read.parquet(path)


@dataclass(frozen=True)
class ExportTables:
    """The three inputs of the study, read from one folder."""

    events: DataFrame
    rules: DataFrame
    catalog: DataFrame
    # A stored session table of these events (see ``plans.study.with_stored_sessions``);
    # when set, analyses read their per-session facts from it instead of the raw events.
    sessions: DataFrame | None = None


def load_export(spark: SparkSession, folder: str) -> ExportTables:
    """Read ``ga_events``, ``category_rules`` and ``item_catalog`` from ``folder``."""
    return ExportTables(
        events=read_ga_events(spark, os.path.join(folder, "ga_events.parquet")),
        rules=read_category_rules(spark, os.path.join(folder, "category_rules.parquet")),
        catalog=read_item_catalog(spark, os.path.join(folder, "item_catalog.parquet")),
    )

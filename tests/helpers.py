"""Builders of small export rows and result comparison for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.export import CATEGORY_RULES_SCHEMA, GA_EVENTS_SCHEMA, ITEM_CATALOG_SCHEMA, ExportTables

BASE = dt.datetime(2025, 10, 10, 12, 0, 0)

# Rules used by the hand-built cases (same shape as the shop's rule table).
RULES = [
    (10, "^/store/sale(/|$)", "Sale", True),
    (20, "^/store/bags", "Bags", True),
    (25, "^/store/bags", "Luggage", False),
    (30, "kids", "Kids", True),
]


def event(user: str | None, sid: int | None, name: str, seconds: float = 0.0, url: str | None = None,
          number: int | None = 1, date: str | None = None, device: str = "desktop", medium: str = "organic",
          country: str = "Iceland", tid: str | None = None, revenue: float | None = None, items=None,
          bundle: int = 1, offset: int = 0, engaged: str | None = None, engagement_ms: int | None = None,
          first_touch: dt.datetime | None = None) -> tuple:
    """One raw export row; every identifier here is made up for the test."""
    ts = BASE + dt.timedelta(seconds=seconds)
    params = []
    if url is not None:
        params.append(("page_location", (url, None, None)))
    if sid is not None:
        params.append(("ga_session_id", (None, sid, None)))
    if number is not None:
        params.append(("ga_session_number", (None, number, None)))
    if engaged is not None:
        params.append(("session_engaged", (engaged, None, None)))
    if engagement_ms is not None:
        params.append(("engagement_time_msec", (None, engagement_ms, None)))
    ecommerce = None
    if tid is not None or revenue is not None:
        ecommerce = (tid, None, None, revenue, None, None)
    local = (ts - dt.timedelta(hours=8)).strftime("%Y%m%d")
    return (date or local, ts, name, params, offset, bundle, user, first_touch,
            (device, None, None, None, None), (None, country, None, None), (None, medium, None),
            "s1", "WEB", ecommerce, items)


def item(item_id: str, category: str | None = "Bags", price: float | None = 10.0, quantity: int | None = 1,
         revenue: float | None = None, index: str | None = None) -> tuple:
    return (item_id, None, None, None, category, price, quantity, revenue, None, index)


def tables(spark: SparkSession, rows: list[tuple], rules=None, catalog=None) -> ExportTables:
    events = spark.createDataFrame(rows, GA_EVENTS_SCHEMA)
    rules_df = spark.createDataFrame(rules if rules is not None else RULES, CATEGORY_RULES_SCHEMA)
    catalog_df = spark.createDataFrame(catalog or [], ITEM_CATALOG_SCHEMA)
    return ExportTables(events=events, rules=rules_df, catalog=catalog_df)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ("ga_events", "category_rules", "item_catalog", "item_price_history"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)

"""The event store holds the same rows and counts however its loads are cut, repeated or ordered."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.events import enabled_rules, flatten_events
from funnelkit.plans import quality
from funnelkit.sources.export import load_export
from funnelkit.streaming.event_store import EventStore
from tests.helpers import event, rows_of, tables

DAY = 86_400


@pytest.mark.parametrize("loads", [[0], [0, 1, 2], [2, 0, 1, 0, 2]])
def test_any_loads_give_the_same_store(spark, data_dir, tmp_path, loads):
    t = load_export(spark, os.path.join(data_dir, "odd"))
    rules = enabled_rules(t.rules)
    store = EventStore(spark, str(tmp_path), rules)
    # Repeated rows are dealt over the loads by a number of their own.
    numbered = t.events.withColumn("n", F.monotonically_increasing_id() % len(set(loads)))
    for load in loads:
        store.load_batch(numbered.where(F.col("n") == load).drop("n"), load)
    valid, _ = quality.split_valid(t.events)
    assert rows_of(store.events()) == rows_of(flatten_events(valid, rules))
    assert rows_of(store.quarantine()) == rows_of(quality.event_validation(t))
    received = {r.event_date: r.rows for r in t.events.groupBy("event_date").agg(F.count("*").alias("rows")).collect()}
    counts = store.counts().collect()
    assert {r.event_date: r.rows for r in counts} == received
    assert all(r.rows == r.quarantined + r.stored + r.repeats for r in counts)


def test_late_rows_are_filed_under_their_own_day(spark, tmp_path):
    files = lambda: set(glob.glob(f"{tmp_path}/events/event_date=*/**/*.parquet", recursive=True))
    first = [event("u", 1, "page_view"), event("u", 1, "page_view", DAY), event("u", 1, "page_view", 0.000001), event("", 1, "page_view")]
    late = [first[1], event("u", 1, "view_item", DAY + 5), event("u", 1, "page_view", date="2025-10-10"), first[3]]
    store = EventStore(spark, str(tmp_path), [])
    store.load_batch(tables(spark, first).events, 0)
    before = files()
    store.load_batch(tables(spark, late).events, 1)
    assert before < files() and all("event_date=20251011" in f for f in files() - before)
    # rows, quarantined, stored, repeats
    want = {"20251010": (4, 2, 2, 0), "20251011": (3, 0, 2, 1), "2025-10-10": (1, 1, 0, 0)}
    assert {r[0]: tuple(r)[1:] for r in store.counts().collect()} == want
    for load, rows in enumerate([first, late]):
        store.load_batch(tables(spark, rows).events, load)
    assert {r[0]: tuple(r)[1:] for r in store.counts().collect()} == want


def test_only_failing_rows(spark, tmp_path):
    store = EventStore(spark, str(tmp_path), [])
    assert store.counts().collect() == [] and store.events() is None
    store.load_batch(tables(spark, [event("", 1, "page_view")]).events, 0)
    assert [tuple(r) for r in store.counts().collect()] == [("20251010", 1, 1, 0, 0)]
    assert [r.reason for r in store.quarantine().collect()] == ["no_cookie"]

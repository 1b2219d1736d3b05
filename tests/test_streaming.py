"""Incremental upkeep equals the full recomputation, whatever the batches, and
replaying batches changes nothing."""

from __future__ import annotations

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.operators.events import enabled_rules
from funnelkit.operators.orders import ORDER_COLUMNS
from funnelkit.operators.sessions import SESSION_TABLE_COLUMNS
from funnelkit.plans import commerce, segments, study
from funnelkit.sources.export import load_export
from funnelkit.streaming.runners import sessions_incremental_merge, state_root, stream_export
from funnelkit.streaming.sessions import OrderUpkeep, SessionUpkeep
from tests.helpers import event, rows_of, tables


def _split_export(spark, src, dst, parts=3):
    """Write the export as several files, in row order, to stream them one by one."""
    events = spark.read.parquet(os.path.join(src, "ga_events.parquet"))
    n = events.withColumn("_i", F.monotonically_increasing_id())
    cut = n.withColumn("_part", F.ntile(parts).over(Window.orderBy("_i")))
    for p in range(1, parts + 1):
        cut.where(F.col("_part") == p).drop("_i", "_part").coalesce(1).write.parquet(os.path.join(dst, f"batch{p}"))
    return [os.path.join(dst, f"batch{p}") for p in range(1, parts + 1)]


def test_batches_in_any_order_and_replays_equal_full_rollup(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    t = load_export(spark, folder)
    rules = enabled_rules(t.rules)
    upkeep = SessionUpkeep(spark, str(tmp_path / "state"), rules)
    batches = _split_export(spark, folder, str(tmp_path / "in"))
    order = [2, 0, 1, 0]  # out of order, and the first batch loaded twice
    for i, b in enumerate(order):
        upkeep.load_batch(spark.read.parquet(batches[b]), i)
    assert rows_of(upkeep.session_table()) == rows_of(study.session_rollup(t))
    assert rows_of(upkeep.daily_funnel()) == rows_of(segments.daily_funnel(t))


def test_streamed_files_resume_from_checkpoint(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    t = load_export(spark, folder)
    stream_dir = str(tmp_path / "stream")
    sessions = SessionUpkeep(spark, str(tmp_path / "s"), enabled_rules(t.rules))
    orders = OrderUpkeep(spark, str(tmp_path / "o"))

    def handle(df, batch_id):
        sessions.load_batch(df, batch_id)
        orders.load_batch(df, batch_id)

    checkpoint = str(tmp_path / "checkpoint")
    events = spark.read.parquet(os.path.join(folder, "ga_events.parquet"))
    for i, part in enumerate(events.randomSplit([1.0, 1.0, 1.0], seed=7)):
        # Export files arrive over time; each run resumes from the checkpoint.
        part.coalesce(1).write.parquet(os.path.join(stream_dir, f"b{i}"))
        stream_export(spark, os.path.join(stream_dir, "*"), checkpoint, handle)
    stream_export(spark, os.path.join(stream_dir, "*"), checkpoint, handle)
    assert rows_of(sessions.session_table()) == rows_of(study.session_rollup(t))
    assert rows_of(sessions.daily_funnel()) == rows_of(segments.daily_funnel(t))
    assert rows_of(orders.order_table()) == rows_of(commerce.order_table(t))


def test_replaying_an_old_batch_changes_nothing(spark, tmp_path):
    first = tables(spark, [event("a", 1, "session_start"), event("b", 1, "view_item")]).events
    second = tables(spark, [event("a", 1, "view_item", 5), event("a", 1, "purchase", 9, tid="T1", revenue=3.0)]).events
    sessions = SessionUpkeep(spark, str(tmp_path / "s"), [])
    orders = OrderUpkeep(spark, str(tmp_path / "o"))
    for upkeep in (sessions, orders):
        upkeep.load_batch(first, 0)
        upkeep.load_batch(second, 1)
    before = [rows_of(x) for x in (sessions.session_table(), sessions.daily_funnel(), orders.order_table())]
    for upkeep in (sessions, orders):
        upkeep.load_batch(first, 0)
    assert [rows_of(x) for x in (sessions.session_table(), sessions.daily_funnel(), orders.order_table())] == before
    assert {r.step: r.cnt for r in sessions.daily_funnel().collect()}[2] == 2


def test_export_without_sessions_or_purchases_gives_empty_tables(spark, tmp_path):
    batch = tables(spark, [event(None, None, "page_view")]).events
    sessions = SessionUpkeep(spark, str(tmp_path / "s"), [])
    orders = OrderUpkeep(spark, str(tmp_path / "o"))
    sessions.load_batch(batch, 0)
    orders.load_batch(batch, 0)
    assert sessions.session_table().columns == SESSION_TABLE_COLUMNS
    assert orders.order_table().columns == ORDER_COLUMNS
    for df in (sessions.session_table(), sessions.daily_funnel(), orders.order_table()):
        assert df.collect() == []


def test_state_folder_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    source = f"file:{tmp_path}/export"
    here = state_root(spark, "job", source)
    monkeypatch.chdir(tmp_path)
    assert state_root(spark, "job", source) == here


def test_merge_loads_only_what_changed(spark, tmp_path):
    folder = str(tmp_path / "export")
    t = tables(spark, [event("a", 1, "session_start", date="20251010"), event("a", 1, "view_item", 5, date="20251101")])
    t.rules.write.parquet(f"{folder}/category_rules.parquet")
    t.catalog.write.parquet(f"{folder}/item_catalog.parquet")
    t.events.write.parquet(f"{folder}/ga_events.parquet")
    files = lambda: sorted(glob.glob(f"{state_root(spark, 'sessions_incremental_merge', folder)}/**/*.parquet", recursive=True))
    want = rows_of(study.session_rollup(load_export(spark, folder)))
    assert rows_of(sessions_incremental_merge(spark, folder)) == want
    written = files()
    assert rows_of(sessions_incremental_merge(spark, folder)) == want and files() == written
    late = tables(spark, [event("a", 1, "purchase", 9, date="20251010"), event("b", 7, "page_view", date="20251010")])
    late.events.write.mode("append").parquet(f"{folder}/ga_events.parquet")
    assert rows_of(sessions_incremental_merge(spark, folder)) == rows_of(study.session_rollup(load_export(spark, folder)))
    assert set(written) < set(files())


def test_only_what_sessions_need_is_stored(spark, tmp_path):
    upkeep = SessionUpkeep(spark, str(tmp_path), [])
    upkeep.load_batch(tables(spark, [event("a", 1, "page_view", url="https://shop.example/")]).events, 0)
    assert not set(upkeep.rows.versions().columns) & {"event_params", "items", "ecommerce", "device"}

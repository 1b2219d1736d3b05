"""Jobs that keep tables current from the export: batch-wise loads and
Structured Streaming runs over the export folder, each with its state in the
session's shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.events import enabled_rules
from funnelkit.sources.export import load_export
from funnelkit.sources.workspace import hadoop_path, job_dir, source_key
from funnelkit.streaming.event_store import EventStore
from funnelkit.streaming.sessions import OrderUpkeep, SessionUpkeep
from funnelkit.streaming.store import BATCH, VersionedTable, store_path


#: Goes up when stored tables change their columns, so that jobs start anew beside older state.
LAYOUT = "layout-2"


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """State folder of ``job`` for one input ``source`` (inputs never share state)."""
    return job_dir(spark, job, LAYOUT, source_key(spark, source))


def stream_export(spark: SparkSession, events_path: str, checkpoint: str, handle_batch,
                  max_files_per_trigger: int | None = None) -> None:
    """Read the export as a file stream and hand every micro-batch to ``handle_batch``.

    Runs until all available input is processed (``availableNow``); the
    checkpoint makes a stopped run resume at the first unfinished micro-batch,
    whose replay the batch handlers absorb.
    """
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = events_path
    fs, full = hadoop_path(spark, events_path)
    if fs.exists(full) and fs.getFileStatus(full).isFile():
        # A stream source is a folder; a single file is streamed from its folder by name.
        source = full.getParent().toString()
        reader = reader.option("pathGlobFilter", full.getName())
    query = (reader.parquet(source).writeStream
             .foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _events_path(folder: str) -> str:
    return os.path.join(folder, "ga_events.parquet")


def streaming_session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The session table maintained from the export read as a stream."""
    root = state_root(spark, "streaming_session_rollup", folder)
    upkeep = SessionUpkeep(spark, root, enabled_rules(load_export(spark, folder).rules), daily=False)
    stream_export(spark, _events_path(folder), os.path.join(root, "_checkpoint"), upkeep.load_batch)
    return upkeep.session_table()


def streaming_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closed funnel counts maintained from the export read as a stream."""
    root = state_root(spark, "streaming_daily_funnel", folder)
    upkeep = SessionUpkeep(spark, root, enabled_rules(load_export(spark, folder).rules), daily=True)
    stream_export(spark, _events_path(folder), os.path.join(root, "_checkpoint"), upkeep.load_batch)
    return upkeep.daily_funnel()


def streaming_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each order once, maintained from the export read as a stream."""
    root = state_root(spark, "streaming_order_dedup", folder)
    upkeep = OrderUpkeep(spark, root)
    stream_export(spark, _events_path(folder), os.path.join(root, "_checkpoint"), upkeep.load_batch)
    return upkeep.order_table()


def event_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """File new export files into the clean event store and return its counts per day.

    Files that were loaded before are not read again, and a load that was stopped resumes.
    """
    root = state_root(spark, "event_store_load", folder)
    store = EventStore(spark, root, enabled_rules(load_export(spark, folder).rules))
    stream_export(spark, _events_path(folder), os.path.join(root, "_checkpoint"), store.load_batch)
    return store.counts()


def sessions_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The session table kept current by loading the export one month of export days at a time.

    A month's row count and digest are recorded once it is loaded. Later calls load only
    months that are new or have changed, each as a new batch; the rows that a changed
    month repeats collapse. Late rows update the sessions stored by earlier batches.
    """
    t = load_export(spark, folder)
    root = state_root(spark, "sessions_incremental_merge", folder)
    upkeep = SessionUpkeep(spark, root, enabled_rules(t.rules), daily=False)
    loads = VersionedTable(spark, store_path(root, "loads"), ["month"])
    month = F.substring("event_date", 1, 6)
    digest = F.sum(F.xxhash64(*t.events.columns).cast("decimal(38,0)")).cast("string")
    months = t.events.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))
    # Both lists have a few rows for each month of the calendar.
    done = loads.versions()
    recorded = done.select("month", "rows", "digest", BATCH).collect() if done is not None else []
    known = {tuple(r)[:3] for r in recorded}
    batch_id = max((r[BATCH] for r in recorded), default=-1) + 1
    for part in months.orderBy("month").collect():
        if tuple(part) in known:
            continue
        rows = t.events.where(month.eqNullSafe(F.lit(part.month)))
        if part.month is not None:
            rows = rows.where(F.col("event_date").startswith(part.month))  # reaches the Parquet scan
        upkeep.load_batch(rows, batch_id)
        loads.write(spark.createDataFrame([part], months.schema), batch_id)
        batch_id += 1
    return upkeep.session_table()

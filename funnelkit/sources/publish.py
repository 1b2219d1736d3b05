"""Publishing results: each run writes its result to a new folder under the shared
folder and hands on the DataFrame read back from what was written.

Result tables go out as Parquet (every type kept exactly), report results as
headed UTF-8 CSV with null as an empty field, read back with the result's own
schema. A run never touches the output of earlier runs; reading back the written
files also cuts the lineage for whatever uses the result next. Runs are kept apart by
their input, so that other jobs can find the latest result for theirs.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.summary_csv import read_summary_csv, write_summary_csv
from funnelkit.sources.workspace import hadoop_path, job_dir, new_run_dir, source_key


def _results_dir(spark: SparkSession, name: str, source: str) -> str:
    return job_dir(spark, "results", name, source_key(spark, source))


def _new_result(spark: SparkSession, name: str, source: str) -> str:
    """A new folder for one run's result; later runs sort after earlier ones."""
    return os.path.join(_results_dir(spark, name, source), f"{time.time_ns():020d}-{uuid.uuid4().hex}")


def latest_table(spark: SparkSession, name: str, source: str) -> DataFrame | None:
    """The table that the latest complete run of job ``name`` published for input ``source``, if any."""
    fs, root = hadoop_path(spark, _results_dir(spark, name, source))
    runs = [s.getPath().toString() for s in fs.listStatus(root)] if fs.exists(root) else []
    complete = [r for r in runs if fs.exists(hadoop_path(spark, f"{r}/_SUCCESS")[1])]
    return spark.read.parquet(max(complete)) if complete else None


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder under the shared folder and return it read back."""
    path = new_run_dir(df.sparkSession, os.path.join("work", name))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, name: str, source: str) -> DataFrame:
    """Write ``df``, the result of ``name`` for input ``source``, as Parquet and return it read back."""
    spark = df.sparkSession
    path = _new_result(spark, name, source)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish_csv(df: DataFrame, name: str, source: str) -> DataFrame:
    """Write ``df``, the result of ``name`` for input ``source``, as headed CSV and return it read back typed."""
    spark = df.sparkSession
    path = _new_result(spark, name, source)
    write_summary_csv(df, path, mode="errorifexists")
    return read_summary_csv(spark, path, df.schema)

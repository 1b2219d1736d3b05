"""The shared folder for materialised tables, checkpoints and streaming state.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (shared storage
every executor can reach). Only when the session leaves it unset, as in local
tests, is a scratch folder created and set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a scratch one only when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="funnelkit-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, full path)`` of a file or folder on any storage that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


def source_key(spark: SparkSession, source: str) -> str:
    """A short name for an input folder, the same from every working folder."""
    return hashlib.sha1(hadoop_path(spark, source)[1].toString().encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder for one job's tables or state."""
    return os.path.join(shared_dir(spark), *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's work tables."""
    return job_dir(spark, job, uuid.uuid4().hex)


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_run_dir`` named in this run (through Hadoop's file
    system API, so it works on any shared storage the cluster uses)."""
    fs, full = hadoop_path(spark, path)
    fs.delete(full, True)

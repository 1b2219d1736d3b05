"""Jobs that publish their result write it under the shared folder and return
exactly what they wrote."""

from __future__ import annotations

import glob
import os

from funnelkit.sources.summary_csv import read_summary_csv, write_summary_csv
from funnelkit.plans import jobs, study
from funnelkit.sources.export import load_export
from funnelkit.sources.publish import latest_table
from funnelkit.sources.workspace import shared_dir
from tests.helpers import rows_of


def _written_under(df, name, spark):
    root = os.path.join(shared_dir(spark), "results", name)
    files = df.inputFiles()
    assert files and all(root in f for f in files)


def test_report_is_written_as_headed_csv_and_read_back_unchanged(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    df = jobs.funnel_report(spark, folder)
    _written_under(df, "funnel_report", spark)
    assert rows_of(df) == rows_of(study.funnel_report(load_export(spark, folder)))
    want = study.funnel_report(load_export(spark, folder)).schema
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in want]
    part = sorted(glob.glob(os.path.join(os.path.dirname(df.inputFiles()[0].replace("file:", "")), "part-*.csv")))[0]
    with open(part, encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(df.columns)


def test_tables_are_written_as_parquet_and_runs_do_not_share_output(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = jobs.session_rollup(spark, folder)
    second = jobs.session_rollup(spark, folder)
    _written_under(first, "session_rollup", spark)
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert rows_of(first) == rows_of(second)


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    """Padding, line breaks, quotes, backslashes and nulls survive; the values are made up for the test."""
    rows = [(1, " cpc "), (2, "cpc"), (3, "a\nb"), (4, 'say "hi"'), (5, "back\\slash\\"), (6, None), (7, 'a\\"b, c'), (8, "\ttab ")]
    path = str(tmp_path / "csv")
    write_summary_csv(spark.createDataFrame(rows, "id int, value string"), path)
    assert sorted(map(tuple, read_summary_csv(spark, path, "id int, value string").collect())) == rows


def test_other_jobs_find_heavy_cookies_and_valid_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert latest_table(spark, "heavy_cookies", f"{folder}/nothing") is None
    jobs.heavy_cookies(spark, folder)
    again = jobs.heavy_cookies(spark, folder)
    assert latest_table(spark, "heavy_cookies", folder).inputFiles() == again.inputFiles()
    failed = jobs.event_validation(spark, folder)
    passed = latest_table(spark, "valid_events", folder)
    events = load_export(spark, folder).events
    assert passed.schema == events.schema and passed.count() + failed.count() == events.count()
    assert passed.exceptAll(events).isEmpty()

"""The study export writes every core result once, equal to the analysis itself,
and a rerun replaces the files with identical contents."""

from __future__ import annotations

import glob
import os

from funnelkit.plans import reports
from funnelkit.sources.export import load_export
from funnelkit.sources.summary_csv import read_summary_csv
from funnelkit.sources.workspace import shared_dir
from tests.helpers import rows_of


def _csv_text(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_study_export_matches_each_analysis_and_reruns_identically(spark, data_dir, tmp_path):
    t = load_export(spark, os.path.join(data_dir, "odd"))
    out = str(tmp_path / "study")
    listed = {r.result: r.row_count for r in reports.study_export(t, out).collect()}
    assert list(listed) == list(reports.STUDY_RESULTS)
    first = {}
    for name, analysis in reports.STUDY_RESULTS.items():
        expected = analysis(t)
        path = os.path.join(out, name)
        back = read_summary_csv(spark, path, expected.schema)
        assert rows_of(back) == rows_of(expected), name
        assert listed[name] == expected.count()
        first[name] = _csv_text(path)
    reports.study_export(t, out)
    for name in reports.STUDY_RESULTS:
        assert sorted(_csv_text(os.path.join(out, name))) == sorted(first[name])
    # The run's stored session table is removed once the results are written.
    assert glob.glob(os.path.join(shared_dir(spark), "study_export_sessions", "*")) == []

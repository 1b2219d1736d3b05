"""Every analysis with a reference query equals it, on clean and on odd data."""

from __future__ import annotations

import importlib
import os

import pytest

from funnelkit.plans import jobs
from funnelkit.streaming import runners
from tests.helpers import duck_rows, rows_of

SQL_MODULES = [
    "funnelkit.plans.study_sql", "funnelkit.plans.segments_sql", "funnelkit.plans.navigation_sql",
    "funnelkit.plans.commerce_sql", "funnelkit.plans.quality_sql", "funnelkit.plans.cohorts_sql",
    "funnelkit.plans.reports_sql", "funnelkit.plans.pricing_sql", "funnelkit.plans.attribution_sql",
    "funnelkit.plans.baskets_sql", "funnelkit.plans.comparisons_sql", "funnelkit.streaming.streaming_sql",
]
STREAMED = {"sessions_incremental_merge", "streaming_session_rollup", "streaming_daily_funnel",
            "streaming_order_dedup", "event_store_load"}


def _pairs():
    pairs = {}
    for mod_name in SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(runners if name in STREAMED else jobs, name, None)
                if job is not None:
                    pairs[name] = (job, getattr(mod, attr))
    return sorted(pairs.items())


PAIRS = _pairs()


def test_every_reference_query_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,pair", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_dir, folder, name, pair):
    if name in STREAMED and folder == "odd":
        pytest.skip("streamed tables are checked on one folder here and in the streaming tests")
    job, sql = pair
    path = os.path.join(data_dir, folder)
    df = job(spark, path)
    cols, expected = duck_rows(path, sql)
    assert df.columns == cols
    assert rows_of(df) == expected

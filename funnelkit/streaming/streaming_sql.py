"""DuckDB reference SQL for the incrementally maintained tables: each must equal
the full recomputation over all rows."""

from __future__ import annotations

from funnelkit.plans.commerce_sql import ORDER_TABLE_SQL
from funnelkit.plans.quality_sql import VALIDATION_REASON
from funnelkit.plans.segments_sql import DAILY_FUNNEL_SQL
from funnelkit.plans.study_sql import SESSION_ROLLUP_SQL

STREAMING_SESSION_ROLLUP_SQL = SESSION_ROLLUP_SQL
SESSIONS_INCREMENTAL_MERGE_SQL = SESSION_ROLLUP_SQL
STREAMING_DAILY_FUNNEL_SQL = DAILY_FUNNEL_SQL
STREAMING_ORDER_DEDUP_SQL = ORDER_TABLE_SQL

EVENT_STORE_LOAD_SQL = f"""
WITH r AS (SELECT *, {VALIDATION_REASON} AS reason FROM ga_events),
a AS (SELECT event_date, count(*)::BIGINT AS rows, count(reason)::BIGINT AS quarantined FROM r GROUP BY event_date),
b AS (SELECT event_date, count(*)::BIGINT AS stored FROM (SELECT DISTINCT * FROM r WHERE reason IS NULL) GROUP BY event_date)
SELECT event_date, rows, quarantined, coalesce(stored, 0)::BIGINT AS stored, (rows - quarantined - coalesce(stored, 0))::BIGINT AS repeats
FROM a LEFT JOIN b USING (event_date)
"""

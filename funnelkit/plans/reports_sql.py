"""DuckDB reference SQL for the presentation tables in ``reports.py``."""

from __future__ import annotations

from funnelkit.plans.study_sql import (
    CATEGORY_DEMAND_SQL, DEPTH_DISTRIBUTION_SQL, FUNNEL_REPORT_SQL, SEGMENT_REPORT_SQL,
)
from funnelkit.plans.sql_fragments import EV, SESS


def _over(sql: str, name: str) -> str:
    """Wrap a reference query as a named relation."""
    return f"{name} AS ({sql})"


RATED_FUNNEL_STEPS_SQL = f"""
WITH {_over(FUNNEL_REPORT_SQL, 'fr')}
SELECT step, stage, retention_rate FROM fr WHERE retention_rate IS NOT NULL AND stage <> 'view_item'
"""

CATEGORY_CLASS_MATRIX_SQL = f"""
WITH {_over(CATEGORY_DEMAND_SQL, 'cd')}
SELECT category,
       max(CASE WHEN fail_type = 'explore_fail' THEN round(ratio * 100, 2) END) AS explore_fail_pct,
       max(CASE WHEN fail_type = 'pass_to_view_item' THEN round(ratio * 100, 2) END) AS pass_to_view_item_pct
FROM cd WHERE fail_type IN ('explore_fail', 'pass_to_view_item') GROUP BY 1
"""

CATEGORY_RANK_BY_REACHED_SQL = f"""
WITH {_over(CATEGORY_DEMAND_SQL, 'cd')},
rk AS (SELECT category, row_number() OVER (ORDER BY ratio DESC, category) AS position
       FROM cd WHERE fail_type = 'pass_to_view_item')
SELECT cd.fail_type, cd.category, rk.position::BIGINT AS position, cd.ratio FROM cd JOIN rk USING (category)
"""

PRESENT_DEPTH_BINS_SQL = f"""
WITH {_over(DEPTH_DISTRIBUTION_SQL, 'dd')},
canon AS (SELECT * FROM (VALUES (1, '0'), (2, '1'), (3, '2'), (4, '3'), (5, '4'), (6, '5+')) t(k, depth_bin))
SELECT row_number() OVER (ORDER BY k)::BIGINT AS position, depth_bin
FROM canon WHERE depth_bin IN (SELECT CAST(depth_bin AS VARCHAR) FROM dd WHERE fail_type = 'explore_fail')
"""

SEGMENT_DISPLAY_ORDER_SQL = f"""
WITH {_over(SEGMENT_REPORT_SQL, 'sr')},
o AS (SELECT * FROM (VALUES (1, 'instantly_fail'), (2, 'explore_fail'), (3, 'pass_to_view_item')) t(position, session_type))
SELECT o.position::BIGINT AS position, o.session_type, sr.total_sessions, sr.percentage
FROM o LEFT JOIN sr USING (session_type)
"""

SEGMENT_CAPTIONS_SQL = f"""
WITH {_over(SEGMENT_REPORT_SQL, 'sr')},
t AS (SELECT session_type, format('{{:,}}', total_sessions) AS count_text,
             printf('%.1f%%', percentage) AS share_text FROM sr)
SELECT session_type, count_text, share_text,
       session_type || chr(10) || '(' || count_text || ')' || chr(10) || share_text AS caption
FROM t
"""

COMPARED_SESSIONS_SQL = f"""
WITH {EV}, {SESS}
SELECT user_pseudo_id, sid AS ga_session_id, fail_type, fail_type = 'explore_fail' AS is_focus,
       CASE fail_type WHEN 'explore_fail' THEN '탐색 후 이탈' WHEN 'pass_to_view_item' THEN '도달' END AS label
FROM sess WHERE fail_type IN ('explore_fail', 'pass_to_view_item')
"""

SUMMARY_CSV_ROUNDTRIP_SQL = FUNNEL_REPORT_SQL

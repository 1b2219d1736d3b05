"""DuckDB reference SQL for the cookie-level analyses in ``cohorts.py``."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import pct_sql

INACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE user_pseudo_id IS NOT NULL),
g AS (SELECT user_pseudo_id, event_timestamp,
             CASE WHEN lag(event_timestamp) OVER w IS NULL
                    OR date_diff('microsecond', lag(event_timestamp) OVER w, event_timestamp) > 1800000000
                  THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
s AS (SELECT user_pseudo_id, event_timestamp,
             sum(brk) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g)
SELECT user_pseudo_id, seq::BIGINT AS session_seq, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
       count(*)::BIGINT AS event_cnt
FROM s GROUP BY 1, 2
"""

_WEEK = "CAST(floor(date_diff('microsecond', TIMESTAMP '2025-10-01 00:00:00', {t}) / 604800000000.0) AS BIGINT)"

FIRST_TOUCH_COHORTS_SQL = f"""
WITH r AS (SELECT * FROM ga_events WHERE user_pseudo_id IS NOT NULL),
c AS (SELECT user_pseudo_id, greatest({_WEEK.format(t='min(user_first_touch_timestamp)')}, -1) AS cohort_week
      FROM r GROUP BY 1 HAVING min(user_first_touch_timestamp) IS NOT NULL),
a AS (SELECT user_pseudo_id, {_WEEK.format(t='event_timestamp')} AS activity_week,
             bool_or(event_name = 'purchase') AS bought FROM r GROUP BY 1, 2),
sz AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1),
x AS (SELECT cohort_week, activity_week, count(*)::BIGINT AS active_cookies, count_if(bought)::BIGINT AS buyers
      FROM a JOIN c USING (user_pseudo_id) GROUP BY 1, 2)
SELECT cohort_week, activity_week, cohort_size, active_cookies, buyers,
       {pct_sql('active_cookies', 'cohort_size', 2)} AS active_pct
FROM x JOIN sz USING (cohort_week)
"""

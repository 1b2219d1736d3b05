"""DuckDB reference SQL for the session breakdowns in ``segments.py``."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import (
    DEV, EV, PATH_CATEGORY, SESS, STAGES, frac_sql, funnel_rows_sql, param_sql, pct_sql,
)
from funnelkit.plans.study_sql import _ORDERED, _ORDERS_WITH_REVENUE, _sample_size_sql

CHANNEL_SESSION_SHARE_SQL = f"""
WITH {EV}, {SESS},
g AS (SELECT fail_type, channel FROM sess UNION ALL SELECT 'all', channel FROM sess),
c AS (SELECT fail_type, channel, count(*)::BIGINT AS session_cnt FROM g GROUP BY 1, 2)
SELECT fail_type, channel, session_cnt,
       {pct_sql('session_cnt', 'sum(session_cnt) OVER (PARTITION BY fail_type)', 2)} AS pct
FROM c
"""


def _rates(key_expr: str, name: str) -> str:
    return f"""
WITH {EV}, {SESS},
c AS (SELECT {key_expr} AS {name}, count(*)::BIGINT AS sessions,
             count_if(has_view_item)::BIGINT AS reached, count_if(has_purchase)::BIGINT AS purchased
      FROM sess GROUP BY 1)
SELECT {name}, sessions, reached, purchased,
       {pct_sql('reached', 'sessions', 2)} AS reach_rate, {pct_sql('purchased', 'sessions', 2)} AS purchase_rate
FROM c
"""


COUNTRY_CONVERSION_SQL = _rates("country", "country")

RETURNING_USER_CONVERSION_SQL = _rates(
    "CASE WHEN session_number IS NULL THEN 'unknown' WHEN session_number >= 5 THEN '5+' "
    "ELSE CAST(session_number AS VARCHAR) END", "number_bin")

HOURLY_SESSION_PROFILE_SQL = f"""
WITH {EV}, {SESS},
c AS (SELECT CAST(isodow(start_ts - INTERVAL 8 HOUR) AS BIGINT) AS weekday,
             CAST(hour(start_ts - INTERVAL 8 HOUR) AS BIGINT) AS hour,
             count(*)::BIGINT AS sessions, count_if(has_view_item)::BIGINT AS reached
      FROM sess GROUP BY 1, 2)
SELECT weekday, hour, sessions, reached, {pct_sql('reached', 'sessions', 2)} AS reach_rate FROM c
"""

# Sessions over distinct rows, with engagement and row counts.
_DSESS = f"""
ds AS (
  SELECT user_pseudo_id, sid,
    min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS events,
    coalesce(bool_or(event_name = 'view_item'), false) AS reached,
    count(DISTINCT CASE WHEN event_name = 'page_view' THEN page_path END) AS depth,
    coalesce(bool_or(len(list_filter(event_params, lambda p: p.key = 'session_engaged'
                                     AND p.value.string_value = '1')) > 0), false) AS engaged,
    coalesce(sum({param_sql('engagement_time_msec', 'int_value')}), 0) AS engagement_ms
  FROM dev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
dsc AS (
  SELECT *, CASE WHEN reached THEN 'pass_to_view_item' WHEN depth >= 1 THEN 'explore_fail'
                 ELSE 'instantly_fail' END AS fail_type,
         date_diff('microsecond', start_ts, end_ts) / 1000000.0 AS duration
  FROM ds
)"""

ENGAGEMENT_BY_CLASS_SQL = f"""
WITH {DEV}, {_DSESS},
c AS (SELECT fail_type, count(*)::BIGINT AS sessions, count_if(engaged)::BIGINT AS engaged,
             avg(engagement_ms) / 1000.0 AS mean_engagement_sec FROM dsc GROUP BY 1)
SELECT fail_type, sessions, engaged, {pct_sql('engaged', 'sessions', 2)} AS engaged_pct, mean_engagement_sec FROM c
"""

SESSION_DURATION_BY_CLASS_SQL = f"""
WITH {DEV}, {_DSESS},
r AS (SELECT fail_type, duration, row_number() OVER (PARTITION BY fail_type ORDER BY duration) AS rn,
             count(*) OVER (PARTITION BY fail_type) AS n FROM dsc),
m AS (SELECT fail_type, duration AS median_duration FROM r WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)),
s AS (SELECT fail_type, count(*)::BIGINT AS sessions, avg(duration) AS mean_duration, max(duration) AS max_duration,
             avg(events) AS mean_events FROM dsc GROUP BY 1)
SELECT s.fail_type, sessions, mean_duration, median_duration, max_duration, mean_events
FROM s LEFT JOIN m USING (fail_type)
"""

_SESSION_CATEGORIES = f"""
sc AS (
  SELECT DISTINCT e.user_pseudo_id, e.sid, pc.category
  FROM ev e JOIN path_cat pc ON e.page_path = pc.page_path
  WHERE e.user_pseudo_id IS NOT NULL AND e.sid IS NOT NULL
),
scs AS (SELECT s.*, sc.category FROM sc JOIN sess s ON s.user_pseudo_id = sc.user_pseudo_id AND s.sid = sc.sid)"""

CATEGORY_DEMAND_BY_DEVICE_SQL = f"""
WITH {EV}, {PATH_CATEGORY}, {SESS}, {_SESSION_CATEGORIES},
c AS (SELECT device, fail_type, category, count(*)::BIGINT AS session_cnt FROM scs GROUP BY 1, 2, 3),
sizes AS (SELECT device, fail_type, count(*) AS n FROM sess GROUP BY 1, 2)
SELECT c.device, c.fail_type, c.category, c.session_cnt,
       {frac_sql('c.session_cnt', 'sum(c.session_cnt) OVER (PARTITION BY c.device, c.fail_type)', 4)} AS ratio,
       {frac_sql('c.session_cnt', 'sizes.n', 4)} AS reach
FROM c JOIN sizes USING (device, fail_type)
"""

DEPTH_VS_REACH_SQL = f"""
WITH {EV}, {SESS},
c AS (SELECT CASE WHEN depth >= 5 THEN '5+' ELSE CAST(depth AS VARCHAR) END AS depth_bin,
             count(*)::BIGINT AS sessions, count_if(has_view_item)::BIGINT AS reached FROM sess GROUP BY 1)
SELECT depth_bin, sessions, reached, {pct_sql('reached', 'sessions', 2)} AS reach_rate FROM c
"""

CATEGORY_REACH_RATE_SQL = f"""
WITH {EV}, {PATH_CATEGORY}, {SESS}, {_SESSION_CATEGORIES},
c AS (SELECT category, count(*)::BIGINT AS sessions,
             count_if(fail_type = 'pass_to_view_item')::BIGINT AS reached,
             count_if(fail_type = 'explore_fail')::BIGINT AS explore_fail FROM scs GROUP BY 1)
SELECT category, sessions, reached, explore_fail, {pct_sql('reached', 'sessions', 2)} AS reach_rate FROM c
"""

_FACTOR_SESSIONS = """
fs AS (
  SELECT 'visit_type' AS factor, visit_type AS factor_value, * FROM sess
  UNION ALL SELECT 'device', device, * FROM sess
  UNION ALL SELECT 'channel', channel, * FROM sess
)"""

FUNNEL_BY_FACTOR_SQL = f"""
WITH {EV}, {SESS}, {_FACTOR_SESSIONS}, {funnel_rows_sql('fs', ['factor', 'factor_value'])}
SELECT factor, factor_value, step, stage, cnt, prev_cnt, retention_rate, drop_off_rate, cumulative_rate FROM rated
"""

DAILY_FUNNEL_SQL = f"""
WITH {EV}, {SESS}, ds AS (SELECT session_day AS event_date, * FROM sess),
{funnel_rows_sql('ds', ['event_date'])}
SELECT event_date, step, stage, cnt, cumulative_rate FROM rated
"""

CTR_BY_FACTOR_SQL = f"""
WITH {EV}, {SESS}, {_FACTOR_SESSIONS},
c AS (SELECT factor, factor_value,
             count_if(first_list_ts IS NOT NULL)::BIGINT AS list_sessions,
             count_if(first_list_ts IS NOT NULL AND last_detail_ts > first_list_ts)::BIGINT AS click_sessions
      FROM fs GROUP BY 1, 2)
SELECT factor, factor_value, list_sessions, click_sessions,
       {pct_sql('click_sessions', 'list_sessions', 2)} AS ctr
FROM c WHERE list_sessions > 0
"""

AOV_BY_CHANNEL_SQL = f"""
WITH {_ORDERS_WITH_REVENUE}
SELECT channel, count(*)::BIGINT AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) / count(*) AS DECIMAL(18,2)) AS aov
FROM o GROUP BY channel
"""

AB_SAMPLE_SIZE_BY_CHANNEL_SQL = f"""
WITH {EV}, {SESS},
c AS (
  SELECT channel, count_if(first_list_ts IS NOT NULL)::BIGINT AS list_sessions,
         count_if(first_list_ts IS NOT NULL AND last_detail_ts > first_list_ts)::BIGINT AS click_sessions
  FROM sess GROUP BY 1 HAVING count_if(first_list_ts IS NOT NULL) > 0
), {_sample_size_sql('c', 'channel')}
"""

TIME_TO_PURCHASE_SQL = f"""
WITH {DEV},
k AS (SELECT * FROM dev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
f AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_ts,
             min(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS first_purchase_ts
      FROM k GROUP BY 1, 2 HAVING count_if(event_name = 'purchase') > 0)
SELECT f.user_pseudo_id, f.sid AS ga_session_id, f.start_ts, f.first_purchase_ts,
       date_diff('microsecond', f.start_ts, f.first_purchase_ts) / 1000000.0 AS seconds_to_purchase,
       count_if(k.event_timestamp < f.first_purchase_ts)::BIGINT AS events_before,
       count_if(k.event_timestamp < f.first_purchase_ts AND k.event_name = 'page_view')::BIGINT AS page_views_before
FROM f JOIN k ON k.user_pseudo_id = f.user_pseudo_id AND k.sid = f.sid
GROUP BY 1, 2, 3, 4
"""

CTR_BY_LIST_CATEGORY_SQL = f"""
WITH {EV}, {PATH_CATEGORY},
se AS (
  SELECT ev.user_pseudo_id, ev.sid, ev.event_name, ev.event_timestamp, pc.category
  FROM ev LEFT JOIN path_cat pc ON ev.page_path = pc.page_path
  WHERE ev.user_pseudo_id IS NOT NULL AND ev.sid IS NOT NULL
),
lists AS (
  SELECT user_pseudo_id, sid, category, min(event_timestamp) AS first_list_ts
  FROM se WHERE event_name = 'view_item_list' AND category IS NOT NULL
  GROUP BY 1, 2, 3
),
details AS (
  SELECT user_pseudo_id, sid, max(event_timestamp) AS last_detail_ts
  FROM se WHERE event_name = 'view_item' GROUP BY 1, 2
),
c AS (
  SELECT l.category, count(*)::BIGINT AS list_sessions,
         count_if(coalesce(d.last_detail_ts > l.first_list_ts, false))::BIGINT AS click_sessions
  FROM lists l LEFT JOIN details d ON l.user_pseudo_id = d.user_pseudo_id AND l.sid = d.sid
  GROUP BY l.category
)
SELECT category, list_sessions, click_sessions, {pct_sql('click_sessions', 'list_sessions', 2)} AS ctr FROM c
"""

_STAGE_GAPS = "\n  UNION ALL ".join(
    f"SELECT {k} AS step, epoch_us(o{k}.t) - epoch_us(o{k-1}.t) AS us "
    f"FROM o{k} JOIN o{k-1} USING (user_pseudo_id, sid)" for k in range(2, 8))

FUNNEL_STAGE_TIMING_SQL = f"""
WITH {EV},
o1 AS (
  SELECT user_pseudo_id, sid, min(event_timestamp) AS t FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
o2 AS (
  SELECT user_pseudo_id, sid, min(event_timestamp) AS t FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'view_item'
  GROUP BY 1, 2
){_ORDERED},
d AS ({_STAGE_GAPS}),
r AS (SELECT step, us, row_number() OVER (PARTITION BY step ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY step) AS n FROM d)
SELECT step::BIGINT AS step, ['{"', '".join(STAGES)}'][step] AS stage, n::BIGINT AS sessions,
       max(CASE WHEN rn = greatest((n + 1) // 2, 1) THEN us END) / 1000000.0 AS median_sec,
       max(CASE WHEN rn = greatest((9 * n + 9) // 10, 1) THEN us END) / 1000000.0 AS p90_sec
FROM r GROUP BY step, n
"""

WEEKLY_FUNNEL_TREND_SQL = f"""
WITH {EV}, {SESS},
ws AS (SELECT date_trunc('week', start_ts - INTERVAL 8 HOUR)::DATE AS week_start, * FROM sess),
{funnel_rows_sql('ws', ['week_start'])}
SELECT week_start, step, stage, cnt, retention_rate,
       CASE WHEN lag(week_start) OVER w = week_start - 7
            THEN round(retention_rate - lag(retention_rate) OVER w, 2) END AS wow_change_pp
FROM rated WINDOW w AS (PARTITION BY step ORDER BY week_start)
"""

SEARCH_SESSIONS_SQL = f"""
WITH {EV}, {SESS},
srch AS (
  SELECT user_pseudo_id, sid,
         coalesce(bool_or(event_name = 'page_view' AND (page_path = '/search' OR starts_with(page_path, '/search/'))),
                  false) AS used_search
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT used_search, count(*)::BIGINT AS sessions,
             count_if(has_view_item)::BIGINT AS reached, count_if(has_purchase)::BIGINT AS purchased
      FROM sess JOIN srch USING (user_pseudo_id, sid) GROUP BY 1)
SELECT used_search, sessions, reached, purchased,
       {pct_sql('reached', 'sessions', 2)} AS reach_rate, {pct_sql('purchased', 'sessions', 2)} AS purchase_rate
FROM c
"""

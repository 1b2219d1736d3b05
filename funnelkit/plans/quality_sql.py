"""DuckDB reference SQL for the quality and monitoring analyses in ``quality.py``."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import (
    DEV, EV, PATH_CATEGORY, SESS, funnel_rows_sql, param_sql, pct_sql,
)

# The first rule that a raw row fails.
VALIDATION_REASON = """CASE
      WHEN user_pseudo_id IS NULL OR user_pseudo_id = '' THEN 'no_cookie'
      WHEN NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id'
                                        AND p.value.int_value IS NOT NULL)) > 0, false) THEN 'no_session'
      WHEN NOT coalesce(regexp_full_match(event_date, '[0-9]{8}')
                        AND strftime(try_strptime(event_date, '%Y%m%d'), '%Y%m%d') = event_date, false) THEN 'bad_date'
      WHEN event_date <> strftime(event_timestamp - INTERVAL 8 HOUR, '%Y%m%d') THEN 'date_mismatch'
      WHEN event_timestamp < TIMESTAMP '2025-10-01 00:00:00' OR event_timestamp >= TIMESTAMP '2026-01-02 00:00:00'
        THEN 'out_of_period'
    END"""

EVENT_VALIDATION_SQL = f"""
WITH r AS (
  SELECT *,
    {VALIDATION_REASON} AS reason
  FROM ga_events
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id, reason
FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_RATE_BY_DATE_SQL = f"""
WITH a AS (SELECT event_date, count(*)::BIGINT AS rows FROM ga_events GROUP BY 1),
b AS (SELECT event_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM ga_events) GROUP BY 1)
SELECT event_date, rows, distinct_rows, rows - distinct_rows AS repeats,
       {pct_sql('rows - distinct_rows', 'rows', 2)} AS repeat_pct
FROM a JOIN b USING (event_date)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH c AS (
  SELECT event_date, count(*)::BIGINT AS rows,
         count_if(event_server_timestamp_offset > 3600000000)::BIGINT AS late_rows,
         max(event_server_timestamp_offset) / 3600000000.0 AS max_delay_hours
  FROM (SELECT DISTINCT * FROM ga_events) GROUP BY 1
)
SELECT event_date, rows, late_rows, {pct_sql('late_rows', 'rows', 2)} AS late_pct, max_delay_hours FROM c
"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH {DEV}
SELECT event_date, event_name, count(*)::BIGINT AS rows, count(DISTINCT user_pseudo_id)::BIGINT AS cookies,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL
                           THEN (user_pseudo_id, sid) END)::BIGINT AS sessions
FROM dev GROUP BY 1, 2
"""

_HEAVY = f"""
{DEV},
cr AS (SELECT * FROM dev WHERE user_pseudo_id IS NOT NULL AND user_pseudo_id <> ''),
hc AS (
  SELECT user_pseudo_id, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM cr) AS row_share,
         count(DISTINCT sid)::BIGINT AS sessions, count_if(event_name = 'page_view')::BIGINT AS page_views,
         count_if(event_name = 'add_to_cart')::BIGINT AS cart_adds, count_if(event_name = 'purchase')::BIGINT AS purchases
  FROM cr GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM cr)
)"""

HEAVY_COOKIES_SQL = f"""
WITH {_HEAVY}
SELECT user_pseudo_id, rows, row_share, sessions, page_views, cart_adds, purchases FROM hc
"""

FUNNEL_WITHOUT_HEAVY_COOKIES_SQL = f"""
WITH {_HEAVY},
{EV.replace('FROM ga_events', 'FROM ga_events WHERE user_pseudo_id IS NULL OR user_pseudo_id NOT IN (SELECT user_pseudo_id FROM hc)')},
{SESS}, {funnel_rows_sql('sess', [])}
SELECT step, stage, cnt, prev_cnt, retention_rate, drop_off_rate, cumulative_rate FROM rated
"""

COOKIE_SUMMARY_SQL = f"""
WITH {DEV},
cr AS (SELECT * FROM dev WHERE user_pseudo_id IS NOT NULL AND user_pseudo_id <> ''),
a AS (SELECT user_pseudo_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
             count(*)::BIGINT AS events, min(user_first_touch_timestamp) AS first_touch FROM cr GROUP BY 1),
s AS (SELECT user_pseudo_id, count(*)::BIGINT AS sessions, count_if(r)::BIGINT AS reached_sessions FROM (
        SELECT user_pseudo_id, sid, bool_or(event_name = 'view_item') AS r FROM cr WHERE sid IS NOT NULL GROUP BY 1, 2)
      GROUP BY 1),
p AS (SELECT user_pseudo_id, ecommerce.transaction_id AS tid, event_timestamp,
             ecommerce.purchase_revenue_in_usd AS rev FROM cr
      WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
        AND ecommerce.transaction_id NOT IN ('', '(not set)')),
po AS (SELECT user_pseudo_id, tid,
              arg_min(rev, (event_timestamp, -rev)) FILTER (WHERE rev IS NOT NULL) AS rev
       FROM p GROUP BY 1, 2),
o AS (SELECT user_pseudo_id, count(*)::BIGINT AS orders, sum(CAST(rev AS DECIMAL(18,2))) AS revenue FROM po GROUP BY 1)
SELECT a.user_pseudo_id, first_seen, last_seen, events, coalesce(sessions, 0)::BIGINT AS sessions,
       coalesce(reached_sessions, 0)::BIGINT AS reached_sessions, coalesce(orders, 0)::BIGINT AS orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, first_touch
FROM a LEFT JOIN s USING (user_pseudo_id) LEFT JOIN o USING (user_pseudo_id)
"""

_FLAT = f"""
{DEV}, {EV}, {PATH_CATEGORY},
flat AS (
  SELECT dev.user_pseudo_id, dev.sid AS ga_session_id, dev.session_number AS ga_session_number,
         dev.event_timestamp, dev.event_date, dev.event_name, dev.page_location, dev.page_path, pc.category,
         dev.device.category AS device_category, dev.traffic_source.medium AS medium,
         dev.ecommerce.transaction_id AS transaction_id,
         CAST(dev.ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2)) AS revenue
  FROM dev LEFT JOIN path_cat pc ON dev.page_path = pc.page_path
)"""

EVENT_FLATTEN_SQL = f"""
WITH {_FLAT}
SELECT * FROM flat
"""

EVENT_SCAN_PERIOD_SQL = f"""
WITH {_FLAT}
SELECT * FROM flat
WHERE event_timestamp >= TIMESTAMP '2025-11-24 00:00:00' AND event_timestamp < TIMESTAMP '2025-12-01 00:00:00'
"""

PURCHASE_EVENTS_SQL = f"""
SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS ga_session_id, event_timestamp,
       ecommerce.transaction_id AS transaction_id
FROM (SELECT DISTINCT * FROM ga_events WHERE event_name = 'purchase')
"""

EVENTS_WITH_CLASS_SQL = f"""
WITH {DEV}, {EV}, {SESS}
SELECT d.user_pseudo_id, d.sid AS ga_session_id, d.event_timestamp, d.event_name, d.page_path, s.fail_type
FROM dev d JOIN sess s ON s.user_pseudo_id = d.user_pseudo_id AND s.sid = d.sid
"""

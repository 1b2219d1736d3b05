"""DuckDB reference SQL for the core analyses in ``study.py``.

Each constant computes the same result as the analysis of the same name, written
directly over the raw tables. Tests run both and compare.
"""

from __future__ import annotations

from funnelkit.plans.sql_fragments import (
    DEV, EV, PATH_CATEGORY, SESS, STAGES, frac_sql, funnel_rows_sql, pct_sql, unknown_sql,
)

FUNNEL_REPORT_SQL = f"""
WITH {EV}, {SESS}, {funnel_rows_sql('sess', [])}
SELECT step, stage, cnt, prev_cnt, retention_rate, drop_off_rate, cumulative_rate FROM rated
"""

# Greedy ordered rule: each stage's earliest event at or after the previous stage's chosen event.
_ORDERED = "\n".join(
    f""", o{k} AS (
  SELECT e.user_pseudo_id, e.sid, min(e.event_timestamp) AS t
  FROM ev e JOIN o{k-1} p ON e.user_pseudo_id = p.user_pseudo_id AND e.sid = p.sid
  WHERE e.event_name = '{STAGES[k-1]}' AND e.event_timestamp >= p.t
  GROUP BY e.user_pseudo_id, e.sid
)""" for k in range(3, 8))

FUNNEL_COUNTS_SQL = f"""
WITH {EV}, {SESS},
o2 AS (
  SELECT user_pseudo_id, sid, min(event_timestamp) AS t FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'view_item'
  GROUP BY user_pseudo_id, sid
){_ORDERED}
SELECT 'open' AS mode, 1::BIGINT AS step, 'session_start' AS stage, count(*)::BIGINT AS cnt FROM sess
{"".join(f" UNION ALL SELECT 'open', {k}, '{s}', count_if(has_{s})::BIGINT FROM sess" for k, s in enumerate(STAGES, 1) if k > 1)}
UNION ALL SELECT 'closed', 1, 'session_start', count(*)::BIGINT FROM sess
{"".join(f" UNION ALL SELECT 'closed', {k}, '{s}', count_if({' AND '.join('has_' + x for x in STAGES[1:k])})::BIGINT FROM sess" for k, s in enumerate(STAGES, 1) if k > 1)}
UNION ALL SELECT 'ordered', 1, 'session_start', count(*)::BIGINT FROM sess
{"".join(f" UNION ALL SELECT 'ordered', {k}, '{s}', count(*)::BIGINT FROM o{k}" for k, s in enumerate(STAGES, 1) if k > 1)}
"""

FUNNEL_BOTTLENECK_SQL = f"""
WITH {EV}, {SESS}, {funnel_rows_sql('sess', [])},
q AS (SELECT *, prev_cnt - cnt AS lost FROM rated WHERE prev_cnt IS NOT NULL AND drop_off_rate IS NOT NULL),
m AS (
  SELECT 'lost' AS measure, step, stage, lost, drop_off_rate,
         row_number() OVER (ORDER BY lost DESC, step) AS rn FROM q
  UNION ALL
  SELECT 'rate', step, stage, lost, drop_off_rate,
         row_number() OVER (ORDER BY drop_off_rate DESC, step) FROM q
)
SELECT measure, step, stage, lost, drop_off_rate FROM m WHERE rn = 1
"""

SEGMENT_REPORT_SQL = f"""
WITH {EV}, {SESS},
c AS (SELECT fail_type, count(*)::BIGINT AS n FROM sess GROUP BY fail_type)
SELECT fail_type AS session_type, n AS total_sessions,
       {pct_sql('n', '(SELECT sum(n) FROM c)', 1)} AS percentage
FROM c
"""

CATEGORY_DEMAND_SQL = f"""
WITH {EV}, {PATH_CATEGORY}, {SESS},
sc AS (
  SELECT DISTINCT e.user_pseudo_id, e.sid, pc.category
  FROM ev e JOIN path_cat pc ON e.page_path = pc.page_path
  WHERE e.user_pseudo_id IS NOT NULL AND e.sid IS NOT NULL
),
c AS (
  SELECT s.fail_type, sc.category, count(*)::BIGINT AS session_cnt
  FROM sc JOIN sess s ON s.user_pseudo_id = sc.user_pseudo_id AND s.sid = sc.sid
  GROUP BY 1, 2
),
sizes AS (SELECT fail_type, count(*) AS n FROM sess GROUP BY 1)
SELECT c.fail_type, c.category, c.session_cnt,
       {frac_sql('c.session_cnt', 'sum(c.session_cnt) OVER (PARTITION BY c.fail_type)', 4)} AS ratio,
       {frac_sql('c.session_cnt', 'sizes.n', 4)} AS reach
FROM c JOIN sizes USING (fail_type)
"""

DEPTH_DISTRIBUTION_SQL = f"""
WITH {EV}, {SESS},
b AS (SELECT fail_type, CASE WHEN depth >= 5 THEN '5+' ELSE CAST(depth AS VARCHAR) END AS depth_bin FROM sess),
c AS (SELECT fail_type, depth_bin, count(*)::BIGINT AS session_cnt FROM b GROUP BY 1, 2)
SELECT fail_type, depth_bin, session_cnt,
       {pct_sql('session_cnt', 'sum(session_cnt) OVER (PARTITION BY fail_type)', 2)} AS pct
FROM c
"""

_FACTOR_COUNTS = """
fv AS (
  SELECT 'visit_type' AS factor, visit_type AS factor_value, fail_type FROM sess
  UNION ALL SELECT 'device', device, fail_type FROM sess
  UNION ALL SELECT 'channel', channel, fail_type FROM sess
),
fc AS (SELECT factor, factor_value, fail_type, count(*)::BIGINT AS session_cnt FROM fv GROUP BY 1, 2, 3)"""

EXTERNAL_FACTORS_SQL = f"""
WITH {EV}, {SESS}, {_FACTOR_COUNTS}
SELECT factor, factor_value, fail_type, session_cnt,
       {pct_sql('session_cnt', 'sum(session_cnt) OVER (PARTITION BY factor, fail_type)', 2)} AS pct
FROM fc
"""

GROUP_GAP_SQL = f"""
WITH {EV}, {SESS}, {_FACTOR_COUNTS},
w AS (
  SELECT factor, factor_value,
    coalesce(sum(CASE WHEN fail_type = 'explore_fail' THEN session_cnt END), 0) AS na,
    coalesce(sum(CASE WHEN fail_type = 'pass_to_view_item' THEN session_cnt END), 0) AS nb
  FROM fc WHERE fail_type IN ('explore_fail', 'pass_to_view_item') GROUP BY 1, 2
),
t AS (SELECT *, sum(na) OVER (PARTITION BY factor) AS ta, sum(nb) OVER (PARTITION BY factor) AS tb FROM w),
r AS (
  SELECT factor, factor_value,
    {pct_sql('na', 'ta', 2)} AS pct_a, {pct_sql('nb', 'tb', 2)} AS pct_b,
    0.5 * sum(abs(na / ta - nb / tb)) OVER (PARTITION BY factor) AS tvd_raw
  FROM t WHERE ta > 0 AND tb > 0
)
SELECT factor, factor_value, pct_a, pct_b, round(pct_a - pct_b, 2) AS gap_pp, round(tvd_raw, 4) AS tvd FROM r
"""

BASELINE_CTR_SQL = f"""
WITH {EV}, {SESS},
c AS (
  SELECT count_if(first_list_ts IS NOT NULL)::BIGINT AS list_sessions,
         count_if(first_list_ts IS NOT NULL AND last_detail_ts > first_list_ts)::BIGINT AS click_sessions
  FROM sess
)
SELECT list_sessions, click_sessions, {pct_sql('click_sessions', 'list_sessions', 2)} AS ctr FROM c
"""

_ORDERS_WITH_REVENUE = f"""
p AS (
  SELECT ecommerce.transaction_id AS tid, event_timestamp, ecommerce.purchase_revenue_in_usd AS rev,
         {unknown_sql('traffic_source.medium')} AS channel
  FROM ga_events
  WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
    AND ecommerce.transaction_id NOT IN ('', '(not set)') AND ecommerce.purchase_revenue_in_usd IS NOT NULL
),
o AS (
  SELECT tid, channel, CAST(rev AS DECIMAL(18,2)) AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY event_timestamp, rev DESC, channel) AS rn FROM p
  ) WHERE rn = 1
)"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {_ORDERS_WITH_REVENUE}
SELECT count(*)::BIGINT AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN count(*) > 0 THEN CAST(sum(revenue) / count(*) AS DECIMAL(18,2)) END AS aov
FROM o
"""

AOV_BY_CHANNEL_SQL = f"""
WITH {_ORDERS_WITH_REVENUE}
SELECT channel, count(*)::BIGINT AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) / count(*) AS DECIMAL(18,2)) AS aov
FROM o GROUP BY channel
"""


def _sample_size_sql(src: str, keys: str) -> str:
    k = (keys + ", ") if keys else ""
    return f"""
lifts AS (SELECT unnest([0.05, 0.10, 0.20]) AS lift),
b AS (
  SELECT {k}list_sessions, CAST(lift AS DOUBLE) AS lift,
         CASE WHEN list_sessions > 0 THEN click_sessions / list_sessions END AS base
  FROM {src}, lifts
),
h AS (
  SELECT *, base * (1 + lift) AS target,
         2 * asin(sqrt(base * (1 + lift))) - 2 * asin(sqrt(base)) AS h FROM b
),
n AS (
  SELECT *, CASE WHEN base > 0 AND base < 1 AND target > 0 AND target < 1 AND h <> 0
                 THEN CAST(ceil(2 * pow((1.959963984540054 + 0.8416212335729143) / h, 2)) AS BIGINT) END AS n_per_arm
  FROM h
)
SELECT {k}lift, round(base, 6) AS baseline, round(target, 6) AS target, n_per_arm, 2 * n_per_arm AS n_total,
       CAST(ceil(2 * n_per_arm * 92 / list_sessions) AS BIGINT) AS days
FROM n"""


AB_SAMPLE_SIZE_SQL = f"""
WITH {EV}, {SESS},
c AS (
  SELECT count_if(first_list_ts IS NOT NULL)::BIGINT AS list_sessions,
         count_if(first_list_ts IS NOT NULL AND last_detail_ts > first_list_ts)::BIGINT AS click_sessions
  FROM sess
), {_sample_size_sql('c', '')}
"""

SESSION_ROLLUP_SQL = f"""
WITH {DEV}, {EV}, {PATH_CATEGORY},
d AS (
  SELECT dev.*, pc.category FROM dev LEFT JOIN path_cat pc ON dev.page_path = pc.page_path
  WHERE dev.user_pseudo_id IS NOT NULL AND dev.sid IS NOT NULL
),
s AS (
  SELECT user_pseudo_id, sid AS ga_session_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
    count(*)::BIGINT AS event_cnt,
    coalesce(bool_or(event_name = 'view_item'), false) AS reached,
    coalesce(bool_or(event_name = 'purchase'), false) AS purchased,
    count(DISTINCT CASE WHEN event_name = 'page_view' THEN page_path END)::BIGINT AS depth,
    list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
    min(session_number) AS session_number,
    min({{'t': event_timestamp, 'v': {unknown_sql('device.category')}}}).v AS device,
    min({{'t': event_timestamp, 'v': {unknown_sql('traffic_source.medium')}}}).v AS channel
  FROM d GROUP BY 1, 2
)
SELECT user_pseudo_id, ga_session_id, start_ts, end_ts, event_cnt, reached, purchased, depth,
  CASE WHEN reached THEN 'pass_to_view_item' WHEN depth >= 1 THEN 'explore_fail' ELSE 'instantly_fail' END AS fail_type,
  coalesce(categories, []) AS categories,
  CASE WHEN session_number = 1 THEN 'new' WHEN session_number > 1 THEN 'returning' ELSE 'unknown' END AS visit_type,
  device, channel
FROM s
"""

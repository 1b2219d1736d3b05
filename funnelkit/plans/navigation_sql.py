"""DuckDB reference SQL for the browsing-path analyses in ``navigation.py``."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import DEV, EV, PATH_CATEGORY, SESS, pct_sql

PAGE_CATEGORIES_SQL = f"""
WITH {DEV}, {EV}, {PATH_CATEGORY},
c AS (SELECT page_path, count(*)::BIGINT AS event_cnt FROM dev WHERE page_path IS NOT NULL GROUP BY 1)
SELECT c.page_path, pc.rule_order::BIGINT AS rule_order, pc.category, c.event_cnt
FROM c LEFT JOIN path_cat pc USING (page_path)
"""

LANDING_PAGE_REPORT_SQL = f"""
WITH {EV}, {SESS},
l AS (
  SELECT user_pseudo_id, sid,
         min({{'t': event_timestamp, 'p': page_path}}).p AS landing_path
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
    AND event_name = 'page_view' AND page_path IS NOT NULL
  GROUP BY 1, 2
),
c AS (SELECT l.landing_path, count(*)::BIGINT AS sessions, count_if(s.has_view_item)::BIGINT AS reached
      FROM l JOIN sess s USING (user_pseudo_id, sid) GROUP BY 1)
SELECT landing_path, sessions, reached, {pct_sql('reached', 'sessions', 2)} AS reach_rate FROM c
"""

_EXITS = f"""
pv AS (SELECT user_pseudo_id, sid, event_timestamp, page_path FROM ev
       WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'page_view' AND page_path IS NOT NULL),
v AS (SELECT page_path, count(DISTINCT (user_pseudo_id, sid))::BIGINT AS view_sessions FROM pv GROUP BY 1),
x AS (SELECT page_path, count(*)::BIGINT AS exits FROM (
        SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp DESC, page_path) AS rn
        FROM pv) WHERE rn = 1 GROUP BY 1),
per AS (SELECT v.page_path, v.view_sessions, coalesce(x.exits, 0)::BIGINT AS exits,
               {pct_sql('coalesce(x.exits, 0)', 'v.view_sessions', 2)} AS exit_rate
        FROM v LEFT JOIN x USING (page_path))"""

PAGE_EXIT_RATES_SQL = f"""
WITH {EV}, {_EXITS}
SELECT page_path, view_sessions, exits, exit_rate FROM per
"""

TOP_EXIT_PAGES_SQL = f"""
WITH {EV}, {_EXITS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY exits DESC, page_path) AS position, page_path, view_sessions, exits, exit_rate
  FROM per) WHERE position <= 20
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {DEV},
pv AS (SELECT user_pseudo_id, sid, event_timestamp, page_path FROM dev
       WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'page_view' AND page_path IS NOT NULL),
m AS (SELECT user_pseudo_id, sid,
             lag(page_path) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, page_path) AS from_path,
             page_path AS to_path FROM pv)
SELECT from_path, to_path, count(*)::BIGINT AS moves, count(DISTINCT (user_pseudo_id, sid))::BIGINT AS sessions
FROM m WHERE from_path IS NOT NULL GROUP BY 1, 2
"""

EXIT_PAGES_BY_CLASS_SQL = f"""
WITH {EV}, {SESS},
lp AS (
  SELECT user_pseudo_id, sid, min({{'n': -epoch_us(event_timestamp), 'p': page_path}}).p AS page_path
  FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'page_view' AND page_path IS NOT NULL
  GROUP BY 1, 2
),
c AS (SELECT s.fail_type, lp.page_path, count(*)::BIGINT AS sessions
      FROM lp JOIN sess s USING (user_pseudo_id, sid) GROUP BY 1, 2)
SELECT fail_type, page_path, sessions,
       {pct_sql('sessions', 'sum(sessions) OVER (PARTITION BY fail_type)', 2)} AS share_pct
FROM c
"""

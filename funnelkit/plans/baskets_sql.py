"""Reference SQL of the product pairs: each session's items joined with themselves."""

from __future__ import annotations

from funnelkit.plans.quality_sql import HEAVY_COOKIES_SQL
from funnelkit.plans.sql_fragments import param_sql

_VIEWED = f"""
si AS (
  SELECT user_pseudo_id, sid, it.item_id AS item FROM (
    SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS sid, unnest(items) AS it FROM ga_events WHERE event_name = 'view_item')
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND it.item_id NOT IN ('', '(not set)')
  GROUP BY ALL
)"""

ITEMS_VIEWED_TOGETHER_SQL = f"""
WITH {_VIEWED},
c AS (SELECT item, count(*)::BIGINT AS n FROM si GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS sessions
      FROM si x JOIN si y ON x.user_pseudo_id = y.user_pseudo_id AND x.sid = y.sid AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, sessions, a.n AS a_sessions, b.n AS b_sessions,
  (sessions * (SELECT count(DISTINCT (user_pseudo_id, sid)) FROM si))::DOUBLE / (a.n * b.n) AS lift
FROM p JOIN c a ON a.item = item_a JOIN c b ON b.item = item_b
"""

ITEMS_VIEWED_WITH_BOUND_SQL = f"""
WITH {_VIEWED},
h AS (SELECT user_pseudo_id FROM ({HEAVY_COOKIES_SQL})),
v AS (SELECT * FROM si WHERE user_pseudo_id NOT IN (SELECT user_pseudo_id FROM h)),
c AS (SELECT item, count(*)::BIGINT AS n FROM v GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS sessions,
        count_if(x.user_pseudo_id NOT IN (SELECT user_pseudo_id FROM h))::BIGINT AS visitor_sessions
      FROM si x JOIN si y ON x.user_pseudo_id = y.user_pseudo_id AND x.sid = y.sid AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, sessions, visitor_sessions,
  (visitor_sessions * (SELECT count(DISTINCT (user_pseudo_id, sid)) FROM v))::DOUBLE / (a.n * b.n) AS visitor_lift
FROM p LEFT JOIN c a ON a.item = item_a LEFT JOIN c b ON b.item = item_b
"""

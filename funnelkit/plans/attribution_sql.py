"""Reference SQL of the revenue attribution: every order joined with its touches."""

from __future__ import annotations

from funnelkit.plans.commerce_sql import ORDER_TABLE_SQL
from funnelkit.plans.sql_fragments import EV, param_sql

_HOST = r"'^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)'"

REVENUE_ATTRIBUTION_SQL = rf"""
WITH {EV},
o AS (SELECT transaction_id, purchase_ts, user_pseudo_id, revenue FROM ({ORDER_TABLE_SQL}) WHERE revenue IS NOT NULL),
v AS (
  SELECT user_pseudo_id, sid, event_timestamp, event_name, page_location AS url, {param_sql('page_referrer', 'string_value')} AS referrer
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
),
landing AS (
  SELECT user_pseudo_id, sid, url, referrer FROM v WHERE event_name = 'page_view' AND url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, url, referrer NULLS LAST) = 1
),
parts AS (
  SELECT user_pseudo_id, sid, lower(regexp_extract(url, {_HOST}, 1)) AS own, lower(regexp_extract(referrer, {_HOST}, 1)) AS host,
    list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda x: x = 'utm_medium' OR x LIKE 'utm\_medium=%' ESCAPE '\')[1] AS medium
  FROM landing
),
s AS (
  SELECT a.user_pseudo_id, a.sid, a.start_ts, CASE
      WHEN length(medium) > 11 THEN lower(medium[12:]) WHEN host <> '' AND host <> own THEN host ELSE 'direct' END AS source
  FROM (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_ts FROM v GROUP BY ALL) a LEFT JOIN parts USING (user_pseudo_id, sid)
),
touches AS (
  SELECT transaction_id, revenue, coalesce(source, 'unknown') AS source,
    row_number() OVER (PARTITION BY transaction_id ORDER BY start_ts, sid) AS place,
    row_number() OVER (PARTITION BY transaction_id ORDER BY source = 'direct', start_ts DESC, sid DESC) AS from_last,
    count(*) OVER (PARTITION BY transaction_id) AS n
  FROM o LEFT JOIN s ON s.user_pseudo_id = o.user_pseudo_id AND s.start_ts <= o.purchase_ts
)
SELECT source, coalesce(sum(revenue) FILTER (place = 1), 0)::DECIMAL(18,2) AS first_revenue,
  coalesce(sum(revenue) FILTER (from_last = 1), 0)::DECIMAL(18,2) AS last_revenue, sum(revenue::DOUBLE / n) AS linear_revenue
FROM touches GROUP BY source
"""

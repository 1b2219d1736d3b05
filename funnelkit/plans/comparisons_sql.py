"""Reference SQL of the class comparison at equal factors: one row per session and measure."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import EV, PATH_CATEGORY, SESS

CLASS_GAP_AT_EQUAL_FACTORS_SQL = f"""
WITH {EV}, {PATH_CATEGORY}, {SESS},
s AS (
  SELECT user_pseudo_id, sid, fail_type = 'explore_fail' AS a, depth, visit_type, device, channel
  FROM sess WHERE fail_type IN ('explore_fail', 'pass_to_view_item')
),
touched AS (
  SELECT DISTINCT e.user_pseudo_id, e.sid, pc.category FROM ev e JOIN path_cat pc ON e.page_path = pc.page_path
),
names AS (SELECT DISTINCT category FROM touched JOIN s USING (user_pseudo_id, sid)),
v AS (
  SELECT s.*, 'depth' AS measure, depth::DOUBLE AS x FROM s
  UNION ALL
  SELECT s.*, 'category:' || names.category, CASE WHEN t.category IS NULL THEN 0 ELSE 1 END
  FROM s CROSS JOIN names LEFT JOIN touched t ON t.user_pseudo_id = s.user_pseudo_id AND t.sid = s.sid AND t.category = names.category
),
cell AS (
  SELECT measure, count_if(a) AS na, avg(x) FILTER (a) - avg(x) FILTER (NOT a) AS gap FROM v GROUP BY measure, visit_type, device, channel
),
adjusted AS (
  SELECT measure, sum(gap * na) / sum(na) FILTER (gap IS NOT NULL) AS adjusted_gap,
    coalesce(sum(na) FILTER (gap IS NOT NULL), 0) / nullif(sum(na), 0) AS covered
  FROM cell GROUP BY measure
)
SELECT measure, avg(x) FILTER (a) AS mean_a, avg(x) FILTER (NOT a) AS mean_b, round(mean_a - mean_b, 6) AS gap,
  round(any_value(adjusted_gap), 6) AS adjusted_gap, any_value(covered) AS covered
FROM v JOIN adjusted USING (measure) GROUP BY measure
"""

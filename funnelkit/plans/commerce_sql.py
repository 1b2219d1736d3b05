"""DuckDB reference SQL for the order, product and catalog analyses in ``commerce.py``."""

from __future__ import annotations

from funnelkit.plans.sql_fragments import param_sql, pct_sql

_VALID_TID = "ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id NOT IN ('', '(not set)')"

# First send of each valid transaction among distinct purchase rows, with its send count.
_ORDERS = f"""
pr AS (SELECT DISTINCT * FROM ga_events WHERE event_name = 'purchase' AND {_VALID_TID}),
ranked AS (
  SELECT *, ecommerce.transaction_id AS tid,
         row_number() OVER (PARTITION BY ecommerce.transaction_id
                            ORDER BY event_timestamp, event_bundle_sequence_id) AS rn,
         count(*) OVER (PARTITION BY ecommerce.transaction_id) AS sends
  FROM pr
),
ord AS (SELECT * FROM ranked WHERE rn = 1)"""

ORDER_TABLE_SQL = f"""
WITH {_ORDERS}
SELECT tid AS transaction_id, event_timestamp AS purchase_ts, user_pseudo_id,
       {param_sql('ga_session_id', 'int_value')} AS ga_session_id,
       CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2)) AS revenue,
       ecommerce.total_item_quantity AS total_item_quantity, ecommerce.unique_items AS unique_items,
       sends::BIGINT AS send_count
FROM ord
"""

ORDER_REVENUE_CHECK_SQL = f"""
WITH {_ORDERS},
l AS (SELECT tid, CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(list_sum(list_transform(coalesce(items, []),
                  lambda x: coalesce(CAST(x.item_revenue_in_usd AS DECIMAL(18,2)), 0))), 0) AS DECIMAL(18,2)) AS lines_revenue
      FROM ord)
SELECT tid AS transaction_id, revenue, lines_revenue, CAST(revenue - lines_revenue AS DECIMAL(18,2)) AS diff,
       (revenue IS NULL OR abs(revenue - lines_revenue) > 0.01) AS mismatch
FROM l
"""

_SESSION_ITEMS = f"""
si AS (
  SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS sid, event_name, event_timestamp,
         unnest(items) AS it
  FROM ga_events
  WHERE user_pseudo_id IS NOT NULL AND {param_sql('ga_session_id', 'int_value')} IS NOT NULL
)"""

ABANDONED_CART_ITEMS_SQL = f"""
WITH {_SESSION_ITEMS},
per AS (SELECT user_pseudo_id, sid, it.item_id AS item_id,
               bool_or(event_name = 'add_to_cart') AS carted, bool_or(event_name = 'purchase') AS bought
        FROM si WHERE event_name IN ('add_to_cart', 'purchase') AND it.item_id IS NOT NULL
          AND it.item_id NOT IN ('', '(not set)')
        GROUP BY 1, 2, 3),
c AS (SELECT item_id, count(*)::BIGINT AS cart_sessions, count_if(bought)::BIGINT AS bought_sessions
      FROM per WHERE carted GROUP BY 1)
SELECT item_id, cart_sessions, bought_sessions, cart_sessions - bought_sessions AS abandoned_sessions,
       {pct_sql('cart_sessions - bought_sessions', 'cart_sessions', 2)} AS abandon_rate
FROM c
"""

LIST_POSITION_CTR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ga_events),
si AS (
  SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS sid, event_name, event_timestamp,
         unnest(items) AS it
  FROM d WHERE user_pseudo_id IS NOT NULL AND {param_sql('ga_session_id', 'int_value')} IS NOT NULL
),
imp AS (SELECT user_pseudo_id, sid, event_timestamp, it.item_id AS item_id, it.item_list_index AS position
        FROM si WHERE event_name = 'view_item_list' AND it.item_id IS NOT NULL
          AND it.item_id NOT IN ('', '(not set)') AND it.item_list_index IS NOT NULL),
vw AS (SELECT user_pseudo_id, sid, it.item_id AS item_id, max(event_timestamp) AS last_view
       FROM si WHERE event_name = 'view_item' GROUP BY 1, 2, 3),
c AS (SELECT position, count(*)::BIGINT AS impressions,
             count_if(vw.last_view > imp.event_timestamp)::BIGINT AS clicks
      FROM imp LEFT JOIN vw USING (user_pseudo_id, sid, item_id) GROUP BY 1)
SELECT position, impressions, clicks, {pct_sql('clicks', 'impressions', 2)} AS ctr FROM c
"""

_ITEM_CAT = ("CASE WHEN it.item_category IS NULL OR lower(trim(it.item_category)) IN ('', '(not set)') "
             "THEN NULL ELSE lower(trim(it.item_category)) END")

CATEGORY_FUNNEL_SQL = f"""
WITH {_SESSION_ITEMS},
per AS (SELECT user_pseudo_id, sid, {_ITEM_CAT} AS category,
               bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
               bool_or(event_name = 'purchase') AS p
        FROM si WHERE event_name IN ('view_item', 'add_to_cart', 'purchase') AND {_ITEM_CAT} IS NOT NULL
        GROUP BY 1, 2, 3),
c AS (SELECT category, count_if(v)::BIGINT AS view_sessions, count_if(c)::BIGINT AS cart_sessions,
             count_if(p)::BIGINT AS purchase_sessions FROM per GROUP BY 1)
SELECT category, view_sessions, cart_sessions, purchase_sessions,
       {pct_sql('cart_sessions', 'view_sessions', 2)} AS cart_rate FROM c
"""

_ORDER_LINES = f"""
{_ORDERS},
lines AS (SELECT tid, unnest(items) AS it FROM ord)"""

ITEM_PERFORMANCE_SQL = f"""
WITH {_ORDER_LINES},
d AS (SELECT DISTINCT * FROM ga_events WHERE event_name IN ('view_item_list', 'view_item', 'add_to_cart')),
e AS (SELECT event_name, unnest(items) AS it FROM d),
a AS (
  SELECT it.item_id AS item_id,
         CASE WHEN event_name = 'view_item_list' THEN 1 ELSE 0 END AS impressions,
         CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END AS views,
         CASE WHEN event_name = 'add_to_cart' THEN coalesce(it.quantity, 0) ELSE 0 END AS cart_units,
         0 AS units_sold, CAST(0 AS DECIMAL(18,2)) AS item_revenue
  FROM e
  UNION ALL
  SELECT it.item_id, 0, 0, 0, coalesce(it.quantity, 0),
         coalesce(CAST(it.item_revenue_in_usd AS DECIMAL(18,2)), 0)
  FROM lines
),
per AS (SELECT item_id, sum(impressions)::BIGINT AS impressions, sum(views)::BIGINT AS views,
               sum(cart_units)::BIGINT AS cart_units, sum(units_sold)::BIGINT AS units_sold,
               CAST(sum(item_revenue) AS DECIMAL(18,2)) AS item_revenue
        FROM a WHERE item_id IS NOT NULL AND item_id <> '(not set)' GROUP BY 1)
SELECT per.*, (c.item_id IS NOT NULL) AS in_catalog
FROM per LEFT JOIN item_catalog c ON c.item_id = per.item_id
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {_ORDER_LINES},
l AS (SELECT tid, coalesce({_ITEM_CAT}, 'unknown') AS category, coalesce(it.quantity, 0) AS q,
             coalesce(CAST(it.item_revenue_in_usd AS DECIMAL(18,2)), 0) AS r FROM lines),
per AS (SELECT category, count(DISTINCT tid)::BIGINT AS orders, sum(q)::BIGINT AS units,
               CAST(sum(r) AS DECIMAL(18,2)) AS item_revenue FROM l GROUP BY 1)
SELECT category, orders, units, item_revenue,
       {pct_sql('CAST(item_revenue * 100 AS BIGINT)', 'CAST(sum(item_revenue) OVER () * 100 AS BIGINT)', 2)}
       AS revenue_share
FROM per
"""

CATALOG_CATEGORY_CLEAN_SQL = r"""
WITH c AS (
  SELECT item_id, item_category, is_active,
         lower(regexp_replace(regexp_replace(item_category, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS s
  FROM item_catalog
)
SELECT item_id, item_category,
       CASE WHEN item_category IS NULL OR s IN ('', '(not set)') THEN NULL ELSE s END AS category_clean, is_active
FROM c
"""

ITEMS_UNKNOWN_TO_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE items IS NOT NULL),
m AS (SELECT event_timestamp, event_name, unnest(list_distinct(list_transform(items, lambda x: x.item_id))) AS item_id
      FROM d)
SELECT item_id, count(*)::BIGINT AS rows, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       list_sort(list_distinct(list(event_name))) AS event_names
FROM m
WHERE item_id IS NOT NULL AND item_id NOT IN ('', '(not set)')
  AND item_id NOT IN (SELECT item_id FROM item_catalog)
GROUP BY 1
"""

CATALOG_PRICE_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE items IS NOT NULL),
e AS (SELECT it.item_id AS item_id, it.price_in_usd AS price FROM (SELECT unnest(items) AS it FROM d))
SELECT e.item_id, count(*)::BIGINT AS entries,
       count_if(abs(e.price - c.price_in_usd) > 0.005)::BIGINT AS off_price,
       min(e.price) AS min_price, max(e.price) AS max_price, any_value(c.price_in_usd) AS list_price
FROM e JOIN item_catalog c ON c.item_id = e.item_id
WHERE e.price IS NOT NULL
GROUP BY 1
"""

FIRST_PURCHASE_PER_USER_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_bundle_sequence_id,
                                 ecommerce.transaction_id NULLS LAST) AS rn
  FROM ga_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, event_timestamp, {param_sql('ga_session_id', 'int_value')} AS ga_session_id,
       ecommerce.transaction_id AS transaction_id
FROM p WHERE rn = 1
"""


ITEM_LIST_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE event_name IN ('view_item_list', 'view_item', 'add_to_cart')),
si AS (
  SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS sid, event_name, event_timestamp,
         unnest(items) AS it
  FROM d WHERE user_pseudo_id IS NOT NULL AND {param_sql('ga_session_id', 'int_value')} IS NOT NULL
),
vi AS (SELECT * FROM si WHERE it.item_id IS NOT NULL AND it.item_id NOT IN ('', '(not set)')),
shown AS (
  SELECT it.item_list_name AS item_list_name, user_pseudo_id, sid, it.item_id AS item_id,
         min(event_timestamp) AS first_shown, count(*) AS impressions
  FROM vi WHERE event_name = 'view_item_list' AND it.item_list_name IS NOT NULL
    AND it.item_list_name NOT IN ('', '(not set)')
  GROUP BY 1, 2, 3, 4
),
acted AS (
  SELECT user_pseudo_id, sid, it.item_id AS item_id,
         max(CASE WHEN event_name = 'view_item' THEN event_timestamp END) AS last_view,
         max(CASE WHEN event_name = 'add_to_cart' THEN event_timestamp END) AS last_cart
  FROM vi WHERE event_name <> 'view_item_list' GROUP BY 1, 2, 3
),
c AS (
  SELECT item_list_name, sum(impressions)::BIGINT AS impressions, count(*)::BIGINT AS shown_pairs,
         count_if(coalesce(last_view > first_shown, false))::BIGINT AS clicked_pairs,
         count_if(coalesce(last_cart > first_shown, false))::BIGINT AS carted_pairs
  FROM shown LEFT JOIN acted USING (user_pseudo_id, sid, item_id)
  GROUP BY 1
)
SELECT item_list_name, impressions, shown_pairs, clicked_pairs, carted_pairs,
       {pct_sql('clicked_pairs', 'shown_pairs', 2)} AS click_rate,
       {pct_sql('carted_pairs', 'shown_pairs', 2)} AS cart_rate
FROM c
"""

PROMOTION_CONVERSION_SQL = f"""
WITH si AS (
  SELECT user_pseudo_id, {param_sql('ga_session_id', 'int_value')} AS sid, event_name, event_timestamp,
         unnest(items) AS it
  FROM ga_events
  WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
    AND user_pseudo_id IS NOT NULL AND {param_sql('ga_session_id', 'int_value')} IS NOT NULL
),
vi AS (SELECT * FROM si WHERE it.item_id IS NOT NULL AND it.item_id NOT IN ('', '(not set)')),
views AS (
  SELECT user_pseudo_id, sid, vi.it.item_id AS item_id,
         CASE WHEN vi.it.price_in_usd < c.price_in_usd - 0.005 THEN 'below_list'
              WHEN vi.it.price_in_usd > c.price_in_usd + 0.005 THEN 'above_list'
              ELSE 'at_list' END AS price_status,
         min(event_timestamp) AS first_view
  FROM vi JOIN item_catalog c ON c.item_id = vi.it.item_id
  WHERE event_name = 'view_item' AND vi.it.price_in_usd IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
acted AS (
  SELECT user_pseudo_id, sid, it.item_id AS item_id,
         max(CASE WHEN event_name = 'add_to_cart' THEN event_timestamp END) AS last_cart,
         max(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS last_buy
  FROM vi WHERE event_name <> 'view_item' GROUP BY 1, 2, 3
),
c AS (
  SELECT price_status, count(*)::BIGINT AS viewed_pairs,
         count_if(coalesce(last_cart > first_view, false))::BIGINT AS carted_pairs,
         count_if(coalesce(last_buy > first_view, false))::BIGINT AS bought_pairs
  FROM views LEFT JOIN acted USING (user_pseudo_id, sid, item_id)
  GROUP BY 1
)
SELECT price_status, viewed_pairs, carted_pairs, bought_pairs,
       {pct_sql('carted_pairs', 'viewed_pairs', 2)} AS cart_rate,
       {pct_sql('bought_pairs', 'viewed_pairs', 2)} AS purchase_rate
FROM c
"""

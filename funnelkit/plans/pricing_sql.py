"""Reference SQL of the price analyses."""

from __future__ import annotations

PRICE_CHANGE_CAUSES_SQL = """
WITH e AS (
  SELECT event_timestamp AS ts, unnest(items) AS it FROM (SELECT DISTINCT * FROM ga_events) WHERE items IS NOT NULL
),
p AS (
  SELECT it.item_id AS item_id, ts, it.price_in_usd AS price, c.price_in_usd AS catalog_price,
    (SELECT arg_max(h.list_price_in_usd, (h.valid_from, h.price_id)) FROM item_price_history h
      WHERE h.item_id = it.item_id AND h.valid_from <= ts AND (h.valid_to IS NULL OR h.valid_to > ts)) AS list_price
  FROM e JOIN item_catalog c ON c.item_id = it.item_id WHERE it.price_in_usd IS NOT NULL
),
k AS (
  SELECT *, CASE WHEN list_price IS NULL THEN 'no_list_price'
                 WHEN abs(price - list_price) <= 0.005 AND abs(list_price - catalog_price) <= 0.005 THEN 'unchanged'
                 WHEN abs(price - list_price) <= 0.005 THEN 'list_change'
                 WHEN price < list_price THEN 'promotion' ELSE 'above_list' END AS cause,
    CAST(price AS DECIMAL(18,2)) - CAST(list_price AS DECIMAL(18,2)) AS gap
  FROM p
)
SELECT item_id, cause, count(*)::BIGINT AS entries,
  CASE WHEN sum(gap) IS NOT NULL THEN sign(sum(gap)) * ((2 * abs(sum(gap) * 100)::BIGINT + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS mean_gap
FROM k GROUP BY item_id, cause
"""

"""Shared DuckDB SQL fragments for the reference queries that check the analyses.

The reference queries state each result directly in SQL over the raw tables
(``ga_events``, ``category_rules``, ``item_catalog``), independently of the Spark
plans, so that tests can compare the two.
"""

from __future__ import annotations


def pct_sql(n: str, d: str, k: int) -> str:
    """100*n/d rounded half up to k decimals, in integer arithmetic; null when d is 0 or null."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST((2 * CAST({n} AS BIGINT) * 100 * {10**k} + ({d})) // (2 * ({d})) AS DOUBLE) / {10**k} END)")


def frac_sql(n: str, d: str, k: int) -> str:
    """n/d rounded half up to k decimals, in integer arithmetic; null when d is 0 or null."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST((2 * CAST({n} AS BIGINT) * {10**k} + ({d})) // (2 * ({d})) AS DOUBLE) / {10**k} END)")


def param_sql(key: str, field: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{field}"


PATH_SQL = (
    "CASE WHEN {loc} IS NULL THEN NULL ELSE coalesce(nullif(regexp_replace(lower("
    "regexp_extract({loc}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 1)), '/+$', ''), ''), '/') END"
)


def unknown_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN 'unknown' ELSE {c} END)"


# Raw rows with the derived columns every analysis uses.
EV = f"""
ev0 AS (
  SELECT *,
    {param_sql('ga_session_id', 'int_value')} AS sid,
    {param_sql('ga_session_number', 'int_value')} AS session_number,
    {param_sql('page_location', 'string_value')} AS page_location
  FROM ga_events
),
ev AS (
  SELECT *, {PATH_SQL.format(loc='page_location')} AS page_path FROM ev0
)"""

# Distinct raw rows with the same derived columns.
DEV = f"""
dev0 AS (
  SELECT *,
    {param_sql('ga_session_id', 'int_value')} AS sid,
    {param_sql('ga_session_number', 'int_value')} AS session_number,
    {param_sql('page_location', 'string_value')} AS page_location
  FROM (SELECT DISTINCT * FROM ga_events)
),
dev AS (
  SELECT *, {PATH_SQL.format(loc='page_location')} AS page_path FROM dev0
)"""

# Category of each distinct page path: the first enabled rule that matches.
PATH_CATEGORY = """
path_cat AS (
  SELECT pp.page_path, min(r.rule_order) AS rule_order, arg_min(r.category, r.rule_order) AS category
  FROM (SELECT DISTINCT page_path FROM ev WHERE page_path IS NOT NULL) pp
  JOIN category_rules r ON r.enabled AND regexp_matches(pp.page_path, r.pattern)
  GROUP BY pp.page_path
)"""

STAGES = ["session_start", "view_item", "add_to_cart", "begin_checkout",
          "add_shipping_info", "add_payment_info", "purchase"]

# One row per session with flags, depth, class and factors.
SESS = f"""
sess0 AS (
  SELECT user_pseudo_id, sid,
    {", ".join(f"coalesce(bool_or(event_name = '{s}'), false) AS has_{s}" for s in STAGES[1:])},
    count(DISTINCT CASE WHEN event_name = 'page_view' THEN page_path END) AS depth,
    min(session_number) AS session_number,
    min(event_timestamp) AS start_ts,
    max(event_timestamp) AS end_ts,
    min(CASE WHEN event_name = 'view_item_list' THEN event_timestamp END) AS first_list_ts,
    max(CASE WHEN event_name = 'view_item' THEN event_timestamp END) AS last_detail_ts,
    min({{'t': event_timestamp, 'v': {unknown_sql('device.category')}}}).v AS device,
    min({{'t': event_timestamp, 'v': {unknown_sql('traffic_source.medium')}}}).v AS channel,
    min({{'t': event_timestamp, 'v': {unknown_sql('geo.country')}}}).v AS country,
    min({{'t': event_timestamp, 'v': event_date}}).v AS session_day
  FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
  GROUP BY user_pseudo_id, sid
),
sess AS (
  SELECT *,
    CASE WHEN has_view_item THEN 'pass_to_view_item' WHEN depth >= 1 THEN 'explore_fail'
         ELSE 'instantly_fail' END AS fail_type,
    CASE WHEN session_number = 1 THEN 'new' WHEN session_number > 1 THEN 'returning'
         ELSE 'unknown' END AS visit_type
  FROM sess0
)"""

CLOSED_FLAGS = ["true"] + [
    " AND ".join(f"has_{s}" for s in STAGES[1:k]) for k in range(2, len(STAGES) + 1)
]


def funnel_rows_sql(src: str, group_cols: list[str]) -> str:
    """Closed-funnel step rows per group with all rates, from a session relation ``src``."""
    g = ", ".join(group_cols)
    gsel = (g + ", ") if g else ""
    unions = "\nUNION ALL\n".join(
        f"SELECT {gsel}{k} AS step, '{s}' AS stage, CAST(count_if({CLOSED_FLAGS[k-1]}) AS BIGINT) AS cnt "
        f"FROM {src}{' GROUP BY ' + g if g else ''}"
        for k, s in enumerate(STAGES, start=1)
    )
    part = f"PARTITION BY {g} " if g else ""
    return f"""
steps AS ({unions}),
lagged AS (
  SELECT *, lag(cnt) OVER ({part}ORDER BY step) AS prev_cnt,
         max(CASE WHEN step = 1 THEN cnt END) OVER ({'PARTITION BY ' + g if g else ''}) AS base
  FROM steps
),
rated AS (
  SELECT {gsel}step, stage, cnt, prev_cnt,
    {pct_sql('cnt', 'prev_cnt', 2)} AS retention_rate,
    CASE WHEN prev_cnt IS NULL OR prev_cnt = 0 THEN NULL
         ELSE CAST(10000 - (2 * cnt * 10000 + prev_cnt) // (2 * prev_cnt) AS DOUBLE) / 100 END AS drop_off_rate,
    {pct_sql('cnt', 'base', 1)} AS cumulative_rate
  FROM lagged
)"""

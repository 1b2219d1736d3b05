"""From raw export rows to flat events: session key, page path, category, order fields.

Everything here is a projection of built-in expressions over the raw row, so it
fuses into the scan's whole-stage codegen. There are two shuffles at most: the optional
exact de-duplication of whole rows (``distinct_rows``), which deals rows out by a digest of
every column and therefore spreads even a single very busy cookie evenly over all
partitions, and the lookup of page categories where there are very many rules.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.params import param_int, param_str
from funnelkit.functions.paths import page_path
from funnelkit.functions.rounding import to_cents

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]

#: Digest of a whole raw row; only exact repeats share it.
ROW_ID = "row_id"
#: What session facts are made of, besides the page category.
SESSION_EVENT_COLUMNS = [
    *SESSION_KEY, "ga_session_number", "event_timestamp", "event_date", "event_name", "page_path",
    "device_category", "medium", "country", "engaged", "engagement_ms",
]

#: Up to so many category rules become one column expression; more are matched as data.
COLUMN_RULES = 100

_RULE_TYPE = T.StructType([
    T.StructField("rule_order", T.LongType()),
    T.StructField("category", T.StringType()),
])

FLAT_COLUMNS = [
    "user_pseudo_id", "ga_session_id", "ga_session_number", "event_timestamp", "event_date",
    "event_name", "page_location", "page_path", "category", "device_category", "medium",
    "transaction_id", "revenue",
]


@dataclass(frozen=True)
class CategoryRule:
    rule_order: int
    pattern: str
    category: str


def enabled_rules(rules: DataFrame) -> list[CategoryRule]:
    """The enabled category rules in priority order (lowest ``rule_order`` first).

    The rules table is configuration, so it is read to the driver once.
    """
    rows = (rules.where(F.col("enabled"))
                 .select(F.col("rule_order").cast("long"), "pattern", "category")
                 .orderBy("rule_order")
                 .collect())
    return [CategoryRule(int(r.rule_order), r.pattern, r.category) for r in rows]


def first_matching_rule(path: Column, rules: list[CategoryRule]) -> Column:
    """``struct(rule_order, category)`` of the first rule whose pattern matches anywhere in ``path``.

    ``rlike`` searches (it is not anchored), and ``coalesce`` stops at the first
    non-null branch, so the evaluation order is the rules' priority order.
    """
    branches = [
        F.when(path.rlike(r.pattern),
               F.struct(F.lit(r.rule_order).cast("long").alias("rule_order"),
                        F.lit(r.category).alias("category")))
        for r in rules
    ]
    return F.coalesce(*branches, F.lit(None).cast(_RULE_TYPE))


def rules_of_paths(paths: DataFrame, rules: list[CategoryRule]) -> DataFrame:
    """``page_path`` and ``rule`` (see ``first_matching_rule``) of each distinct path that a rule matches.

    The rules are data, so the plan has the same size for any number of them. Each rule is
    tested against a block of paths at a time, with a block for each shuffle partition.
    """
    all_rules = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])),
                            "array<struct<rule_order: bigint, pattern: string, category: string>>")
    block = F.pmod(F.xxhash64("page_path"), F.lit(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    blocks = (paths.select("page_path").where(F.col("page_path").isNotNull()).distinct()
              .withColumn("block", block).groupBy("block").agg(F.collect_list("page_path").alias("paths")))
    # regexp_instr keeps the last pattern compiled; rlike would compile it for each path.
    matched = (blocks.select("paths", F.explode(all_rules).alias("r"))
               .select("r", F.explode(F.filter("paths", lambda p: F.regexp_instr(p, F.col("r.pattern")) > 0)).alias("page_path")))
    return matched.groupBy("page_path").agg(F.min(F.struct("r.rule_order", "r.category")).alias("rule"))


def with_category(df: DataFrame, rules: list[CategoryRule]) -> DataFrame:
    """Adds ``rule_order`` and ``category`` of each row's ``page_path``; null if no rule matches.

    Beyond ``COLUMN_RULES`` rules the distinct paths are matched first and joined back,
    which reads ``df`` twice.
    """
    if len(rules) <= COLUMN_RULES:
        ruled = df.withColumn("_rule", first_matching_rule(F.col("page_path"), rules))
    else:
        found = rules_of_paths(df, rules).select(F.col("page_path").alias("_path"), F.col("rule").alias("_rule"))
        ruled = df.join(found, F.col("page_path") == F.col("_path"), "left").drop("_path")
    return (ruled.withColumn("rule_order", F.col("_rule.rule_order"))
                 .withColumn("category", F.col("_rule.category"))
                 .drop("_rule"))


def _zero_without_sign(value: Column, kind: T.DataType) -> Column:
    """``value`` with every -0.0 within it as 0.0."""
    if isinstance(kind, T.DoubleType):
        return value + F.lit(0.0)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _zero_without_sign(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_zero_without_sign(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def row_digest(schema: T.StructType) -> Column:
    """SHA-256 over every column of a raw row; only equal rows share it."""
    def text(row: Column) -> Column:
        return F.to_json(row, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})

    whole = text(F.struct(*schema.names))
    # Both zeros are equal, but are written differently.
    plain = text(F.struct(*[_zero_without_sign(F.col(f.name), f.dataType).alias(f.name) for f in schema]))
    return F.unhex(F.sha2(F.when(whole.contains("-0.0"), plain).otherwise(whole), 256))


def distinct_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of enriched rows, one for each distinct raw row.

    Double sends collapse, resends with a new time stay. Only the digest of a row and these
    columns are shuffled, not the whole row.
    """
    return rows.select(ROW_ID, *columns).distinct().drop(ROW_ID)


def enrich(raw: DataFrame, rules: list[CategoryRule] | None = None) -> DataFrame:
    """Raw rows plus derived columns; unused ones are pruned by the optimizer.

    Adds ``row_id`` (see ``distinct_rows``), ``ga_session_id``, ``ga_session_number``,
    ``page_location``, ``page_path``, ``rule_order``, ``category`` (when ``rules`` is given),
    ``device_category``, ``medium``, ``country``, ``engaged``, ``engagement_ms``,
    ``transaction_id`` and ``revenue``.
    """
    engaged = F.exists("event_params", lambda p: (p["key"] == F.lit("session_engaged")) & (p["value"]["string_value"] == F.lit("1")))
    df = (raw
          .withColumn(ROW_ID, row_digest(raw.schema))
          .withColumn("ga_session_id", param_int("ga_session_id"))
          .withColumn("ga_session_number", param_int("ga_session_number"))
          .withColumn("page_location", param_str("page_location"))
          .withColumn("page_path", page_path(F.col("page_location")))
          .withColumn("device_category", F.col("device.category"))
          .withColumn("medium", F.col("traffic_source.medium"))
          .withColumn("country", F.col("geo.country"))
          .withColumn("engaged", engaged)
          .withColumn("engagement_ms", param_int("engagement_time_msec"))
          .withColumn("transaction_id", F.col("ecommerce.transaction_id"))
          .withColumn("revenue", to_cents(F.col("ecommerce.purchase_revenue_in_usd"))))
    if rules is not None:
        df = with_category(df, rules)
    return df


def session_events(raw: DataFrame, rules: list[CategoryRule] | None = None,
                   distinct: bool = False) -> DataFrame:
    """Enriched rows that belong to a session: both cookie and session id present.

    Distinct ones have ``SESSION_EVENT_COLUMNS`` and, when ``rules`` is given, ``category``.
    """
    rows = enrich(raw, rules).where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    if not distinct:
        return rows
    return distinct_rows(rows, SESSION_EVENT_COLUMNS + (["category"] if rules is not None else []))


def flatten_events(raw: DataFrame, rules: list[CategoryRule]) -> DataFrame:
    """One flat event per distinct raw row; nothing is dropped, missing values stay null."""
    return distinct_rows(enrich(raw, rules), FLAT_COLUMNS)


def events_in_period(flat: DataFrame, start: str, end: str) -> DataFrame:
    """Flat events with ``start <= event_timestamp < end`` (timestamps as stored, UTC)."""
    ts = F.col("event_timestamp")
    return flat.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def purchase_events(raw: DataFrame) -> DataFrame:
    """Distinct ``purchase`` rows projected to session key, time and transaction."""
    purchases = raw.where(F.col("event_name") == F.lit("purchase"))
    return distinct_rows(enrich(purchases), [*SESSION_KEY, "event_timestamp", "transaction_id"])

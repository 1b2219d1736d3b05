"""Orders from purchase events: each transaction once, by its first send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.events import SESSION_KEY, distinct_rows, enrich


#: What orders are made of.
ORDER_EVENT_COLUMNS = [*SESSION_KEY, "event_timestamp", "event_bundle_sequence_id", "transaction_id", "revenue", "ecommerce", "items"]


def valid_transaction(tid: Column) -> Column:
    """A usable transaction id: not null, not empty and not ``(not set)``."""
    return tid.isNotNull() & (tid != F.lit("")) & (tid != F.lit("(not set)"))


def purchase_rows(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Purchase rows with a valid transaction id: enriched, or ``ORDER_EVENT_COLUMNS`` of the distinct ones."""
    tid = F.col("ecommerce.transaction_id")
    rows = raw.where((F.col("event_name") == F.lit("purchase")) & valid_transaction(tid))
    return distinct_rows(enrich(rows), ORDER_EVENT_COLUMNS) if distinct else enrich(rows)


def order_table(raw: DataFrame) -> DataFrame:
    """One row per transaction id: first send by (timestamp, bundle id), plus its send count.

    ``min`` over a struct keeps the whole first send in one partial-aggregating
    pass; ``send_count`` counts distinct rows of the transaction.
    """
    p = purchase_rows(raw)
    first = F.min(F.struct(
        F.col("event_timestamp").alias("ts"),
        F.col("event_bundle_sequence_id").alias("bundle"),
        F.col("user_pseudo_id").alias("user_pseudo_id"),
        F.col("ga_session_id").alias("ga_session_id"),
        F.col("revenue").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("ecommerce.unique_items").alias("unique_items"),
        F.col("items").alias("items"),
    ))
    agg = p.groupBy("transaction_id").agg(first.alias("f"), F.count(F.lit(1)).alias("send_count"))
    return agg.select(
        "transaction_id",
        F.col("f.ts").alias("purchase_ts"),
        F.col("f.user_pseudo_id").alias("user_pseudo_id"),
        F.col("f.ga_session_id").alias("ga_session_id"),
        F.col("f.revenue").alias("revenue"),
        F.col("f.total_item_quantity").alias("total_item_quantity"),
        F.col("f.unique_items").alias("unique_items"),
        F.col("send_count").cast("long").alias("send_count"),
        F.col("f.items").alias("items"),
        F.col("f.bundle").alias("bundle"),
    )


ORDER_COLUMNS = ["transaction_id", "purchase_ts", "user_pseudo_id", "ga_session_id", "revenue",
                 "total_item_quantity", "unique_items", "send_count"]


def revenue_orders(raw: DataFrame) -> DataFrame:
    """Orders with a revenue: per transaction the earliest send with non-null revenue,
    ties taking the largest revenue (then the smallest medium).

    Columns: ``transaction_id``, ``revenue`` (decimal cents), ``channel``.
    """
    p = purchase_rows(raw, distinct=False).where(F.col("ecommerce.purchase_revenue_in_usd").isNotNull())
    medium = F.col("traffic_source.medium")
    medium = F.when(medium.isNull() | (medium == F.lit("")), F.lit("unknown")).otherwise(medium)
    first = F.min(F.struct(
        F.col("event_timestamp").alias("ts"),
        (-F.col("ecommerce.purchase_revenue_in_usd")).alias("neg_rev"),
        medium.alias("channel"),
    ))
    agg = p.groupBy("transaction_id").agg(first.alias("f"))
    return agg.select("transaction_id",
                      (-F.col("f.neg_rev")).cast("decimal(18,2)").alias("revenue"),
                      F.col("f.channel").alias("channel"))


def order_value(orders: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``orders``, exact decimal ``revenue`` and ``aov`` (half up to the cent) per group."""
    group_cols = list(group_cols or [])
    aggs = [F.count(F.lit(1)).cast("long").alias("orders"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue")]
    g = orders.groupBy(*group_cols).agg(*aggs) if group_cols else orders.agg(*aggs)
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)"))
    return (g.withColumn("revenue", rev)
             .withColumn("aov", F.when(F.col("orders") > 0,
                                       (F.col("revenue") / F.col("orders")).cast("decimal(18,2)"))))

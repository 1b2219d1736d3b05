"""Prices shown to visitors against the list prices valid at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.rounding import frac, to_cents
from funnelkit.operators.events import distinct_rows, enrich
from funnelkit.plans.commerce import price_status
from funnelkit.sources.export import ExportTables


def price_periods(history: DataFrame) -> DataFrame:
    """One row per item: its list prices as ``periods`` (valid_from, price_id, valid_to, list_price), latest start first.

    The item's prices are few next to its events, so they travel as one array and an event
    meets its item once, however many periods overlap.
    """
    period = F.struct("valid_from", "price_id", "valid_to", F.col("list_price_in_usd").alias("list_price"))
    return history.groupBy("item_id").agg(F.sort_array(F.collect_list(period), asc=False).alias("periods"))


def price_at(ts: Column, periods: Column) -> Column:
    """List price in force at ``ts``: of the periods around it, the one that started last.

    A period that was never closed gives way to the next one; null in a gap.
    """
    around = F.filter(periods, lambda p: (p["valid_from"] <= ts) & (p["valid_to"].isNull() | (p["valid_to"] > ts)))
    return F.get(around, F.lit(0))["list_price"]


def shown_prices(t: ExportTables, history: DataFrame) -> DataFrame:
    """Every price shown for a catalog product: item_id, event_timestamp, price, catalog_price and list_price."""
    entries = (distinct_rows(enrich(t.events.where(F.col("items").isNotNull())), ["event_timestamp", "items"])
               .select("event_timestamp", F.explode("items").alias("it"))
               .select("event_timestamp", F.col("it.item_id").alias("item_id"), F.col("it.price_in_usd").alias("price"))
               .where(F.col("price").isNotNull()))
    catalog = (t.catalog.select("item_id", F.col("price_in_usd").alias("catalog_price"))
                        .join(price_periods(history), "item_id", "left"))
    return entries.join(catalog, "item_id").withColumn("list_price", price_at(F.col("event_timestamp"), F.col("periods"))).drop("periods")


def price_change_causes(t: ExportTables, history: DataFrame) -> DataFrame:
    """Why shown prices differ from the catalog: per product and cause, entries and mean gap to the list price.

    ``history``: the list prices over time. Causes: ``unchanged``, ``list_change`` (the list
    price itself has moved since the catalog's), ``promotion`` (below the list price),
    ``above_list``, and ``no_list_price`` where none was in force. An item's entries add up
    to those of ``catalog_price_drift``.
    """
    def at_list(a: str, b: str) -> Column:
        return price_status(F.col(a), F.col(b)) == "at_list"

    cause = (F.when(F.col("list_price").isNull(), "no_list_price")
              .when(at_list("price", "list_price"), F.when(at_list("list_price", "catalog_price"), "unchanged").otherwise("list_change"))
              .when(F.col("price") < F.col("list_price"), "promotion")
              .otherwise("above_list"))
    gap = ((to_cents("price") - to_cents("list_price")) * 100).cast("long")
    total = F.col("gap")
    mean = F.signum(total) * frac(F.abs(total), F.col("entries"), 0) / 100
    return (shown_prices(t, history).groupBy("item_id", cause.alias("cause"))
            .agg(F.count(F.lit(1)).cast("long").alias("entries"), F.sum(gap).alias("gap"))
            .select("item_id", "cause", "entries", (mean + 0.0).alias("mean_gap")))

"""Shares of counts within groups, over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import frac, pct


def share_within(df: DataFrame, group_cols: list[str], count_col: str, out: str,
                 decimals: int, percent: bool = True) -> DataFrame:
    """Add ``out`` = ``count_col`` over its group's total (a percentage or a fraction), half up."""
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    fn = pct if percent else frac
    return df.withColumn(out, fn(F.col(count_col), total, decimals))


def order_by_key_list(df: DataFrame, key: str, keys: list[str], spark_session) -> DataFrame:
    """One row per listed key in list order with a 1-based ``position``; absent keys give nulls."""
    order = spark_session.createDataFrame([(i + 1, k) for i, k in enumerate(keys)], f"position long, {key} string")
    return order.join(df, key, "left").orderBy("position")

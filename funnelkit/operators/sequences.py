"""Order-dependent operators that stay skew-safe: consecutive pairs, gap sessions,
and exact quantiles.

A plain window partitioned by session (or cookie) sends all rows of one key to one
task; a single automated browser can hold a large share of all rows. These
operators instead window over (key, time bucket) partitions, whose size is
bounded by the event rate rather than by the key's total volume, and stitch the
buckets together with windows over one summary row per bucket, whose number is
bounded by the key's time span.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from funnelkit.functions.timeutil import epoch_micros

MICROS = 1_000_000


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(seconds * MICROS)).cast("long")


def consecutive_pairs(rows: DataFrame, key_cols: list[str], ts_col: str, tie_cols: list[str],
                      value_col: str, bucket_seconds: int = 60) -> DataFrame:
    """Every pair of consecutive rows per key, ordered by (ts, *tie_cols).

    Returns ``key_cols + [from_value, to_value]``; a key with n rows gives n-1
    pairs. Rows that tie on the whole order must carry the same value.
    """
    order = [F.col(ts_col), *[F.col(c) for c in tie_cols]]
    ordkey = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate([ts_col, *tie_cols])])
    b = rows.withColumn("_b", _bucket(F.col(ts_col), bucket_seconds)).withColumn("_k", ordkey)
    in_bucket = Window.partitionBy(*key_cols, "_b").orderBy(*order)
    inner = (b.withColumn("from_value", F.lag(value_col).over(in_bucket))
              .withColumn("_n", F.row_number().over(in_bucket))
              .where(F.col("_n") > 1)
              .select(*key_cols, "from_value", F.col(value_col).alias("to_value")))
    ends = b.groupBy(*key_cols, "_b").agg(
        F.min(F.struct(F.col("_k"), F.col(value_col).alias("v"))).alias("_first"),
        F.max(F.struct(F.col("_k"), F.col(value_col).alias("v"))).alias("_last"))
    across = Window.partitionBy(*key_cols).orderBy("_b")
    cross = (ends.withColumn("_prev", F.lag("_last").over(across))
                 .where(F.col("_prev").isNotNull())
                 .select(*key_cols, F.col("_prev.v").alias("from_value"), F.col("_first.v").alias("to_value")))
    return inner.unionByName(cross)


def next_times(rows: DataFrame, key_cols: list[str], ts_col: str, flags: dict[str, Column],
               bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with, for each flag, the time of the key's next strictly later row that has it.

    ``flags`` maps names of the new columns to conditions on a row; where no later row
    has the flag, the column is null.
    """
    marked = {f"_{name}": F.when(flag, F.col(ts_col)) for name, flag in flags.items()}
    b = rows.withColumns({"_b": _bucket(F.col(ts_col), bucket_seconds), "_latest_first": -epoch_micros(F.col(ts_col)), **marked})
    after = Window.partitionBy(*key_cols).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = (b.groupBy(*key_cols, "_b").agg(*[F.min(m).alias(m) for m in marked])
              .select(*key_cols, "_b", *[F.min(m).over(after).alias(f"{m}_after") for m in marked]))
    in_bucket = Window.partitionBy(*key_cols, "_b").orderBy("_latest_first").rangeBetween(Window.unboundedPreceding, -1)
    found = b.withColumns({f"{m}_within": F.min(m).over(in_bucket) for m in marked}).join(later, [*key_cols, "_b"])
    return found.select(*rows.columns, *[F.coalesce(f"_{n}_within", f"_{n}_after").alias(n) for n in flags])


def running(rows: DataFrame, key_cols: list[str], ts_col: str, tie_cols: list[str], values: dict[str, tuple[str, Column]],
            backward: bool = False, bucket_seconds: int = 86_400) -> DataFrame:
    """``rows`` with running totals per key in the order (ts, *tie_cols), this row included.

    ``values`` maps names of the new columns to (function, value), the function being
    ``sum``, ``min`` or ``max``; nulls are passed over. With ``backward`` the totals run from
    the last row to this one. Rows that tie on the whole order may see each other or not.
    """
    combine = {"sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)), "min": (F.min, F.least), "max": (F.max, F.greatest)}
    b = rows.withColumns({"_b": _bucket(F.col(ts_col), bucket_seconds), **{f"_{n}": v for n, (_, v) in values.items()}})
    sort = F.desc if backward else F.asc
    in_bucket = (Window.partitionBy(*key_cols, "_b").orderBy(*[sort(c) for c in [ts_col, *tie_cols]])
                 .rowsBetween(Window.unboundedPreceding, 0))
    across = Window.partitionBy(*key_cols).orderBy(sort("_b")).rowsBetween(Window.unboundedPreceding, -1)
    totals = b.groupBy(*key_cols, "_b").agg(*[combine[how][0](f"_{n}").alias(f"_{n}") for n, (how, _) in values.items()])
    before = totals.select(*key_cols, "_b", *[combine[how][0](f"_{n}").over(across).alias(f"_{n}_before") for n, (how, _) in values.items()])
    here = b.withColumns({f"_{n}_here": combine[how][0](f"_{n}").over(in_bucket) for n, (how, _) in values.items()})
    return here.join(before, [*key_cols, "_b"]).select(
        *rows.columns, *[combine[how][1](F.col(f"_{n}_before"), F.col(f"_{n}_here")).alias(n) for n, (how, _) in values.items()])


def gap_sessions(rows: DataFrame, key_col: str, ts_col: str, gap_seconds: int = 1800) -> DataFrame:
    """Split each key's rows into sessions at gaps of more than ``gap_seconds``.

    ``rows`` holds one row per event (already de-duplicated). Rows are summarised
    per (key, gap-sized bucket): a new session can only begin at a bucket's first
    row, and does so exactly when the previous bucket is empty or ended more than
    one gap earlier. Returns ``key, session_seq, start_ts, end_ts, event_cnt``.
    """
    ts = F.col(ts_col)
    per_bucket = (rows.withColumn("_b", _bucket(ts, gap_seconds))
                      .groupBy(key_col, "_b")
                      .agg(F.min(ts).alias("_min"), F.max(ts).alias("_max"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key_col).orderBy("_b")
    prev_b = F.lag("_b").over(w)
    prev_max = F.lag("_max").over(w)
    gap = epoch_micros(F.col("_min")) - epoch_micros(prev_max)
    starts = (prev_b.isNull() | (prev_b < F.col("_b") - 1) | (gap > F.lit(gap_seconds * MICROS)))
    seq = (per_bucket.withColumn("_start", F.when(starts, 1).otherwise(0))
                     .withColumn("session_seq", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (seq.groupBy(key_col, "session_seq")
               .agg(F.min("_min").alias("start_ts"), F.max("_max").alias("end_ts"),
                    F.sum("_n").cast("long").alias("event_cnt"))
               .withColumn("session_seq", F.col("session_seq").cast("long")))


def _ceil_share(n: Column, level: float) -> Column:
    """``ceil(level * n)`` in integer arithmetic, with ``level`` as an exact fraction."""
    q = Fraction(level).limit_denominator(1_000_000)
    num, den = F.lit(q.numerator).cast("long"), F.lit(q.denominator).cast("long")
    top = (n.cast("long") * num + den - F.lit(1)).cast("decimal(38,0)")
    return F.floor(top / den.cast("decimal(38,0)")).cast("long")


def lower_quantile(values: DataFrame, group_cols: list[str], value_col: str, level: float,
                   coarse: float = 1.0) -> DataFrame:
    """Exact lower quantile per group: the smallest v with at least ``level`` of the
    group's values at or below v.

    Values are counted per coarse bin (``floor(v / coarse)``), the bin holding the
    target rank is found with a running sum over bins, and only that bin's values
    are counted exactly. Both windows run over distinct values, never over rows.
    Returns ``group_cols + [value_col, n]``.
    """
    v = F.col(value_col)
    by_bin = (values.withColumn("_bin", F.floor(v / F.lit(coarse)).cast("long"))
                    .groupBy(*group_cols, "_bin").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*group_cols).orderBy("_bin")
    whole = Window.partitionBy(*group_cols)
    ranked = (by_bin.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("n", F.sum("_c").over(whole))
                    .withColumn("_need", F.greatest(_ceil_share(F.col("n"), level), F.lit(1).cast("long")))
                    .where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_c") < F.col("_need")))
                    .select(*group_cols, "_bin", "n", (F.col("_need") - (F.col("_cum") - F.col("_c"))).alias("_rank")))
    inside = (values.withColumn("_bin", F.floor(v / F.lit(coarse)).cast("long"))
                    .join(ranked, [*group_cols, "_bin"], "inner")
                    .groupBy(*group_cols, "n", "_rank", v).agg(F.count(F.lit(1)).alias("_c")))
    w2 = Window.partitionBy(*group_cols).orderBy(value_col)
    return (inside.withColumn("_cum", F.sum("_c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
                  .where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank")))
                  .select(*group_cols, value_col, "n"))

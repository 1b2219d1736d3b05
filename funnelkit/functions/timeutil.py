"""Time arithmetic on ``timestamp_ntz`` columns (wall-clock UTC, no session time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)

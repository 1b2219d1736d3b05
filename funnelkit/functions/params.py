"""Lookups into the ``event_params`` key/value array of the raw export.

Each lookup takes the *first* entry whose key matches, as the export may carry a
key more than once. The lookup is a pure column expression (``filter`` + ``get``),
so it stays inside whole-stage codegen and needs no explode or join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_entry(key: str, params: str | Column = "event_params") -> Column:
    """The first ``event_params`` entry with ``key``, or null."""
    arr = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(arr, lambda p: p["key"] == F.lit(key)), 0)


def param_int(key: str, params: str | Column = "event_params") -> Column:
    """``int_value`` of the first entry with ``key``."""
    return param_entry(key, params)["value"]["int_value"]


def param_str(key: str, params: str | Column = "event_params") -> Column:
    """``string_value`` of the first entry with ``key``."""
    return param_entry(key, params)["value"]["string_value"]


def has_param_int(key: str, params: str | Column = "event_params") -> Column:
    """True when *some* entry with ``key`` has a non-null ``int_value``."""
    arr = F.col(params) if isinstance(params, str) else params
    return F.coalesce(
        F.exists(arr, lambda p: (p["key"] == F.lit(key)) & p["value"]["int_value"].isNotNull()),
        F.lit(False),
    )

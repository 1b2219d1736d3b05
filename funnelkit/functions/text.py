"""Display texts and label lookups for report tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the two compared behaviour classes, as the study's charts print them.
CLASS_LABELS = {"explore_fail": "탐색 후 이탈", "pass_to_view_item": "도달"}


def map_labels(code: Column, mapping: Mapping[str, str]) -> Column:
    """Label of ``code`` in ``mapping``; null for an unmapped code."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def thousands(n: Column) -> Column:
    """Whole number with a comma every three digits, e.g. 140,026."""
    return F.format_number(n.cast("long"), 0)


def percent_text(x: Column, decimals: int = 1) -> Column:
    """A percentage with exactly ``decimals`` decimals and a percent sign, e.g. 38.9%."""
    return F.concat(F.format_string(f"%.{decimals}f", x.cast("double")), F.lit("%"))


def caption(name: Column, count_text: Column, share_text: Column) -> Column:
    """Three-line caption: name, count in parentheses, share."""
    return F.concat_ws("\n", name, F.concat(F.lit("("), count_text, F.lit(")")), share_text)

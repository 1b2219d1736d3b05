"""Normalisation of page URLs into comparable page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme and host, then the path up to the query or fragment.
_PATH_OF_URL = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"


def page_path(url: Column) -> Column:
    """Path of ``url`` without scheme, host, query and fragment.

    The path is lower-cased and loses its trailing slashes, except that the site
    root stays ``/`` (an empty path is the root as well). A null URL gives null.
    """
    path = F.regexp_replace(F.lower(F.regexp_extract(url, _PATH_OF_URL, 1)), "/+$", "")
    return F.when(url.isNull(), F.lit(None).cast("string")).when(path == "", F.lit("/")).otherwise(path)

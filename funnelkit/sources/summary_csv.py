"""Headed UTF-8 CSV export of result tables, and reading them back typed.

Nulls are written as empty fields and read back as nulls. Reads always take an
explicit schema and fail on malformed rows, so a round trip is lossless for the
atomic types the result tables use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_summary_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed UTF-8 CSV; null becomes an empty field, text stays unquoted when it can."""
    (df.write.mode(mode)
       .option("header", True)
       .option("encoding", "UTF-8")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_summary_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV written by :func:`write_summary_csv` with ``schema``; fail on bad rows."""
    return (spark.read
            .schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))

"""Set operations: tagged unions, set difference and distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(left: DataFrame, right: DataFrame, tag: str = "source",
                 left_tag: str = "left", right_tag: str = "right") -> DataFrame:
    """Positional bag union (duplicates kept) with a column naming each row's side."""
    return left.withColumn(tag, F.lit(left_tag)).union(right.withColumn(tag, F.lit(right_tag)))


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (nulls equal nulls)."""
    return left.subtract(right)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows."""
    return df.distinct()

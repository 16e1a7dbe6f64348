"""Profiling, data-quality checks and table reconciliation.

Checks over many columns share one scan: the table is unpivoted to
``(column_name, value)`` pairs once and every per-column statistic comes
from one aggregation over those pairs, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType


def _as_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, is_text)`` with every value cast to text."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            F.lit(isinstance(df.schema[c].dataType, StringType)).alias("is_text"),
        )
        for c in cols
    ]
    return df.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, is_text, n)``: how often each value occurs in
    each column (null is a value). Map-side partial aggregation keeps a hot
    value cheap."""
    cols = list(cols or df.columns)
    return _as_pairs(df, cols).groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))


def quality_report(df: DataFrame, pattern: str, cols: Sequence[str] | None = None,
                   pattern_col: str = "n_pattern") -> DataFrame:
    """One row per column: ``n_null``, ``n_non_empty`` (not null and, for
    text, longer than 0; spaces count), ``n_duplicate_values`` and
    ``n_unique_values`` (distinct values, null included, occurring more than
    once / exactly once) and rows whose text matches the unanchored
    ``pattern``. One scan and one shuffle for all columns."""
    freq = value_frequencies(df, cols)
    non_empty = F.col("value").isNotNull() & (~F.col("is_text") | (F.length("value") > 0))
    return freq.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(non_empty, F.col("n")).otherwise(0)).cast("bigint").alias("n_non_empty"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_duplicate_values"),
        F.count_if(F.col("n") == 1).cast("bigint").alias("n_unique_values"),
        F.sum(F.when(F.col("value").rlike(pattern), F.col("n")).otherwise(0)).cast("bigint").alias(pattern_col),
    )


def count_non_empty(df: DataFrame) -> DataFrame:
    """``(name, count)`` per column: values that are not null and, for
    strings, arrays and maps, have length above 0. One aggregation."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cond = c.isNotNull() & (F.length(c) > 0)
        elif isinstance(f.dataType, (ArrayType, MapType)):
            cond = c.isNotNull() & (F.size(c) > 0)
        else:
            cond = c.isNotNull()
        exprs.append(F.count_if(cond).alias(f.name))
    row = df.agg(*exprs)
    return row.unpivot([], df.columns, "name", "count")


def null_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column, in one aggregation, as ``(name, n_null)`` rows."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).unpivot([], cols, "name", "n_null")


def value_match_count(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals an expected (or forbidden) value."""
    return df.agg(F.count_if(F.col(col) == value).alias("n"))


def pattern_match_count(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose ``col`` matches an unanchored regex."""
    return df.agg(F.count_if(F.col(col).rlike(regex)).alias("n"))


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct values (of ``cols`` together; null is a value) that
    occur more than once."""
    return df.groupBy(*cols).count().agg(F.count_if(F.col("count") > 1).alias("n_duplicate_values"))


def unique_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct values that occur exactly once."""
    return df.groupBy(*cols).count().agg(F.count_if(F.col("count") == 1).alias("n_unique_values"))


def convertible(c: Column, type_name: str, fmt: str | None = None) -> Column:
    """True when ``c`` converts to ``type_name`` (null stays null)."""
    if type_name in ("timestamp",):
        return F.try_to_timestamp(c.cast("string"), F.lit(fmt)).isNotNull() if fmt else c.cast("string").try_cast("timestamp").isNotNull()
    if type_name == "date":
        return (F.try_to_date(c.cast("string"), fmt) if fmt else c.cast("string").try_cast("date")).isNotNull()
    if type_name == "string":
        return F.lit(True)
    return c.try_cast(type_name).isNotNull()


def validate_schema(df: DataFrame, expected: Mapping[str, str | tuple[str, str]]) -> DataFrame:
    """Per column: actual and expected simple type names, whether they are
    equal, and how many non-null values would not convert to the expected
    type (a timestamp may carry a parse pattern: ``("timestamp", fmt)``).
    All counts come from one aggregation."""
    rows, aggs = [], []
    for f in df.schema.fields:
        exp = expected.get(f.name, "string")
        typ, fmt = (exp, None) if isinstance(exp, str) else exp
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNotNull() & ~convertible(c, typ, fmt)).alias(f.name))
        rows.append((f.name, f.dataType.simpleString(), typ))
    counts = df.agg(*aggs).unpivot([], df.columns, "column_name", "n_unconvertible")
    spark = df.sparkSession
    meta = spark.createDataFrame(rows, "column_name string, actual_type string, expected_type string")
    return meta.join(counts, "column_name").select(
        "column_name", "actual_type", "expected_type",
        (F.col("actual_type") == F.col("expected_type")).alias("type_ok"),
        F.col("n_unconvertible").cast("bigint"),
    )


def table_diff(left: DataFrame, right: DataFrame, normalize=None) -> DataFrame:
    """Rows whose count differs between two tables, with ``left_count`` and
    ``right_count``. ``normalize`` (a DataFrame -> DataFrame function) is
    applied to both sides first. One tagged union and one aggregation."""
    if normalize is not None:
        left, right = normalize(left), normalize(right)
    cols = left.columns
    both = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return (
        both.groupBy(*cols)
        .agg(F.sum("_l").cast("bigint").alias("left_count"), F.sum("_r").cast("bigint").alias("right_count"))
        .filter(F.col("left_count") != F.col("right_count"))
    )


def column_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per column, the distinct values (as text; null is a value) found on one
    side only: ``(column_name, side, value)``. Both sides' values are tagged
    and grouped once (one shuffle, reduced map-side), instead of two set
    differences."""
    cols = [c for c in left.columns if c in right.columns]
    tagged = (
        _as_pairs(left, cols).select("column_name", "value", F.lit(1).alias("_l"), F.lit(0).alias("_r"))
        .unionByName(_as_pairs(right, cols).select("column_name", "value", F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    )
    sides = tagged.groupBy("column_name", "value").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    side = F.when(F.col("_r") == 0, F.lit("left")).when(F.col("_l") == 0, F.lit("right"))
    return sides.select("column_name", side.alias("side"), "value").filter(F.col("side").isNotNull())


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, to show skew."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))

"""Column types found from the values of text columns.

Spark's own inference looks at values one after another and may depend on the
options it is given; here every value of a column is tested against all types
and one aggregate keeps the types that fit all of them. It merges across
tasks, so neither file order nor splits can change a type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalars import parse_timestamp

TIME = "yyyy-MM-dd HH:mm:ss"


def utc_time(c: Column) -> Column:
    """Text like ``2026-03-01 10:00:00`` as an instant in UTC; null when there is no such time."""
    return F.when(c.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), parse_timestamp(F.concat(c, F.lit(" +0000")), f"{TIME} Z"))


# From narrow to wide: the value of a text as each type, null where it does not fit.
CONVERSIONS = {
    "int": lambda c: F.when(c.rlike(r"^[+-]?\d+\z"), c.try_cast("int")),
    "bigint": lambda c: F.when(c.rlike(r"^[+-]?\d+\z"), c.try_cast("bigint")),
    "double": lambda c: F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z") & (F.abs(c.try_cast("double")) < float("inf")), c.try_cast("double")),
    "timestamp": utc_time,
    "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true"),
    "string": lambda c: c,
}


def column_types(df: DataFrame) -> DataFrame:
    """One row ``(column_name, inferred_type, n_values)`` per text column of ``df``.

    The type is the first of ``CONVERSIONS`` that fits every non-null value; a
    column without values is a string. ``n_values`` counts the non-null values.
    """
    types = list(CONVERSIONS)
    fits = lambda c: sum((F.when(convert(c).isNotNull(), 1 << k).otherwise(0) for k, convert in enumerate(CONVERSIONS.values())), F.lit(0))
    found = df.agg(*[F.struct(F.bit_and(F.when(F.col(f"`{c}`").isNotNull(), fits(F.col(f"`{c}`")))).alias("fits"), F.count(F.col(f"`{c}`")).alias("n")).alias(f"c{k}") for k, c in enumerate(df.columns)])
    chosen = lambda bits: F.coalesce(*[F.when(F.getbit(bits, F.lit(k)) == 1, F.lit(name)) for k, name in enumerate(types)], F.lit("string"))
    rows = [F.struct(F.lit(c).alias("column_name"), chosen(F.col(f"c{k}.fits")).alias("inferred_type"), F.col(f"c{k}.n").alias("n_values")) for k, c in enumerate(df.columns)]
    return found.select(F.inline(F.array(*rows)))


def convert_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text columns as the given types of ``CONVERSIONS``."""
    return df.select(*[CONVERSIONS[types[c]](F.col(f"`{c}`")).alias(c) for c in df.columns])


def csv_text(spark: SparkSession, path: str, n_columns: int, null_values: Sequence[str] = ("NA", "")) -> DataFrame:
    """A CSV folder without a header as text columns ``_c0``, ``_c1``...; ``null_values`` are null. Quoted values may hold line breaks."""
    schema = ", ".join(f"_c{k} string" for k in range(n_columns))
    text = spark.read.schema(schema).options(header=False, escape='"', multiLine=True, emptyValue="").csv(path)
    return text.select(*[F.when(~F.col(c).isin(*null_values), F.col(c)).alias(c) for c in text.columns])


def csv_with_types(spark: SparkSession, path: str, n_columns: int, null_values: Sequence[str] = ("NA", "")) -> tuple[DataFrame, DataFrame]:
    """The table of a CSV folder with the types of its values, and the rows of ``column_types`` that say which."""
    text = csv_text(spark, path, n_columns, null_values)
    types = column_types(text).collect()
    return convert_columns(text, {r.column_name: r.inferred_type for r in types}), spark.createDataFrame(types, "column_name string, inferred_type string, n_values bigint")

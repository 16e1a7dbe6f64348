"""Projections, filters, casts and conditional columns.

Thin on purpose: these are Spark's own primitives, given names and the
conventions the rest of the package uses (null-safe casts with ``try_cast``,
conditions as Columns or SQL text, one projection per call).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project(df: DataFrame, *cols: str | Column, rename: Mapping[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select (and alias) columns, then rename and drop in the same plan."""
    out = df.select(*cols) if cols else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def select_expr(df: DataFrame, *sql: str) -> DataFrame:
    """Columns from SQL fragments (literals included)."""
    return df.selectExpr(*sql)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where the condition holds; null counts as false."""
    return df.filter(condition)


def filter_pattern(df: DataFrame, col: str, pattern: str, kind: str = "like") -> DataFrame:
    """``like`` (SQL wildcards), ``regex`` (unanchored), ``suffix`` or ``contains``."""
    c = F.col(col)
    cond = {"like": c.like(pattern), "regex": c.rlike(pattern), "suffix": c.endswith(pattern),
            "contains": c.contains(pattern)}[kind]
    return df.filter(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Change column types; a value that does not convert becomes null
    (``strict=True`` raises instead, as an ANSI cast does)."""
    return df.select(
        *[(F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c) if c in types else F.col(c)
          for c in df.columns]
    )


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Give rows a declared record type: the declared columns in order, each
    cast to its type (null when it does not convert), absent ones null."""
    st = schema if isinstance(schema, StructType) else df.sparkSession.createDataFrame([], schema).schema
    return df.select(
        *[(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in st.fields]
    )


def case_when(branches: Sequence[tuple[Column, object]], default=None) -> Column:
    """The value of the first true branch; ``default`` (null when omitted) otherwise."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))

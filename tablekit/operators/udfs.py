"""The Python function surface: callers' own functions applied to whole
tables.

Every other operator in this package uses built-in expressions. These exist
for logic a caller must write in Python; all of them move data through
Arrow batches rather than row by row:

* :func:`scalar_udf` - a per-value function, Arrow-optimised;
* :func:`vectorized_udf` - a pandas Series to Series function;
* :func:`sql_udf` - registration for use in SQL and ``selectExpr``;
* :func:`map_batches` - pandas batches in, any rows out (a table function);
* :func:`score_partitions` - set-up once per task, then a prediction per row;
* :func:`grouped_map` / :func:`cogrouped_map` - pandas per group (each group
  must fit in one task's memory, so use them on bounded groups only);
* :func:`following_match_count` - a window aggregate written as built-ins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablekit.operators.windows import later_in_group


def scalar_udf(df: DataFrame, col: str, fn: Callable, return_type: DataType | str, out: str) -> DataFrame:
    """Apply ``fn`` to each value of ``col`` (Arrow-batched Python UDF)."""
    f = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, f(F.col(col)))


def vectorized_udf(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: DataType | str,
                   out: str) -> DataFrame:
    """Apply a pandas ``Series -> Series`` function to ``col``."""
    f = F.pandas_udf(fn, return_type)
    return df.withColumn(out, f(F.col(col)))


def sql_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str) -> None:
    """Register ``fn`` under ``name`` for SQL and ``selectExpr``."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """pandas batches in, any number of rows out (``mapInPandas``)."""
    return df.mapInPandas(fn, schema)


def score_partitions(df: DataFrame, load: Callable[[], object],
                     predict: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Load a model once per task (``load``), then append predictions to every
    batch of rows (``predict(model, batch) -> batch``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load()
        for b in batches:
            yield predict(model, b)

    return df.mapInPandas(run, schema)


def grouped_map(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Apply ``fn`` to each group as one pandas frame (``applyInPandas``).
    A group is loaded whole, so keep groups bounded."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def cogrouped_map(left: DataFrame, right: DataFrame, by: Sequence[str],
                  fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to the matching groups of two tables."""
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(fn, schema)


def subtract_group_mean(col: str, out: str, truncate: bool = False) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A per-group function: ``col`` minus the group mean (optionally
    truncated toward zero), for :func:`grouped_map`."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        centered = pdf[col] - pdf[col].mean()
        pdf = pdf.copy()
        pdf[out] = centered.astype("int64") if truncate else centered
        return pdf

    return fn


def following_match_count(df: DataFrame, col: str, order: str | Sequence[str], out: str = "following_matches",
                          n_ranges: int | None = None, segment=None) -> DataFrame:
    """How many later rows (in ``order``) hold the same value of ``col``.

    Written as a skew-safe segmented window (no Python), since counting
    equal values ahead is a window aggregate Spark can express directly."""
    return later_in_group(df, col, order, out, n_ranges, segment)

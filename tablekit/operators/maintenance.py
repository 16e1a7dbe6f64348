"""Table upkeep: row updates, upserts and deletes, partition overwrite,
small-file compaction and size-based repartitioning.

These take a table (a DataFrame or a folder) and return or write its next
state. They add no transaction log and promise no isolation: a new state is
written to a new folder, so
a failed job never leaves a half-written table behind.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` holds; other rows and
    columns are unchanged. One projection, no shuffle. A null condition
    leaves the row as it is."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            (F.when(cond, assignments[c]).otherwise(F.col(c))).cast(df.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``: matched rows take ``update_cols``
    from the source, unmatched source rows are inserted whole, other target
    rows stay. Applying the same source twice gives the same table.

    Raises :class:`DuplicateKeyError` when the source repeats a key (checked
    with one aggregation over the source only).
    """
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dict(dup[0].asDict())}")
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    t = target.select("*", F.lit(True).alias("_in_t"))
    cond = None
    for k in keys:
        c = t[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    only_s = F.col("_in_t").isNull()
    out = []
    for c in target.columns:
        if c in update_cols:
            v = F.when(matched | only_s, F.col(f"_s_{c}")).otherwise(F.col(c))
        else:
            v = F.when(only_s, F.col(f"_s_{c}")).otherwise(F.col(c))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def delete_where(df: DataFrame, condition: Column | None = None, keys: DataFrame | None = None,
                 on: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete rows by predicate (a null predicate keeps the row) or by a key
    set: rows whose ``on`` columns match a row of ``keys`` are deleted
    (``left_semi``), the others kept (``left_anti``). To delete rows that
    match *no* key (orphans), swap the two results.
    Returns ``(kept, deleted)``."""
    if keys is not None:
        on = list(on or keys.columns)
        return df.join(keys, on, "left_anti"), df.join(keys, on, "left_semi")
    cond = F.coalesce(condition, F.lit(False))
    return df.filter(~cond), df.filter(cond)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions of ``path`` present in ``df`` (dynamic
    partition overwrite); every other partition is left untouched. Rows are
    grouped by partition with Spark's ``rebalance``: one file per ordinary
    partition, while adaptive execution splits a very large one across tasks."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*by)
        .save(path)
    )


def table_size_bytes(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Total size of the table's data files, from the one file listing Spark
    makes to plan a scan (no data is read)."""
    plan = spark.read.format(fmt).load(path)._jdf.queryExecution().analyzed()
    return int(plan.stats().sizeInBytes())


def partitions_for_size(total_bytes: int, target_bytes: int) -> int:
    """``max(1, ceil(total / target))``."""
    return max(1, math.ceil(total_bytes / target_bytes))


def repartition_by_size(spark: SparkSession, src: str, dst: str, target_bytes: int,
                        fmt: str = "parquet") -> int:
    """Rewrite the table at ``src`` into ``dst`` with one output file per
    ``target_bytes`` of input (at least one). Returns the file count.

    ``repartition(n)`` shuffles round-robin, so output files come out of
    equal size whatever the input layout.
    """
    n = partitions_for_size(table_size_bytes(spark, src, fmt), target_bytes)
    spark.read.format(fmt).load(src).repartition(n).write.mode("errorifexists").format(fmt).save(dst)
    return n


def compact_partition(spark: SparkSession, src: str, dst: str, fmt: str = "parquet", files: int = 1) -> int:
    """Copy one folder of many small files to the new folder ``dst`` as ``files`` files.

    The source is left as it is: readers move to ``dst`` once this returns.
    Returns the row count, which is checked against the source. Archives that
    grow batch by batch compact themselves (:mod:`tablekit.operators.archive`).
    """
    rows = spark.read.format(fmt).load(src)
    expected = rows.count()
    rows.repartition(files).write.mode("errorifexists").format(fmt).save(dst)
    written = spark.read.format(fmt).schema(rows.schema).load(dst).count()
    if written != expected:
        raise RuntimeError(f"{dst} holds {written} rows, expected {expected}")
    return written

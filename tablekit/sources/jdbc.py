"""Relational databases over JDBC.

Reads are split into parallel ranges of a numeric column, so a large table
is fetched by many tasks instead of one connection; writes either append or
truncate-and-overwrite (keeping the table's definition, grants and indexes).
A JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = False,
               properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append, or (``mode="overwrite", truncate=True``) empty the table and refill it."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", str(truncate).lower())
        .option("batchsize", batch_size)
        .options(**dict(properties or {}))
        .mode(mode)
        .save()
    )


def jdbc_bounds(spark: SparkSession, url: str, query: str, column: str,
                properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest ``column`` of a query, for splitting a read."""
    row = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q")
        .options(**dict(properties or {}))
        .load()
        .first()
    )
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_read(spark: SparkSession, url: str, table_or_query: str, column: str | None = None,
              num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table or a query (text starting with ``select``).

    With ``column`` the read is split into ``num_partitions`` ranges between
    ``lower`` and ``upper`` (found with :func:`jdbc_bounds` when not given);
    rows outside the bounds still land in the first or last range.
    """
    is_query = table_or_query.lstrip().lower().startswith("select")
    source = f"({table_or_query}) q" if is_query else table_or_query
    r = spark.read.format("jdbc").option("url", url).option("dbtable", source).options(**dict(properties or {}))
    if column:
        if lower is None or upper is None:
            lower, upper = jdbc_bounds(spark, url, table_or_query if is_query else f"SELECT * FROM {table_or_query}",
                                       column, properties)
        r = (
            r.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper + 1)
            .option("numPartitions", num_partitions)
        )
    return r.load()


def database_round_trip(df: DataFrame, url: str, table: str, split_column: str, where: str | None = None,
                        num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace a table's contents with ``df`` (truncate and overwrite), then read
    it back, optionally filtered by ``where``, in parallel ranges of ``split_column``."""
    jdbc_write(df, url, table, mode="overwrite", truncate=True, properties=properties)
    query = f"SELECT * FROM {table}" + (f" WHERE {where}" if where else "")
    return jdbc_read(df.sparkSession, url, query, split_column, num_partitions, properties=properties)

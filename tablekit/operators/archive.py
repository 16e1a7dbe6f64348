"""Hour-partitioned archives that grow batch by batch.

An archive folder holds two tables, both partitioned by hour. ``landed`` keeps
every batch as it came. ``hourly`` has each closed hour as one file; it is
written anew from ``landed`` whenever an hour closes or late rows arrive for
it. Open hours are read from ``landed``. All writes are Spark's dynamic
partition overwrites, so a batch that is replayed after a crash replaces its own
output and goes on from there. A small third table, ``open``, says after each
batch which hours are still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.session import cut_lineage
from tablekit.streaming.sinks import read_changelog, write_batch

HOUR_COLUMNS = ["year", "month", "day", "hour"]
_OPEN = StructType().add("year", "integer").add("month", "integer").add("day", "integer").add("hour", "integer").add("newest", "timestamp").add("closed_before", "boolean")


def _folder(hour: tuple) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(HOUR_COLUMNS, hour))


def _landed(spark: SparkSession, root: str, schema: StructType, hours: list[tuple]) -> DataFrame:
    """The landed rows of some hours; only their folders are listed."""
    if not hours:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("batch_id", "long")).option("basePath", f"{root}/landed")
    return rows.parquet(*[f"{root}/landed/{_folder(hour)}" for hour in hours]).select(*schema.names)


def _state(spark: SparkSession, root: str, before: int | None = None) -> tuple[list[tuple], dt.datetime | None, bool]:
    """Open hours, newest time and whether any hour is closed, after the last batch (``before`` one)."""
    log = read_changelog(spark, f"{root}/open", schema=_OPEN)
    log = log if before is None else log.where(F.col("batch_id") < before)
    last = log.agg(F.max("batch_id")).first()[0]
    rows = log.where(F.col("batch_id") == F.lit(last)).select("*", F.unix_micros("newest").alias("micros")).collect()
    newest = dt.datetime.fromtimestamp(rows[0].micros / 1_000_000, dt.timezone.utc) if rows else None
    return [tuple(r[c] for c in HOUR_COLUMNS) for r in rows if r.year is not None], newest, any(r.closed_before for r in rows)


def add_batch(batch: DataFrame, batch_id: int, root: str, time_col: str, grace_minutes: int = 5) -> int:
    """Add rows with the columns ``year, month, day, hour`` (UTC, of ``time_col``)
    to the archive; returns how many closed hours were written.

    Batch ids rise; a batch may be added again. An hour is closed once the
    newest time of the whole archive is more than ``grace_minutes`` past its
    end. An hour takes one landed file, but a very large one is split across tasks.
    """
    spark = batch.sparkSession
    batch.persist()
    try:
        landed = batch.hint("rebalance", *HOUR_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_COLUMNS, "batch_id").parquet(f"{root}/landed")
        touched = batch.groupBy(*HOUR_COLUMNS).agg(F.max(F.unix_micros(time_col)).alias("newest")).collect()
    finally:
        batch.unpersist()
    still_open, newest, closed_before = _state(spark, root, batch_id)
    times = [dt.datetime.fromtimestamp(r.newest / 1_000_000, dt.timezone.utc) for r in touched] + [newest] * (newest is not None)
    if not times:
        return 0
    newest = max(times)
    hours = sorted({*still_open, *(tuple(r[c] for c in HOUR_COLUMNS) for r in touched)})
    ended = lambda hour: dt.datetime(*hour, tzinfo=dt.timezone.utc) + dt.timedelta(hours=1, minutes=grace_minutes) < newest
    closed = [hour for hour in hours if ended(hour)]
    if closed:
        rows = _landed(spark, root, batch.schema, closed)
        staged = cut_lineage(rows.repartition(*HOUR_COLUMNS))
        if staged.count() != (expected := rows.count()):
            raise RuntimeError(f"{root}: the closed hours have {expected} landed rows, but not as many were staged")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_COLUMNS).parquet(f"{root}/hourly")
    left = [hour for hour in hours if hour not in set(closed)] or [(None,) * 4]
    done = closed_before or bool(closed)
    write_batch(spark.createDataFrame([(*hour, newest, done) for hour in left], _OPEN), batch_id, f"{root}/open")
    return len(closed)


def read_archive(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every row once. ``schema`` is that of the batches."""
    still_open, _, any_closed = _state(spark, root)
    rows = _landed(spark, root, schema, still_open)
    if any_closed:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{root}/hourly").select(*schema.names))
    return rows

"""Streaming sinks and query running.

Aggregations emitted in ``update`` mode are stored as *changelogs*: each
micro-batch appends the keys it changed, with their current values and its
``batch_id``. Readers keep the row with the highest ``batch_id`` per key.
Every batch is written to its own ``batch_id=N`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces itself
instead of adding duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablekit.session import path_exists


def _trigger(writer: DataStreamWriter, trigger: Mapping | None) -> DataStreamWriter:
    if not trigger:
        return writer.trigger(availableNow=True)
    return writer.trigger(**trigger)


def run_query(writer: DataStreamWriter, checkpoint: str, trigger: Mapping | None = None,
              wait: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"processingTime": "20 seconds"}``);
    by default the query processes what is available and stops."""
    q = _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    if wait and not trigger:
        q.awaitTermination()
    return q


# Timestamps in JSON documents keep microseconds and the UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``<path>/batch_id=<id>``, replacing a replay."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(f"{row[0]}\n", end="")


def changelog_writer(path: str, fmt: str = "parquet", echo: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's changed rows with its
    ``batch_id``; with ``echo`` every changed row is also printed, as JSON, by
    the task that holds it, so no rows pass through the driver."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not echo:
            write_batch(batch, batch_id, path, fmt)
            return
        batch.persist()
        try:
            write_batch(batch, batch_id, path, fmt)
            batch.select(F.to_json(F.struct("*"))).foreachPartition(_print_rows)
        finally:
            batch.unpersist()

    return write


def jdbc_changelog_writer(url: str, table: str, properties: Mapping[str, str] | None = None
                          ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's changed rows with its
    ``batch_id`` to a database table. Readers take the highest ``batch_id``
    per key, which also absorbs a replayed batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.jdbc(
            url, table, mode="append", properties=dict(properties or {})
        )

    return write


def read_changelog(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """All batches of a changelog with their ``batch_id``. Given the rows'
    ``schema``, a stream that has written no batch yet gives an empty table."""
    r = spark.read.format(fmt).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        schema = StructType([*schema.fields]).add("batch_id", "long")
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        r = r.schema(schema)
    return r.load(path)


def latest_per_key(log: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The latest row per key of a changelog (null keys form their own key).

    One grouped ``max_by``: partial aggregation keeps a key with many
    updates cheap."""
    values = [c for c in log.columns if c not in keys and c != order]
    latest = F.max_by(F.struct(*values), F.col(order))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def fan_out(df: DataFrame, sinks: Mapping[str, Callable[[DataStreamWriter], DataStreamWriter]],
            checkpoint_root: str, output_mode: str = "append", trigger: Mapping | None = None,
            wait: bool = True) -> list[StreamingQuery]:
    """Send one stream to several sinks: one query (and checkpoint) per sink,
    each configured by a function of its ``DataStreamWriter``."""
    queries = []
    for name, configure in sinks.items():
        w = configure(df.writeStream.outputMode(output_mode).queryName(name))
        queries.append(run_query(w, f"{checkpoint_root}/{name}", trigger, wait=False))
    if wait and not trigger:
        for q in queries:
            q.awaitTermination()
    return queries


def console(rows: int = 20) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Sink configurator printing each batch to the console."""
    return lambda w: w.format("console").option("numRows", rows).option("truncate", False)


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataStreamWriter], DataStreamWriter]:
    return lambda w: w.foreachBatch(fn)


def kafka_sink(servers: str, topic: str) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Sink configurator for a Kafka topic (rows need ``key`` and ``value``)."""
    return lambda w: w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)


def files(path: str, fmt: str = "json", **opts) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Sink configurator appending files (exactly once through the sink's log)."""
    return lambda w: w.format(fmt).options(**opts).option("path", path)


def read_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """What a file sink has written; an empty table if that is nothing yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The last batch of a snapshot log (complete-mode output written per batch)."""
    log = read_changelog(spark, path, fmt, schema)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")

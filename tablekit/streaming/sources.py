"""Streaming sources.

File-based sources pick up new files in modification order, optionally a
bounded number per trigger. Message-bus sources (Kafka, Kinesis) and sockets
are built here as well; they need their connector on the classpath or a live
endpoint, and only the reader options are assembled until a query starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Stream the files of table ``name`` landing in ``folder``: ``<name>.<fmt>``
    and later arrivals named ``<name>-<anything>.<fmt>``.

    The schema is taken from the files already there (footer metadata only);
    new files are picked up in modification order.
    """
    pattern = f"{name}{{,-*}}.{fmt}"
    schema = spark.read.format(fmt).load(f"{folder.rstrip('/')}/{pattern}").schema
    r = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder)


def stream_file_source(spark: SparkSession, path: str, fmt: str, schema=None, max_files_per_trigger: int | None = None,
                       **opts) -> DataFrame:
    """CSV, JSON, text or Parquet files as they land in ``path``.

    ``schema`` is required for every format but ``text`` (streams never
    infer); ``max_files_per_trigger`` bounds each micro-batch. Files are
    taken oldest first by modification time.
    """
    r = spark.readStream.format(fmt).options(**opts).option("latestFirst", "false")
    if schema is not None:
        r = r.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def stream_kafka_source(spark: SparkSession, servers: str, topics: str | Sequence[str],
                        starting_offsets: str = "earliest", **opts) -> DataFrame:
    """Subscribe to Kafka topics; yields ``value`` and ``timestamp`` (plus
    key, topic, partition, offset). Needs the spark-sql-kafka connector."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", subscribe)
        .option("startingOffsets", starting_offsets)
        .options(**opts)
        .load()
        .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", "topic", "partition",
                    "offset", "timestamp")
    )


def kafka_batch_read(spark: SparkSession, servers: str, topic: str, starting_offsets: str,
                     ending_offsets: str) -> DataFrame:
    """Bounded read of a topic between per-partition offsets (JSON offset
    specs, end exclusive), values as strings. Needs the Kafka connector."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .selectExpr("partition", "offset", "timestamp", "CAST(value AS STRING) AS value")
    )


def stream_socket_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines over TCP (for demos; it offers no replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_kinesis_source(spark: SparkSession, stream: str, region: str, position: str = "TRIM_HORIZON",
                          fmt: str = "kinesis") -> DataFrame:
    """Records of a Kinesis stream from ``position``; needs a Kinesis connector
    registered under ``fmt``."""
    return (
        spark.readStream.format(fmt)
        .option("streamName", stream)
        .option("region", region)
        .option("initialPosition", position)
        .load()
    )

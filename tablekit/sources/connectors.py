"""Readers and writers for external stores that need a connector or a
service: object stores, Cassandra, Delta tables, MongoDB and DynamoDB.

Each function only assembles Spark's reader or writer options; it fails at
run time, with Spark's own message, when the connector is not installed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def object_store_options(spark: SparkSession, endpoint: str | None = None, role_arn: str | None = None,
                         bucket: str | None = None) -> None:
    """Point ``s3a://`` paths at an endpoint and, optionally, a role per bucket.
    Credentials come from the environment's provider chain, never from code."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    prefix = f"fs.s3a.bucket.{bucket}." if bucket else "fs.s3a."
    if endpoint:
        conf.set(prefix + "endpoint", endpoint)
    if role_arn:
        conf.set(prefix + "assumed.role.arn", role_arn)
        conf.set(prefix + "aws.credentials.provider", "org.apache.hadoop.fs.s3a.auth.AssumedRoleCredentialProvider")


def cassandra_read(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    return spark.read.format("org.apache.spark.sql.cassandra").options(keyspace=keyspace, table=table).load()


def cassandra_export(spark: SparkSession, keyspace: str, table: str, path: str) -> None:
    """Copy a Cassandra table to snappy-compressed ORC files."""
    cassandra_read(spark, keyspace, table).write.mode("errorifexists").option("compression", "snappy").orc(path)


def delta_read(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    r = spark.read.format("delta")
    if version is not None:
        r = r.option("versionAsOf", version)
    return r.load(path)


def delta_write(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.format("delta").mode(mode).save(path)


def delta_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.sql(f"DESCRIBE HISTORY delta.`{path}`")


def mongo_batch_writer(uri: str, database: str, collection: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch, with its ``batch_id``,
    to a MongoDB collection."""
    from pyspark.sql import functions as F

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.format("mongodb")
            .option("connection.uri", uri)
            .option("database", database)
            .option("collection", collection)
            .mode("append")
            .save()
        )

    return write


def keyvalue_batch_writer(table: str, key: str, options: Mapping[str, str] | None = None,
                          fmt: str = "dynamodb") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function putting each batch's rows into a key-value
    table under ``key`` (a put replaces the earlier value of that key)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).option("tableName", table).option("keyColumn", key).options(
            **dict(options or {})).mode("append").save()

    return write

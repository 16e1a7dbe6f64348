"""Streaming and archiving jobs over the access-log record stream.

The record stream is read from its earliest position in arrival order and
parsed as in :mod:`tablekit.plans.logs`; unparsable records go to a
quarantine output. Windowed counts run as stateful aggregations in
``update`` mode and are stored as changelogs keyed by window, so a late row
updates its own window and readers see each window once, with its final
count.

Late rows are never dropped by default (no watermark): state then grows with
the number of (page, minute) windows seen. ``allowed_lateness`` sets a
watermark to bound state when a deployment can name its worst lateness.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.logs import parse_log_records
from tablekit.functions.times import format_utc, utc_hour_fields
from tablekit.operators import archive
from tablekit.operators.maintenance import repartition_by_size
from tablekit.plans.logs import ACCESS_LOG_PARSE_SQL, parsed_logs
from tablekit.session import work_path
from tablekit.sources.tables import table_path
from tablekit.streaming.aggregates import tumbling_counts
from tablekit.streaming.sinks import changelog_writer, fan_out, files, foreach_batch, latest_per_key, read_changelog, read_files
from tablekit.streaming.sources import table_stream

ARCHIVE_COLUMNS = ["sequence_number", "ip_address", "time_stamp", "page", "status_code", "bytes_transferred"]

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

ACCESS_LOG_TUMBLING_COUNTS_SQL = f"""
SELECT page, date_trunc('minute', time_stamp) AS window_start,
       date_trunc('minute', time_stamp) + INTERVAL 1 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS n_requests
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY 1, 2, 3
"""

ACCESS_LOG_ERROR_MONITOR_SQL = f"""
SELECT strftime(date_trunc('minute', time_stamp), '%Y-%m-%d %H:%M:%S') || page AS ddb_partition, page,
       date_trunc('minute', time_stamp) AS occurrence_start_time, CAST(count(*) AS BIGINT) AS occurrence_count
FROM ({ACCESS_LOG_PARSE_SQL}) WHERE status_code >= 500 GROUP BY 1, 2, 3
"""

ACCESS_LOG_KEYWORD_FILTER_SQL = """
SELECT sequence_number, arrival_ts, data FROM log_records WHERE contains(data, 'POST')
"""

ACCESS_LOG_HOURLY_ARCHIVE_SQL = f"""
SELECT sequence_number, ip_address, time_stamp, page, status_code, bytes_transferred,
       CAST(year(time_stamp) AS INTEGER) AS year, CAST(month(time_stamp) AS INTEGER) AS month,
       CAST(day(time_stamp) AS INTEGER) AS day, CAST(hour(time_stamp) AS INTEGER) AS hour
FROM ({ACCESS_LOG_PARSE_SQL})
"""

ACCESS_LOG_STREAM_COMPACTION_SQL = ACCESS_LOG_HOURLY_ARCHIVE_SQL

LOG_ARCHIVE_REPARTITION_BY_SIZE_SQL = "SELECT sequence_number, shard_id, arrival_ts, data FROM log_records"


# ---------------------------------------------------------------------------
# Windowed counts
# ---------------------------------------------------------------------------


def parsed_log_stream(spark: SparkSession, data_dir: str, keep=("sequence_number",)) -> DataFrame:
    """The record stream from its earliest file, parsed; ``parse_ok`` flags quarantined rows."""
    return parse_log_records(table_stream(spark, data_dir, "log_records"), list(keep))


def minute_counts(parsed: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Rows per page and one-minute tumbling window of ``time_stamp``."""
    return tumbling_counts(parsed, "time_stamp", ["page"], "1 minute", allowed_lateness)


def run_tumbling_counts(spark: SparkSession, data_dir: str, out_root: str, allowed_lateness: str | None = None,
                        trigger=None) -> str:
    """Windowed request counts per page, appended as a changelog; returns its path."""
    parsed = parsed_log_stream(spark, data_dir).filter("parse_ok")
    counts = minute_counts(parsed, allowed_lateness)
    log = f"{out_root}/changelog"
    fan_out(counts, {"page_minute_counts": foreach_batch(changelog_writer(log))}, f"{out_root}/checkpoints",
            "update", trigger)
    return log


def access_log_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per page per one-minute window, every status, late rows in their own window."""
    log = run_tumbling_counts(spark, data_dir, work_path(spark, "access_log_tumbling_counts"))
    schema = minute_counts(parsed_log_stream(spark, data_dir)).schema
    latest = latest_per_key(read_changelog(spark, log, schema=schema), ["page", "window_start", "window_end"])
    return latest.select("page", "window_start", "window_end", F.col("n").alias("n_requests"))


def error_counts(errors: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Rows per page and minute under the row key of the key-value table."""
    return minute_counts(errors, allowed_lateness).select(
        F.concat(format_utc(F.col("window_start"), "yyyy-MM-dd HH:mm:ss"), F.col("page")).alias("ddb_partition"),
        "page", F.col("window_start").alias("occurrence_start_time"), F.col("n").alias("occurrence_count"),
    )


def run_error_monitor(spark: SparkSession, data_dir: str, out_root: str, allowed_lateness: str | None = None,
                      trigger=None) -> tuple[str, str]:
    """Server errors (status 500 and above) per page per minute, keyed by
    ``ddb_partition`` (window start as ``yyyy-MM-dd HH:mm:ss`` in UTC followed
    by the page) and written to a key-value table whose latest value per key
    replaces earlier partial counts. Unparsable records are quarantined by a
    second query on the same stream. Returns (table path, quarantine path)."""
    parsed = parsed_log_stream(spark, data_dir)
    errors = parsed.filter(F.col("parse_ok") & (F.col("status_code") >= 500))
    counts = error_counts(errors, allowed_lateness)
    table = f"{out_root}/kv_table"
    quarantine = f"{out_root}/quarantine"
    fan_out(counts, {"error_counts": foreach_batch(changelog_writer(table))}, f"{out_root}/checkpoints", "update",
            trigger)
    bad = parsed.filter(~F.col("parse_ok")).select("sequence_number", "data")
    fan_out(bad, {"log_quarantine": files(quarantine, "parquet")}, f"{out_root}/checkpoints", "append", trigger)
    return table, quarantine


def access_log_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value table of server errors per page per minute."""
    table, _ = run_error_monitor(spark, data_dir, work_path(spark, "access_log_error_monitor"))
    schema = error_counts(parsed_log_stream(spark, data_dir)).schema
    latest = latest_per_key(read_changelog(spark, table, schema=schema), ["ddb_partition"])
    return latest.select("ddb_partition", "page", "occurrence_start_time", "occurrence_count")


def access_log_keyword_filter(spark: SparkSession, data_dir: str, word: str = "POST") -> DataFrame:
    """Raw records whose data contains ``word`` (case-sensitive), appended to a
    file sink with a checkpoint and read back."""
    root = work_path(spark, "access_log_keyword_filter")
    stream = table_stream(spark, data_dir, "log_records")
    hits = stream.filter(F.coalesce(F.col("data").contains(word), F.lit(False))).select(
        "sequence_number", "arrival_ts", "data"
    )
    fan_out(hits, {"keyword_hits": files(f"{root}/hits", "parquet")}, f"{root}/checkpoints", "append")
    return read_files(spark, f"{root}/hits", hits.schema)


# ---------------------------------------------------------------------------
# Hourly archive
# ---------------------------------------------------------------------------


def archive_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows with their UTC ``year, month, day, hour`` partition columns."""
    spark = parsed.sparkSession
    return parsed.select(*ARCHIVE_COLUMNS, *utc_hour_fields(F.col("time_stamp"), spark))


def access_log_hourly_archive(spark: SparkSession, data_dir: str, grace_minutes: int = 5) -> DataFrame:
    """Land parsed rows and keep every closed hour (past by more than the
    grace when the newest row was logged) as one file in its
    ``year/month/day/hour`` folder; returns the archive read back."""
    root = work_path(spark, "access_log_hourly_archive")
    rows = archive_rows(parsed_logs(spark, data_dir))
    archive.add_batch(rows, 0, root, "time_stamp", grace_minutes)
    return archive.read_archive(spark, root, rows.schema)


def run_archive_stream(spark: SparkSession, data_dir: str, root: str, grace_minutes: int = 5, trigger=None) -> DataFrame:
    """Stream parsed rows into the archive, compact closed hours from within
    the running stream, and return the archive read back.

    Batches are landed through ``foreachBatch`` (not the file sink), so no
    sink metadata log tracks the folders, and a batch that is replayed after a
    restart replaces itself."""
    parsed = archive_rows(parsed_log_stream(spark, data_dir).filter("parse_ok"))
    land = foreach_batch(lambda batch, batch_id: archive.add_batch(batch, batch_id, root, "time_stamp", grace_minutes))
    fan_out(parsed, {"hourly_archive": land}, f"{root}/_checkpoints", "append", trigger)
    return archive.read_archive(spark, root, parsed.schema)


def access_log_stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed hourly archive read back after the stream consumed the table."""
    return run_archive_stream(spark, data_dir, work_path(spark, "access_log_stream_compaction"))


def log_archive_repartition_by_size(spark: SparkSession, data_dir: str, target_bytes: int = 4 * 1024 * 1024) -> DataFrame:
    """Rewrite ``log_records`` with one file per ``target_bytes`` of input and
    return the rewritten table."""
    dst = work_path(spark, "log_records_resized")
    repartition_by_size(spark, table_path(data_dir, "log_records"), dst, target_bytes)
    return spark.read.parquet(dst).select("sequence_number", "shard_id", "arrival_ts", "data")

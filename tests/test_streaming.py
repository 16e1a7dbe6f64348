"""Streams: several files at one per trigger, a restart from the checkpoint,
and a late row that still lands in its own window."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

from pyspark.sql import functions as F

from tablekit.plans import log_streams, payments
from tablekit.streaming.sinks import changelog_writer, latest_per_key, read_changelog
from tests.oracle import duck_rows


def write_file(folder: str, name: str, text: str, mtime: float) -> None:
    p = pathlib.Path(folder) / name
    p.write_text(text)
    os.utime(p, (mtime, mtime))


def test_payment_folder_stream_restarts_without_reprocessing(spark, scratch):
    landing, out_root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    # Made-up payment lines for the test.
    write_file(landing, "a.csv", "ann lee,bob ray,1234.5\nbad line\n\n\"Doe, J\",cy,2\n", 1_000_000)
    write_file(landing, "b.csv", "x,y,3.005\n", 1_000_100)
    out = payments.run_payment_folder_stream(spark, landing, out_root, max_files_per_trigger=1)
    first = spark.read.option("header", True).option("escape", '"').option("nullValue", "\\N").csv(out)
    assert first.select("batch_id").distinct().count() == 2
    write_file(landing, "c.csv", "p,q,-7\n", 1_000_200)
    payments.run_payment_folder_stream(spark, landing, out_root, max_files_per_trigger=1)
    rows = spark.read.option("header", True).option("escape", '"').option("nullValue", "\\N").csv(out)
    got = sorted((r["file_name"], int(r["line_no"]), r["sender"], r["amount"], r["corrupt_record"]) for r in rows.collect())
    assert got == [
        ("a.csv", 1, "Ann Lee", "1,234.50", None),
        ("a.csv", 2, None, None, "bad line"),
        ("a.csv", 4, "Doe, J", "2.00", None),
        ("b.csv", 1, "X", "3.01", None),
        ("c.csv", 1, "P", "-7.00", None),
    ]


def land_records(spark, scratch, landing, name, rows):
    df = spark.createDataFrame(rows, "sequence_number string, shard_id string, arrival_ts timestamp, data string")
    staged = f"{scratch}/staged_{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(f"{staged}/{part}", f"{landing}/{name}")


def log_line(ts, page, status=200):
    # A made-up access-log record for the test.
    return ('{"message": "10.0.0.1 - - [%s +0000] \\"GET /%s HTTP/1.1\\" %d 10 \\"-\\" \\"t\\""}'
            % (ts.strftime("%d/%b/%Y:%H:%M:%S"), page, status))


def test_windowed_counts_restart_and_count_a_late_row(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    t0 = dt.datetime(2026, 3, 2, 10, 0, 5)
    land_records(spark, scratch, landing, "log_records.parquet",
                 [("1", "s", t0, log_line(t0, "a")), ("2", "s", t0, log_line(t0 + dt.timedelta(minutes=1), "a"))])
    log_streams.run_tumbling_counts(spark, landing, root)
    # A row for the first minute arrives two hours late in a new file; the
    # restarted query reads only that file and updates the old window.
    late = t0 + dt.timedelta(hours=2)
    land_records(spark, scratch, landing, "log_records-2.parquet",
                 [("3", "s", late, log_line(t0 + dt.timedelta(seconds=20), "a"))])
    log_streams.run_tumbling_counts(spark, landing, root)
    log = read_changelog(spark, f"{root}/changelog")
    assert log.select("batch_id").distinct().count() == 2
    latest = latest_per_key(log, ["page", "window_start", "window_end"])
    got = {(r["window_start"], r["n"]) for r in latest.collect()}
    assert got == {(dt.datetime(2026, 3, 2, 10, 0), 2), (dt.datetime(2026, 3, 2, 10, 1), 1)}


def test_changelog_replay_replaces_its_batch(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write = changelog_writer(f"{scratch}/log")
    write(rows, 0)
    write(rows.withColumn("n", F.col("n") + 10), 1)
    write(rows.withColumn("n", F.col("n") + 10), 1)
    log = read_changelog(spark, f"{scratch}/log")
    assert log.count() == 4
    assert sorted(map(tuple, latest_per_key(log, ["k"]).collect())) == [("a", 11), ("b", 12)]


def test_rsvp_counts_restart_without_losing_or_double_counting(spark, scratch, small_dir):
    from tablekit.plans import rsvp

    landing, root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    messages = spark.read.parquet(f"{small_dir}/rsvp_stream.parquet")
    first = messages.filter(F.col("kafka_offset") % 2 == 0)
    second = messages.filter(F.col("kafka_offset") % 2 == 1)
    for name, part in [("rsvp_stream.parquet", first), ("rsvp_stream-2.parquet", second)]:
        staged = f"{scratch}/staged_{name}"
        part.coalesce(1).write.parquet(staged)
        src = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.rename(f"{staged}/{src}", f"{landing}/{name}")
        log = rsvp.run_group_response_counts(spark, landing, root)
    latest = latest_per_key(read_changelog(spark, log), rsvp.GROUP_LOCATION_KEYS)
    expected = rsvp.group_response_counts(rsvp.decode_messages(messages))
    got = sorted(map(tuple, latest.select(*rsvp.GROUP_LOCATION_KEYS, "response_count").collect()), key=str)
    assert got == sorted(map(tuple, expected.collect()), key=str)
    assert read_changelog(spark, log).select("batch_id").distinct().count() == 2


def test_live_attendance_restarts_with_late_and_repeated_messages(spark, scratch, small_dir):
    from tablekit.plans import attendance

    landing, root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    messages = spark.read.parquet(f"{small_dir}/rsvp_stream.parquet")
    # Newer messages first, then all of them again, so that the second file holds late and repeated ones.
    for name, part in [("rsvp_stream.parquet", messages.filter("kafka_offset % 3 = 2")), ("rsvp_stream-2.parquet", messages)]:
        staged = f"{scratch}/staged_{name}"
        part.coalesce(1).write.parquet(staged)
        src = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.rename(f"{staged}/{src}", f"{landing}/{name}")
        events = attendance.run_live_attendance(spark, landing, root)
    _, expected = duck_rows(attendance.RSVP_LIVE_ATTENDANCE_SQL, small_dir)
    assert sorted(map(tuple, attendance.read_attendance(spark, events).collect())) == sorted(expected)
    assert read_changelog(spark, events).select("batch_id").distinct().count() == 2

"""Table upkeep: exactly-once landing, compaction, partition overwrite,
size-based rewrite, updates and deletes."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from tablekit.operators import archive, maintenance


def data_files(folder: str) -> list[pathlib.Path]:
    return [p for p in pathlib.Path(folder).rglob("*.parquet") if not any(part.startswith("_") for part in p.parts)]


def hour_rows(spark, start: int, n: int, hour: int, minute: int = 0):
    time = dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, time, 2026, 3, 2, hour) for i in range(start, start + n)], "id bigint, time timestamp, year int, month int, day int, hour int"
    )


def ids(spark, root: str, schema) -> list[int]:
    return sorted(r.id for r in archive.read_archive(spark, root, schema).collect())


def hour_files(root: str, hour: int) -> int:
    return len(data_files(f"{root}/hourly/year=2026/month=3/day=2/hour={hour}"))


def test_closed_hours_are_one_file_also_after_late_rows_and_replays(spark, scratch):
    root, first = f"{scratch}/archive", hour_rows(spark, 0, 10, 1)
    assert archive.add_batch(first.repartition(3), 0, root, "time") == 0
    assert ids(spark, root, first.schema) == list(range(10)) and hour_files(root, 1) == 0
    second = hour_rows(spark, 10, 5, 1).unionByName(hour_rows(spark, 15, 3, 3, 30))
    for _ in range(2):
        assert archive.add_batch(second, 1, root, "time") == 1
        assert ids(spark, root, first.schema) == list(range(18)) and hour_files(root, 1) == 1
    late = hour_rows(spark, 18, 2, 1).unionByName(hour_rows(spark, 20, 1, 2))
    assert archive.add_batch(late, 2, root, "time") == 2
    assert ids(spark.newSession(), root, first.schema) == list(range(21)) and hour_files(root, 1) == hour_files(root, 2) == 1


def test_a_crash_between_steps_neither_loses_nor_repeats_rows(spark, scratch, monkeypatch):
    root, first = f"{scratch}/archive", hour_rows(spark, 0, 4, 1)
    archive.add_batch(first, 0, root, "time")
    second = hour_rows(spark, 4, 4, 1).unionByName(hour_rows(spark, 8, 2, 3))
    for step in ("_state", "cut_lineage", "write_batch"):
        with monkeypatch.context() as crash:
            crash.setattr(archive, step, lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                archive.add_batch(second, 1, root, "time")
    archive.add_batch(second, 1, root, "time")
    assert ids(spark, root, first.schema) == list(range(10)) and hour_files(root, 1) == 1


def test_an_hour_stays_open_through_its_grace(spark, scratch):
    root, first = f"{scratch}/archive", hour_rows(spark, 0, 2, 3)
    archive.add_batch(first, 0, root, "time")
    assert archive.add_batch(hour_rows(spark, 2, 2, 4, 5), 1, root, "time") == 0
    assert archive.add_batch(hour_rows(spark, 4, 2, 4, 6), 2, root, "time") == 1
    assert ids(spark, root, first.schema) == list(range(6))


def test_empty_archive_and_empty_batch(spark, scratch):
    root, none = f"{scratch}/archive", hour_rows(spark, 0, 2, 3).limit(0)
    assert ids(spark, root, none.schema) == []
    archive.add_batch(none, 0, root, "time")
    assert ids(spark, root, none.schema) == []


def test_overwrite_partitions_replaces_only_present_days(spark, scratch):
    root = f"{scratch}/t"
    old = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d2")], "id int, day string")
    old.write.partitionBy("day").parquet(root)
    maintenance.overwrite_partitions(spark.createDataFrame([(9, "d2")], "id int, day string"), root, ["day"])
    assert sorted(map(tuple, spark.read.parquet(root).select("id", "day").collect())) == [(1, "d1"), (9, "d2")]


def test_repartition_by_size_sets_the_file_count(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h")).write.parquet(src)
    total = maintenance.table_size_bytes(spark, src)
    target = total // 3 + 1
    n = maintenance.repartition_by_size(spark, src, dst, target)
    assert n == 3 and len(data_files(dst)) == 3
    assert maintenance.partitions_for_size(total, total) == 1 and maintenance.partitions_for_size(0, 10) == 1
    assert spark.read.parquet(dst).count() == 200_000


def test_update_where_and_delete_where(spark):
    df = spark.createDataFrame([(1, "CLERK", 100), (2, "BOSS", 900), (3, None, 50)], "id int, job string, sal int")
    up = maintenance.update_where(df, F.col("job") == "CLERK", {"sal": F.col("sal") * 2})
    assert sorted(map(tuple, up.collect())) == [(1, "CLERK", 200), (2, "BOSS", 900), (3, None, 50)]
    kept, deleted = maintenance.delete_where(df, F.col("job") == "BOSS")
    assert sorted(r[0] for r in kept.collect()) == [1, 3] and [r[0] for r in deleted.collect()] == [2]


def test_compaction_of_a_folder_leaves_its_files_alone(spark, scratch):
    folder = f"{scratch}/year=2026/month=3/day=2/hour=1"
    spark.range(10).repartition(3).write.parquet(folder)
    before = sorted(p.name for p in data_files(folder))
    assert len(before) > 1
    assert maintenance.compact_partition(spark, folder, f"{scratch}/compacted") == 10
    assert sorted(p.name for p in data_files(folder)) == before
    assert len(data_files(f"{scratch}/compacted")) == 1
    assert spark.read.parquet(f"{scratch}/compacted").distinct().count() == 10

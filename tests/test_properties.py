"""Properties: segmented (skew-safe) operators agree with plain windows for
any number of range segments, with a hot key and null keys; diffs of a table
with itself are empty; upserts are idempotent."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators import joins, maintenance, quality, windows


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # A third of the rows share one key; some keys are null.
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400))
        rows.append((i, key, ts))
    return spark.createDataFrame(rows, "id bigint, key string, ts timestamp")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.select(k, v).collect()}


SEGMENTS = [("ranges", 1), ("ranges", 3), ("ranges", 8), ("time", 60), ("time", 3600), ("time", 86400)]


def segment_args(mode, value):
    return {"n_ranges": value} if mode == "ranges" else {"segment": windows.time_bucket(F.col("ts"), value)}


@pytest.mark.parametrize("mode,value", SEGMENTS)
def test_positions_match_row_number(spark, events, mode, value):
    got = as_dict(windows.ordered_positions(events, "key", ["ts", "id"], "pos", "size", **segment_args(mode, value)),
                  "id", "pos")
    w = Window.partitionBy("key").orderBy("ts", "id")
    exp = as_dict(events.withColumn("pos", F.row_number().over(w)), "id", "pos")
    assert got == exp


@pytest.mark.parametrize("n", [1, 5])
def test_global_row_number_is_a_permutation_in_order(spark, events, n):
    got = as_dict(windows.global_row_number(events, "id", n_ranges=n), "id", "row_number")
    assert got == {i: i + 1 for i in range(3000)}


@pytest.mark.parametrize("mode,value", SEGMENTS)
def test_sessionize_matches_lag_and_running_sum(spark, events, mode, value):
    args = {"n_ranges": value, "segment_seconds": None} if mode == "ranges" else {"segment_seconds": value}
    got = as_dict(windows.sessionize(events, "key", "ts", "id", 3600, **args), "id", "session_id")
    w = Window.partitionBy("key").orderBy("ts", "id")
    secs = F.unix_seconds("ts")
    prev = F.lag(secs).over(w)
    flagged = events.withColumn("s", F.when(prev.isNull() | (secs - prev > 3600), 1).otherwise(0))
    exp = as_dict(flagged.withColumn("sid", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0))), "id", "sid")
    assert got == exp


@pytest.mark.parametrize("mode,value", SEGMENTS)
def test_asof_join_matches_brute_force(spark, events, mode, value):
    left = events.filter(F.col("id") % 2 == 0)
    right = events.filter(F.col("id") % 2 == 1).withColumnRenamed("id", "rid")
    args = {"n_ranges": value, "segment_width": None} if mode == "ranges" else {"segment_width": value}
    got = as_dict(joins.asof_join(left, right, "key", "ts", "ts", ["rid"], right_order="rid", **args),
                  "id", "right_rid")
    cand = left.alias("l").join(right.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("r.ts") <= F.col("l.ts")), "left")
    best = cand.groupBy("l.id").agg(F.max_by("r.rid", F.struct("r.ts", "r.rid")).alias("rid"))
    exp = as_dict(best, "id", "rid")
    # A null key matches nothing in an equi-join; the as-of join keeps its own nulls together.
    null_ids = {r["id"] for r in left.filter(F.col("key").isNull()).collect()}
    assert {k: v for k, v in got.items() if k not in null_ids} == {k: v for k, v in exp.items() if k not in null_ids}


def test_table_diff_of_a_table_with_itself_is_empty(spark, events):
    assert quality.table_diff(events, events).count() == 0
    assert quality.column_diff(events, events).count() == 0


def test_upsert_twice_is_the_same_and_duplicates_are_rejected(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, name string, loc string")
    source = spark.createDataFrame([(2, "B", "Y"), (3, "c", "z")], "id bigint, name string, loc string")
    once = maintenance.upsert(target, source, ["id"], ["loc"])
    twice = maintenance.upsert(once, source, ["id"], ["loc"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        (1, "a", "x"), (2, "b", "Y"), (3, "c", "z")]
    dup = source.unionByName(source)
    with pytest.raises(maintenance.DuplicateKeyError):
        maintenance.upsert(target, dup, ["id"], ["loc"])


def test_one_table_asof_matches_two_table_asof(spark, events):
    is_left = (F.col("id") % 2 == 0)
    one = joins.asof_join_within(events, is_left, "key", "ts", ["id", "key", "ts"], ["id"], right_order="id")
    two = joins.asof_join(events.filter(is_left), events.filter(~is_left), "key", "ts", "ts", ["id"], right_order="id")
    assert as_dict(one, "id", "right_id") == as_dict(two, "id", "right_id")


def test_results_do_not_depend_on_partition_count(spark, events):
    a = as_dict(windows.later_in_group(events.repartition(1), "key", ["ts", "id"], "later"), "id", "later")
    b = as_dict(windows.later_in_group(events.repartition(13), "key", ["ts", "id"], "later"), "id", "later")
    assert a == b


def test_a_key_that_fills_an_hour_is_split_by_its_size(spark):
    """Made-up events: one key has nine tenths of all rows, most of them within one hour."""
    rows = [(k, "hot" if k % 10 else f"k{k % 7}", dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=k % 3000 if k % 20 else k * 9)) for k in range(8000)]
    events = spark.createDataFrame(rows, "id bigint, key string, ts timestamp")
    sized = windows.sized_segments(events, "key", F.unix_seconds("ts"), most_rows=500)
    largest = sized.groupBy("key", "_segment").count().agg(F.max("count")).first()[0]
    assert largest <= 1100 and events.where("key = 'hot'").count() == 7200
    got = as_dict(windows.sessionize(sized, "key", "ts", "id", 20, segment=F.col("_segment")), "id", "session_id")
    assert got == as_dict(windows.sessionize(events, "key", "ts", "id", 20, segment_seconds=10**9), "id", "session_id")
    later = as_dict(windows.later_in_group(sized, "key", ["ts", "id"], segment=F.col("_segment")), "id", "later_count")
    assert later == as_dict(windows.later_in_group(events, "key", ["ts", "id"], n_ranges=1), "id", "later_count")

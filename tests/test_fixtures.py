"""Golden tests: small inputs with known answers for the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tablekit.operators import cleaning, hierarchy, joins, nested, udfs, windows


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_sessionize_strictly_more_than_gap(spark):
    times = ["13:43", "13:45", "14:43", "14:45", "18:43", "19:43"]
    df = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 1, int(t[:2]), int(t[3:])), i) for i, t in enumerate(times)],
        "user string, ts timestamp, n int",
    )
    got = sorted(rows(windows.sessionize(df, "user", "ts", "n", 1800), "n", "session_id"))
    assert [s for _, s in got] == [1, 1, 2, 2, 3, 4]


def test_sessionize_gap_of_exactly_the_limit_stays_in_session(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 0, 0, 0, 900000), 1), ("a", dt.datetime(2024, 1, 1, 0, 30, 0, 100000), 2),
         (None, dt.datetime(2024, 1, 1), 3), (None, dt.datetime(2024, 1, 2), 4)],
        "k string, ts timestamp, n int",
    )
    got = dict(rows(windows.sessionize(df, "k", "ts", "n", 1800), "n", "session_id"))
    assert got == {1: 1, 2: 1, 3: 1, 4: 2}


def test_percentile_by_rank_and_running_sum(spark):
    prices = [600, 1200, 100, 150, 300, 700, 300, 50]
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(prices)], "n int, price double")
    assert rows(windows.percentile_by_rank(df, "price", None, 0.5)) == [(600.0,)]
    assert rows(windows.percentile_by_rank(df, "price", None, 0.85)) == [(700.0,)]
    run = windows.running_sum(df, "price", "n")
    assert run.agg(F.max("running_sum")).first()[0] == 3400.0


def test_running_sum_ties_share_a_total(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "k int, v double")
    got = sorted(rows(windows.running_sum(df, "v", "k"), "k", "running_sum"))
    assert got == [(1, 15.0), (1, 15.0), (2, 16.0)]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(10, 1, 500), (10, 2, 500), (10, 3, 100), (20, 4, 300)], "d int, e int, sal int")
    got = sorted(rows(windows.top_k_per_group(df, "d", F.col("sal").desc(), 1), "e"))
    assert got == [(1,), (2,), (4,)]


def test_grouped_map_centres_values(spark):
    df = spark.createDataFrame(
        [("red", 1), ("red", 2), ("red", 3), ("red", 6), ("red", 12), ("blue", 3)], "color string, v1 bigint"
    )
    out = udfs.grouped_map(df, ["color"], udfs.subtract_group_mean("v1", "c", truncate=True),
                           "color string, v1 bigint, c bigint")
    # Mean 4.8: -3.8, -2.8, -1.8, 1.2 and 7.2 truncate toward zero.
    assert sorted(rows(out.filter("color = 'red'"), "c")) == [(-3,), (-2,), (-1,), (1,), (7,)]


def test_asof_join_backward_with_equal_times(spark):
    left = spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0), (1, 2, 4.0), (5, 2, 5.0), (0, 3, 6.0)],
                                 "t int, id int, v1 double")
    right = spark.createDataFrame([(1, 1, "x", 1), (2, 2, "y", 1), (2, 2, "z", 2), (9, 1, None, 1)],
                                  "t int, id int, v2 string, seq int")
    out = joins.asof_join(left, right, "id", "t", "t", ["v2", "seq"], right_order="seq", n_ranges=3)
    got = sorted(rows(out, "id", "t", "right_v2"))
    assert got == [(1, 1, "x"), (1, 2, "x"), (1, 3, "x"), (2, 1, None), (2, 5, "z"), (3, 0, None)]


def test_nest_children_sorted_by_leading_field(spark):
    users = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "userId int, firstName string")
    foods = spark.createDataFrame([(1, "soup", 7), (1, "cake", 9), (1, "tea", 3)], "userId int, food string, score int")
    out = nested.nest_children(users, "userId", {"foods": (foods, ["food", "score"], ["score"])})
    assert out.count() == 1
    assert [f["food"] for f in out.first()["foods"]] == ["tea", "soup", "cake"]


def test_trim_initcap_and_snake_case(spark):
    df = spark.createDataFrame([(" HR ", "x")], "`DEPT name` string, `job title` string")
    out = cleaning.snake_case_columns(cleaning.trim_initcap(df, ["DEPT name"]))
    assert out.columns == ["dept_name", "job_title"] and rows(out) == [("Hr", "x")]


def test_hierarchy_paths_leaves_and_json(spark):
    nodes = spark.createDataFrame(
        [(7, "root", 0), (8, "a", 7), (9, "b", 7), (10, "c", 7), (18, "d", 8), (19, "e", 8), (20, "f", 18),
         (30, "orphan", 999)],
        "id bigint, name string, parent bigint",
    )
    paths = {r["id"]: list(r["ancestors"]) for r in hierarchy.ancestor_paths(nodes, "id", "parent").collect()}
    assert paths[20] == [7, 8, 18] and paths[7] == [] and paths[30] == []
    leaves = sorted(r[0] for r in hierarchy.leaf_nodes(nodes, "id", "parent").select("id").collect())
    assert leaves == [9, 10, 19, 20, 30]
    import json

    docs = {r[0]: json.loads(r[1]) for r in hierarchy.tree_to_json(nodes, "id", "parent", ["id", "name"]).collect()}
    assert [c["id"] for c in docs[7]["children"]] == [8, 9, 10]
    assert docs[7]["children"][0]["children"][0]["children"][0]["id"] == 20 and docs[30]["children"] == []


def test_following_match_count(spark):
    values = ["notebook", "notebook", "small phone", "camera", "small phone", "large phone", "camera", "small phone"]
    df = spark.createDataFrame(list(enumerate(values)), "n int, sms string")
    got = [r[0] for r in udfs.following_match_count(df, "sms", "n", n_ranges=3).orderBy("n").select(
        "following_matches").collect()]
    assert got == [1, 0, 2, 1, 1, 0, 0, 0]


def test_json_normalize_keeps_childless_parents(spark):
    df = spark.createDataFrame(
        [("ann", [("math", 2001), ("art", 2003)]), ("bob", [])],
        "name string, docs array<struct<subject:string, year:int>>",
    )
    out = nested.json_normalize(df, "docs", ["name"])
    assert out.columns == ["name", "docs-subject", "docs-year"]
    assert sorted(rows(out), key=str) == sorted([("ann", "math", 2001), ("ann", "art", 2003), ("bob", None, None)], key=str)


def test_flatten_arrays_and_explode(spark):
    df = spark.createDataFrame([("a", [["x", "y"], ["x"]]), ("b", [])], "name string, s array<array<string>>")
    flat = df.select("name", nested.flatten_arrays(F.col("s")).alias("s"))
    assert rows(flat.filter("name = 'a'"), "s") == [(["x", "y", "x"],)]
    assert nested.explode_array(flat, "s").count() == 3
    assert nested.explode_array(flat, "s", outer=True).count() == 4


def test_broadcast_lookup_last_duplicate_wins(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    lookup = spark.createDataFrame([(1, 1, "Basic"), (2, 1, "Premium"), (3, 2, "Gold")], "line int, id int, plan string")
    got = sorted(rows(joins.broadcast_lookup(df, lookup, "id", "plan", order="line"), "id", "plan"))
    assert got == [(1, "Premium"), (2, "Gold"), (3, None)]


def test_distinct_count_after_join_counts_missing_buyer_once(spark):
    facts = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (1, 99), (2, 10)], "product int, user int")
    dim = spark.createDataFrame([(10, "US"), (11, "US"), (12, "")], "id int, location string")
    got = dict(rows(joins.distinct_count_after_join(facts, dim, "user", "id", "product", "location")))
    assert got == {1: 3, 2: 1}

"""Small operators on inputs built in the test, odd rows included."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tablekit.functions import scalars
from tablekit.operators import cleaning, nested, quality, relational, setops, udfs


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "10", "apple"), (2, "x", "pear"), (3, None, "plum")], "id int, n string, name string")
    assert relational.cast_columns(df, {"n": "int"}).select("n").collect()[1][0] is None
    assert [r[0] for r in relational.filter_pattern(df, "name", "p%").select("id").collect()] == [2, 3]
    assert [r[0] for r in relational.filter_pattern(df, "name", "^a", "regex").select("id").collect()] == [1]
    conformed = relational.conform_schema(df, "id bigint, n int, missing string")
    assert conformed.columns == ["id", "n", "missing"] and tuples(conformed)[0] == (1, 10, None)
    label = relational.case_when([(F.col("id") == 1, "one"), (F.col("id") == 2, "two")])
    assert [r[0] for r in df.select(label).collect()] == ["one", "two", None]
    assert relational.project(df, "id", "name", rename={"name": "fruit"}, drop=["id"]).columns == ["fruit"]


def test_quality_counters(spark):
    df = spark.createDataFrame([("a", [1]), ("", []), (" ", None), (None, [2]), ("a", [1])], "s string, arr array<int>")
    assert dict(tuples(quality.count_non_empty(df))) == {"s": 3, "arr": 3}
    assert dict(tuples(quality.null_count(df))) == {"s": 1, "arr": 1}
    assert quality.value_match_count(df, "s", "a").first()[0] == 2
    assert quality.pattern_match_count(df, "s", "^a$").first()[0] == 2
    assert quality.duplicate_count(df, ["s"]).first()[0] == 1
    assert quality.unique_count(df, ["s"]).first()[0] == 3
    assert quality.partition_profile(df).agg(F.sum("rows")).first()[0] == 5


def test_validate_schema_counts_unconvertible_values(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", 5_000_000_000), ("bad", 3), (None, None)], "t string, n bigint")
    got = {r[0]: tuple(r[1:]) for r in quality.validate_schema(df, {"t": ("timestamp", "yyyy-MM-dd HH:mm:ss"),
                                                                     "n": "int"}).collect()}
    assert got == {"t": ("string", "timestamp", False, 1), "n": ("bigint", "int", False, 1)}


def test_regex_cleaning(spark):
    df = spark.createDataFrame([("  a-b ", "##", 1), ("éé", "x--y", 2)], "s string, t string, n int")
    bulk = tuples(cleaning.bulk_regex_replace(df, [("-", "_")], trim=True))
    assert bulk == [("a_b", "##", 1), ("éé", "x__y", 2)]
    scoped = tuples(cleaning.scoped_regex_replace(df, [("-", "")], include=["s"]))
    assert scoped == [("ab", "", 1), ("éé", "x--y", 2)]
    names = spark.createDataFrame([(" The Times  Weekly", "Times"), (None, "x")], "a string, b string")
    assert [r[0] for r in cleaning.remove_column_text(names, "a", "b").select("a").collect()] == ["The   Weekly", None]


def test_every_rule_is_applied_once_per_value(spark):
    rules = [("a", ""), ("b", "-"), ("[0-9]+", "n")]
    texts = [" a- ", "b 12", "ab", "a1b2", "", None, "é", " - "]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, s string, t string")
    cleaned = cleaning.scoped_regex_replace(df, rules, include=["s"])
    assert tuples(cleaned) == list(zip(range(8), ["", "- n", "", "n-n", "", None, "é", ""], [*texts[:7], ""]))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(rules)


def test_canonicalize_and_bands(spark):
    df = spark.createDataFrame([("M",), ("female ",), ("femme",), (None,)], "g string")
    out = df.select(cleaning.canonicalize(F.col("g"), {"Male": ["m"], "Female": ["female "]}, "Other"))
    assert [r[0] for r in out.collect()] == ["Male", "Female", "Other", "Other"]
    amounts = spark.createDataFrame([("$1,200.50",), ("$19.99",), ("",), (None,), ("abc",)], "a string")
    got = amounts.select(cleaning.parse_money(F.col("a")).alias("v")).select(
        "v", cleaning.band_values(F.col("v"), 1000).alias("b")).collect()
    assert [(None if r[0] is None else float(r[0]), r[1]) for r in got] == [
        (1200.5, "High"), (19.99, "Low"), (None, None), (None, None), (None, None)]


def test_merge_similar_and_mapping(spark):
    df = spark.createDataFrame([(1, "3", None, " "), (2, None, None, "q")], "id int, `b-x` string, b_x string, c string")
    merged = tuples(nested.merge_similar_columns(df, keep=["id"]))
    assert merged == [(1, "3", " "), (2, "", "q")]
    mapped = tuples(nested.normalize_to_mapping(df, "t1 | c, b-x,\n\nt2 | nothing", keep=["id"]))
    assert mapped == [(1, "3", None), (2, "q", None)]


def test_flatten_structs_names_and_collisions(spark):
    df = spark.createDataFrame([(1, ("a", ("b",)))], "id int, `s.x` struct<`Full Name`: string, t: struct<u: string>>")
    out = nested.flatten_structs(df, "-", clean_names=True)
    assert out.columns == ["id", "s.x-full_name", "s.x-t-u"]


def test_explode_json_array_and_scalars(spark):
    df = spark.createDataFrame([("[{'a': 1}, {'a': 2}]", [1, 2], {"k": 3})], "j string, arr array<int>, m map<string,int>")
    assert [r[0]["a"] for r in df.select(scalars.explode_json_array(F.col("j"), "struct<a: int>")).collect()] == [1, 2]
    row = df.select(scalars.element(F.col("arr"), 5), scalars.element(F.col("arr"), 0, one_based=False),
                    scalars.map_value(F.col("m"), "nope"), scalars.safe_divide(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (None, 1, None, None)


def test_set_operations(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id int, v string")
    b = spark.createDataFrame([(2, "x")], "id int, v string")
    assert setops.union_tagged(a, b).count() == 4
    assert tuples(setops.except_rows(a, b)) == [(1, None)]
    assert setops.distinct_rows(a).count() == 2


def test_batch_and_cogroup_functions(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "k int, v double")

    def double(batches):
        for b in batches:
            yield b.assign(v=b["v"] * 2)

    assert sorted(r[1] for r in udfs.map_batches(df, double, "k int, v double").collect()) == [4.0, 8.0, 10.0]
    other = spark.createDataFrame([(1, "a"), (3, "c")], "k int, s string")

    def sizes(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        key = left["k"].iloc[0] if len(left) else right["k"].iloc[0]
        return pd.DataFrame({"k": [key], "n_left": [len(left)], "n_right": [len(right)]})

    got = sorted(tuples(udfs.cogrouped_map(df, other, ["k"], sizes, "k int, n_left long, n_right long")))
    assert got == [(1, 2, 1), (2, 1, 0), (3, 0, 1)]
    assert [r[0] for r in udfs.scalar_udf(df, "v", lambda x: x + 1, "double", "w").select("w").collect()] == [3.0, 5.0, 6.0]


def test_organisation_totals_end_in_circles(spark):
    """Made-up staff: 1 leads 2 and 3, 3 leads 4; 5 and 6 lead each other and 7 hangs below them; 8 leads itself."""
    from tablekit.operators.hierarchy import organisation_totals

    rows = [(1, 0, 10), (2, 1, 20), (3, 1, 30), (4, 3, 40), (5, 6, 50), (6, 5, 60), (7, 6, 70), (8, 8, 80), (9, 99, 90), (10, None, None)]
    found = organisation_totals(spark.createDataFrame(rows, "empno long, mgr long, sal int"), "empno", "mgr", "sal")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, 90), (3, 1, 1, 40), (5, 1, 2, 130), (6, 2, 2, 120)]


def test_strict_json_takes_exactly_one_object(spark):
    from tablekit.functions.json import json_object_map, parse_json_object

    good = ['{"a": "1"}', ' {"a": "1"}\n', '{}', '{"a": {"b": 2}}']
    bad = ['{"a": "1"} junk', '{"a": "1"} {}', '{"a": "1"}] x', '{"a": "1"}, {"a": "2"}', '[{"a": "1"}]', "{'a': '1'}", '{"a": "1"', "5", "null", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = df.select(parse_json_object(F.col("t"), "a string").isNotNull(), json_object_map(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True, True)] * len(good) + [(False, False)] * len(bad)


def test_keys_that_differ_in_hyphens_are_merged_but_not_in_case(spark):
    from tablekit.operators.nested import similar_keys_text

    df = spark.createDataFrame([({"b-c": "1", "b_c": "2", "B_c": "3"},), ({"b-c": None},), ({},), (None,)], "m map<string,string>")
    assert [r[0] for r in df.select(similar_keys_text(F.col("m"), "b_c")).collect()] == ["1 | 2", "", "", ""]

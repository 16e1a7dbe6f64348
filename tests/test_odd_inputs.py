"""Inputs that are unusually long, deep or oddly formed; all of them made up."""

import pytest
from pyspark.sql import functions as F

from tablekit.functions.json import python_literal_to_json
from tablekit.functions.text import split_outside_quotes
from tablekit.operators.hierarchy import ancestor_paths
from tablekit.operators.nested import json_text_columns
from tablekit.plans import payments, rsvp
from tablekit.plans.devices import reading_gaps
from tablekit.plans.rsvp import rsvp_json_infer
from tablekit.streaming.sinks import latest_per_key, read_changelog


def test_very_long_quoted_text(spark):
    long = "x" * 1_000_000
    row = spark.createDataFrame([(f"[{{'name': '{long}', 'job': None}}]", '"a,b",' * 20_000)], "literal string, line string").select(
        F.length(python_literal_to_json(F.col("literal"))), F.size(split_outside_quotes(F.substring("line", 1, 6 * 2_000)))
    ).first()
    assert row[0] == len(long) + len('[{"name": "", "job": null}]') and row[1] == 2_001


def test_cycle_in_a_tree_is_an_error(spark):
    nodes = spark.createDataFrame([(1, 0), (2, 1), (3, 4), (4, 3)], "id long, parent long")
    assert {r.id: r.depth for r in ancestor_paths(nodes.where("id < 3"), "id", "parent").collect()} == {1: 0, 2: 1}
    with pytest.raises(ValueError, match="cycle"):
        ancestor_paths(nodes, "id", "parent")


def test_inferred_keys_with_hyphens(spark, tmp_path):
    rows = [(0, 1, '{"venue": {"zip-code": "12"}, "guests": 2}'), (0, 2, "cut {")]
    spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string").write.parquet(f"{tmp_path}/rsvp_stream.parquet")
    found = rsvp_json_infer(spark, str(tmp_path)).collect()
    assert [(r["venue_zip-code"], r.guests) for r in found] == [("12", 2)]


def test_every_payment_has_an_amount_or_is_corrupt(spark):
    amounts = ["12d", "NaN", "Infinity", "1e999", "1e25", "1e60", "-3.005", ".5", "7."]
    lines = spark.createDataFrame([("f", i, f"a,b,{x}") for i, x in enumerate(amounts)], "file_name string, line_no int, line string")
    found = payments.clean_transactions(payments.parse_payment_lines(lines)).orderBy("line_no").collect()
    assert [r.amount is None for r in found] == [r.corrupt_record is not None for r in found] == [True] * 4 + [False] * 5
    assert [found[6].amount, found[7].amount, found[8].amount] == ["-3.01", "0.50", "7.00"]


def test_json_keys_that_differ_in_case_only(spark):
    rows = spark.createDataFrame([(1, '{"Temp": 1, "temp": 2, "At": {"X": 3, "x": 4}}'), (2, '{"temp": 5}')], "id int, j string")
    found = json_text_columns(rows, "j", ["id"]).orderBy("id").collect()
    assert [(r.temp, r.at_x) for r in found] == [("1", "3"), ("5", None)]


def test_reading_gaps_within_a_day_and_over_days(spark):
    seconds = [0, 1800, 3601, 3601, 86399, 86400, 300000]
    rows = [(1, s) for s in seconds] + [(2, 5)]
    found = reading_gaps(spark.createDataFrame(rows, "device_id long, timestamp long"), 1800).collect()
    assert sorted(map(tuple, found)) == [(1, 1800, 3601), (1, 3601, 86399), (1, 86400, 300000)]


def test_two_stores_hold_each_message_once_after_a_restart(spark, small_dir, scratch):
    for _ in range(2):
        details, counts = rsvp.run_two_store_stream(spark, small_dir, scratch)
    n = rsvp.decode_messages(rsvp.rsvp_stream(spark, small_dir)).count()
    assert read_changelog(spark, details).count() == n
    stored = latest_per_key(read_changelog(spark, counts), ["group_id", "response"])
    assert stored.filter("response is not null").agg({"response_count": "sum"}).first()[0] == read_changelog(spark, details).filter("message.response is not null").count()


def test_latest_responses_are_found_in_one_read(spark, tmp_path):
    """Made-up messages: a revision, one delivered twice, a tie, and some without an id, a time or an end."""
    latest = ['{"rsvp_id": 1, "mtime": 9, "response": "no", "guests": 2}', '{"rsvp_id": 2, "mtime": 5, "response": "yes"}', '{"rsvp_id": 2, "mtime": 5, "response": "no", "guests": "x"}',
              '{"rsvp_id": 2, "mtime": 5,  "response": "no"}']
    others = ['{"rsvp_id": 1, "mtime": 8, "response": "yes"}', '{"mtime": 99}', '{"rsvp_id": 1, "mtime": "late"}', '{"rsvp_id": 1, "mtime": 10', "", None]
    spark.createDataFrame([(t,) for t in [*latest, *others, latest[0], latest[1]]], "value string").repartition(3).write.parquet(f"{tmp_path}/rsvp_stream.parquet")
    found = rsvp.rsvp_latest_response(spark, str(tmp_path))
    assert sorted((r.rsvp_id, r.mtime.microsecond, r.response, r.guests) for r in found.collect()) == [("1", 9000, "no", 2), ("2", 5000, "no", None), ("2", 5000, "no", None), ("2", 5000, "yes", None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1

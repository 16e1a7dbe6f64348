"""UTC helpers give the same answer in every session time zone, daylight-saving
gaps included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions.times import format_date, format_utc, utc_date, utc_hour_fields


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Pacific/Chatham"])
def test_utc_fields_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:43:07 UTC on 8 March 2026 is inside the US spring-forward gap when read as local time.
        df = spark.createDataFrame([(1_772_937_787_250_000,)], "us bigint").select(
            F.timestamp_micros("us").alias("ts"))
        row = df.select(
            format_utc(F.col("ts"), "yyyy-MM-dd HH:mm:ss").alias("text"),
            utc_date(F.col("ts")).alias("d"),
            format_date(utc_date(F.col("ts")), "dd/MM/yyyy").alias("label"),
            *utc_hour_fields(F.col("ts")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["text"] == "2026-03-08 02:43:07"
    assert row["d"] == dt.date(2026, 3, 8) and row["label"] == "08/03/2026"
    assert (row["year"], row["month"], row["day"], row["hour"]) == (2026, 3, 8, 2)

"""Readers and writers: round trips keep rows, quarantines keep bad lines."""

from __future__ import annotations

import pathlib

from pyspark.sql import functions as F
from tablekit.functions.text import split_outside_quotes


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_split_outside_quotes_keeps_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("",), ('"x""y",z',)], "line string")
    got = [list(r[0]) for r in df.select(split_outside_quotes(F.col("line"))).collect()]
    assert got == [["a", '"b,c"', "d"], [""], ['"x""y"', "z"]]

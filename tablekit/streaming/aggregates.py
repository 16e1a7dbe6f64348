"""Stateful streaming aggregates.

Counts are kept in Spark's state store and emitted in ``update`` mode, so a
late row updates its own window; pair them with a changelog sink
(:mod:`tablekit.streaming.sinks`) and read the latest value per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str = "1 minute",
                    allowed_lateness: str | None = None, out: str = "n") -> DataFrame:
    """Rows per key and tumbling event-time window of ``size`` (windows are
    aligned to the epoch, so minutes start on the minute). Without
    ``allowed_lateness`` every late row still counts and state is kept per
    window forever; with it, a watermark bounds the state and rows later
    than that are dropped."""
    if allowed_lateness:
        df = df.withWatermark(ts, allowed_lateness)
    return df.groupBy(F.window(ts, size).alias("_w"), *keys).agg(F.count(F.lit(1)).alias(out)).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out
    )


def running_counts(df: DataFrame, keys: Sequence[str], col: str | None = None, out: str = "count") -> DataFrame:
    """Running count per key over the whole stream (rows, or non-null values of
    ``col``); no watermark, so state grows with the number of keys."""
    measure = F.count(col) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(out))

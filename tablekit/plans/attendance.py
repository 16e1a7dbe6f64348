"""Live headcounts per event from the RSVP stream.

An RSVP may be revised, delivered again or arrive late, so answers can't be
counted as they come. One stream keeps the current state of every RSVP and
puts out what each change adds to or takes from its event; a second stream sums
these differences. Both keep their state in Spark's state store, so a batch
costs as much as it changes, and a restart goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablekit.plans.rsvp import _MESSAGES, _x, decode_messages
from tablekit.session import work_path
from tablekit.streaming.sinks import changelog_writer, fan_out, files, foreach_batch, latest_per_key, read_changelog
from tablekit.streaming.sources import table_stream

RSVP_LIVE_ATTENDANCE_SQL = f"""
WITH m AS (
  SELECT {_x('$.rsvp_id')} AS rsvp_id, TRY_CAST({_x('$.mtime')} AS BIGINT) AS mt, {_x('$.event.event_id')} AS event_id,
         {_x('$.response')} AS response, TRY_CAST({_x('$.guests')} AS BIGINT) AS guests
  FROM {_MESSAGES}
), s AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id ORDER BY mt DESC, response DESC NULLS LAST, guests DESC NULLS LAST, event_id DESC NULLS LAST) AS r
  FROM m WHERE rsvp_id IS NOT NULL AND mt IS NOT NULL
)
SELECT event_id, CAST(count_if(response = 'yes') AS BIGINT) AS n_yes, CAST(count_if(response = 'no') AS BIGINT) AS n_no,
       CAST(coalesce(sum(CASE WHEN response = 'yes' THEN 1 + coalesce(guests, 0) END), 0) AS BIGINT) AS n_people
FROM s WHERE r = 1 AND event_id IS NOT NULL GROUP BY event_id
"""

STATE = "mtime long, response string, guests long, event_id string"
CHANGE = "event_id string, states long, yes long, no long, people long"


def _order(state: tuple) -> list[tuple]:
    """States in the order of time, response, guests and event; null is lowest."""
    return [(value is not None, value) for value in state]


def _share(state: tuple, sign: int) -> tuple:
    """What a state adds to its event, or takes from it."""
    _, response, guests, event = state
    yes = response == "yes"
    return event, sign, sign * yes, sign * (response == "no"), sign * yes * (1 + (guests or 0))


def state_changes(key: tuple, batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an RSVP's latest state; put out the shares of the old and the new one if it changed."""
    before = held.get if held.exists else None
    seen = [before] if before else []
    for batch in batches:
        for row in zip(*(batch[c].tolist() for c in ("mtime", "response", "guests", "event_id"))):
            mtime, response, guests, event = (None if value is None or value != value else value for value in row)
            seen.append((int(mtime), response, None if guests is None else int(guests), event))
    latest = max(seen, key=_order)
    if latest != before:
        held.update(latest)
        shares = [share for share in (_share(latest, 1), *([_share(before, -1)] if before else [])) if share[0] is not None]
        if shares:
            yield pd.DataFrame(dict(zip(["event_id", "states", "yes", "no", "people"], map(list, zip(*shares)))))


def run_live_attendance(spark: SparkSession, data_dir: str, out_root: str, trigger=None) -> str:
    """Follow the topic and publish, per micro-batch, the events whose numbers
    changed; returns the changelog's folder. Running it again takes up only
    messages that came since."""
    m = decode_messages(table_stream(spark, data_dir, "rsvp_stream"), keep=())
    states = m.select(
        F.col("m.rsvp_id").alias("rsvp_id"), F.col("m.mtime").try_cast("bigint").alias("mtime"), F.col("m.response").alias("response"),
        F.col("m.guests").try_cast("bigint").alias("guests"), F.col("m.event.event_id").alias("event_id"),
    ).where("rsvp_id IS NOT NULL AND mtime IS NOT NULL")
    changes = states.groupBy("rsvp_id").applyInPandasWithState(state_changes, CHANGE, STATE, "append", GroupStateTimeout.NoTimeout)
    fan_out(changes, {"attendance_changes": files(f"{out_root}/changes", "parquet")}, f"{out_root}/checkpoints", "append", trigger)
    totals = spark.readStream.schema(CHANGE).parquet(f"{out_root}/changes").groupBy("event_id").agg(*[F.sum(c).alias(c) for c in ["states", "yes", "no", "people"]])
    fan_out(totals, {"attendance": foreach_batch(changelog_writer(f"{out_root}/events"))}, f"{out_root}/checkpoints", "update", trigger)
    return f"{out_root}/events"


def read_attendance(spark: SparkSession, events: str) -> DataFrame:
    """The latest numbers of every event that a current RSVP names."""
    kind = spark.createDataFrame([], CHANGE).schema
    latest = latest_per_key(read_changelog(spark, events, schema=kind), ["event_id"]).where("states > 0")
    return latest.select("event_id", F.col("yes").alias("n_yes"), F.col("no").alias("n_no"), F.col("people").alias("n_people"))


def rsvp_live_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who said yes and no per event, each RSVP counted by its latest answer."""
    return read_attendance(spark, run_live_attendance(spark, data_dir, work_path(spark, "live_attendance")))

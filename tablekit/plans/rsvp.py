"""Jobs over event RSVP messages as read from a message topic
(``rsvp_stream``: topic, kafka_partition, kafka_offset, kafka_ts, value).

Messages are JSON; the reading schema takes every leaf as text, so a JSON
number arrives as its literal text. Values that are null, cut off or not a
JSON object are skipped. About 2% of messages are delivered twice and about
5% revise an earlier RSVP; group 900001 holds about a tenth of all messages,
so per-group counts rely on map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.functions import compute_once
from tablekit.functions.json import parse_json_object
from tablekit.operators.aggregates import pivot_counts
from tablekit.operators.nested import flatten_structs, flatten_to_text, project_json_paths
from tablekit.operators.windows import top_k_per_group
from tablekit.session import work_path
from tablekit.sources.files import json_read, text_write
from tablekit.sources.tables import load_table
from tablekit.streaming.aggregates import running_counts
from tablekit.streaming.sinks import (
    changelog_writer,
    fan_out,
    foreach_batch,
    jdbc_changelog_writer,
    kafka_sink,
    latest_per_key,
    read_changelog,
)
from tablekit.streaming.sources import kafka_batch_read, table_stream

# The message layout; every leaf is read as text.
RSVP_MESSAGE_SCHEMA = (
    "venue struct<venue_name: string, lon: string, lat: string, venue_id: string>, "
    "visibility string, response string, guests string, "
    "member struct<member_id: string, photo: string, member_name: string>, "
    "rsvp_id string, mtime string, "
    "event struct<event_name: string, event_id: string, time: string, event_url: string>, "
    "group struct<group_topics: array<struct<urlkey: string, topic_name: string>>, group_city: string, "
    "group_country: string, group_id: string, group_name: string, group_lon: string, group_urlname: string, "
    "group_state: string, group_lat: string>"
)

MESSAGE_FIELDS = ["venue", "visibility", "response", "guests", "member", "rsvp_id", "mtime", "event", "group"]

GROUP_LOCATION_KEYS = ["group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon", "response"]

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

# Messages that are JSON objects, with ``js`` the message text.
_MESSAGES = """(
  SELECT * FROM (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM rsvp_stream
  ) WHERE json_type(js) = 'OBJECT'
)"""


def _x(path: str) -> str:
    return f"json_extract_string(js, '{path}')"


_TOPICS = (
    "CASE WHEN json_type(js, '$.group.group_topics') = 'ARRAY' "
    "THEN array_to_string(json_extract_string(js, '$.group.group_topics[*].topic_name'), ',') END"
)

RSVP_MESSAGE_DETAILS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts,
       {_x('$.group.group_name')} AS group_name, {_x('$.group.group_country')} AS group_country,
       {_x('$.group.group_state')} AS group_state, {_x('$.group.group_city')} AS group_city,
       {_x('$.group.group_lat')} AS group_lat, {_x('$.group.group_lon')} AS group_lon,
       {_TOPICS} AS group_topics,
       {_x('$.member.member_name')} AS member_name, {_x('$.response')} AS response, {_x('$.guests')} AS guests,
       {_x('$.venue.venue_name')} AS venue_name, {_x('$.venue.lon')} AS lon, {_x('$.venue.lat')} AS lat,
       {_x('$.venue.venue_id')} AS venue_id, {_x('$.visibility')} AS visibility,
       {_x('$.member.member_id')} AS member_id, {_x('$.member.photo')} AS photo,
       {_x('$.event.event_name')} AS event_name, {_x('$.event.event_id')} AS event_id,
       {_x('$.event.time')} AS event_time, {_x('$.event.event_url')} AS event_url
FROM {_MESSAGES}
"""

RSVP_TOPIC_SUMMARY_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, {_x('$.group.group_name')} AS group_name, {_TOPICS} AS topics
FROM {_MESSAGES}
"""

RSVP_LATEST_RESPONSE_SQL = f"""
WITH m AS (
  SELECT DISTINCT value, {_x('$.rsvp_id')} AS rsvp_id, TRY_CAST({_x('$.mtime')} AS BIGINT) AS mt,
         {_x('$.response')} AS response, TRY_CAST({_x('$.guests')} AS BIGINT) AS guests,
         {_x('$.member.member_id')} AS member_id, {_x('$.event.event_id')} AS event_id,
         {_x('$.group.group_id')} AS group_id
  FROM {_MESSAGES}
), k AS (SELECT * FROM m WHERE rsvp_id IS NOT NULL AND mt IS NOT NULL)
SELECT rsvp_id, make_timestamptz(mt * 1000) AS mtime, response, guests, member_id, event_id, group_id
FROM k WHERE mt = (SELECT max(mt) FROM k k2 WHERE k2.rsvp_id = k.rsvp_id)
"""

RSVP_RESPONSE_PIVOT_SQL = f"""
SELECT {_x('$.group.group_id')} AS group_id,
       CASE WHEN count_if({_x('$.response')} = 'yes') > 0 THEN CAST(count_if({_x('$.response')} = 'yes') AS BIGINT) END AS yes_count,
       CASE WHEN count_if({_x('$.response')} = 'no') > 0 THEN CAST(count_if({_x('$.response')} = 'no') AS BIGINT) END AS no_count
FROM {_MESSAGES} GROUP BY 1
"""

RSVP_PROJECT_JSON_PATHS_SQL = """
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.member.member_name') END AS member_name,
       CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.venue') NOT IN ('NULL')
            THEN CAST(json_extract(js, '$.venue') AS VARCHAR) END AS venue,
       CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.group.group_topics[0].topic_name') END AS first_topic
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM rsvp_stream)
"""

RSVP_OFFSET_RANGE_READ_SQL = """
SELECT r.kafka_partition, r.kafka_offset, r.kafka_ts, r.value FROM rsvp_stream r
JOIN (SELECT kafka_partition, min(kafka_offset) AS lo FROM rsvp_stream GROUP BY 1) b
  ON r.kafka_partition = b.kafka_partition
WHERE r.kafka_offset >= b.lo + 100 AND r.kafka_offset < b.lo + 1100
"""

RSVP_GROUP_RESPONSE_COUNTS_SQL = f"""
SELECT {_x('$.group.group_name')} AS group_name, {_x('$.group.group_country')} AS group_country,
       {_x('$.group.group_state')} AS group_state, {_x('$.group.group_city')} AS group_city,
       {_x('$.group.group_lat')} AS group_lat, {_x('$.group.group_lon')} AS group_lon,
       {_x('$.response')} AS response, CAST(count({_x('$.response')}) AS BIGINT) AS response_count
FROM {_MESSAGES} GROUP BY ALL
"""

RSVP_COUNTS_TO_TOPIC_SQL = f"""
SELECT coalesce(group_id, '') || '|' || coalesce(response, '') AS key, group_id, response,
       CAST(count(response) AS BIGINT) AS response_count
FROM (SELECT {_x('$.group.group_id')} AS group_id, {_x('$.response')} AS response FROM {_MESSAGES})
GROUP BY group_id, response
"""


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------


def rsvp_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rsvp_stream")


def decode_messages(df: DataFrame, keep=("kafka_partition", "kafka_offset", "kafka_ts")) -> DataFrame:
    """Parse ``value`` with the all-text message schema into column ``m``;
    values that are not JSON objects are dropped."""
    parsed = compute_once(df, [*keep, "value"], m=parse_json_object(F.col("value"), RSVP_MESSAGE_SCHEMA))
    return parsed.filter(F.col("m").isNotNull())


def topic_names(m: str = "m") -> F.Column:
    """Comma-joined topic names of a decoded message (null names skipped;
    empty list gives '', missing list null)."""
    return F.array_join(F.transform(F.col(f"{m}.group.group_topics"), lambda t: t["topic_name"]), ",")


def message_details(decoded: DataFrame) -> DataFrame:
    """The 22 flat detail columns of decoded messages, with their position and broker time."""
    m = "m"
    return decoded.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        *[F.col(f"{m}.group.{c}").alias(c) for c in ["group_name", "group_country", "group_state", "group_city",
                                                       "group_lat", "group_lon"]],
        topic_names(m).alias("group_topics"),
        F.col(f"{m}.member.member_name").alias("member_name"),
        F.col(f"{m}.response").alias("response"),
        F.col(f"{m}.guests").alias("guests"),
        F.col(f"{m}.venue.venue_name").alias("venue_name"),
        F.col(f"{m}.venue.lon").alias("lon"),
        F.col(f"{m}.venue.lat").alias("lat"),
        F.col(f"{m}.venue.venue_id").alias("venue_id"),
        F.col(f"{m}.visibility").alias("visibility"),
        F.col(f"{m}.member.member_id").alias("member_id"),
        F.col(f"{m}.member.photo").alias("photo"),
        F.col(f"{m}.event.event_name").alias("event_name"),
        F.col(f"{m}.event.event_id").alias("event_id"),
        F.col(f"{m}.event.time").alias("event_time"),
        F.col(f"{m}.event.event_url").alias("event_url"),
    )


# ---------------------------------------------------------------------------
# Batch jobs
# ---------------------------------------------------------------------------


def rsvp_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: group name, comma-joined topic names, offset and broker time."""
    d = decode_messages(rsvp_stream(spark, data_dir))
    return d.select("kafka_partition", "kafka_offset", "kafka_ts",
                    F.col("m.group.group_name").alias("group_name"), topic_names().alias("topics"))


def rsvp_latest_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each RSVP: its messages at the latest ``mtime``
    (exact redeliveries collapsed, ties kept).

    Messages are read once; each task drops revisions it knows to be outdated before they are shuffled."""
    d = decode_messages(rsvp_stream(spark, data_dir), keep=())
    rows = d.select(
        "value",
        F.col("m.rsvp_id").alias("rsvp_id"),
        F.col("m.mtime").try_cast("bigint").alias("_mt"),
        F.col("m.response").alias("response"),
        F.col("m.guests").try_cast("bigint").alias("guests"),
        F.col("m.member.member_id").alias("member_id"),
        F.col("m.event.event_id").alias("event_id"),
        F.col("m.group.group_id").alias("group_id"),
    ).filter(F.col("rsvp_id").isNotNull() & F.col("_mt").isNotNull())
    latest = top_k_per_group(rows, "rsvp_id", F.desc("_mt"), 1).drop("rank")
    return latest.distinct().select(
        "rsvp_id", F.timestamp_millis("_mt").alias("mtime"), "response", "guests", "member_id", "event_id",
        "group_id",
    )


def rsvp_response_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSVP counts per group id, one column per response (null when none)."""
    d = decode_messages(rsvp_stream(spark, data_dir), keep=()).select(
        F.col("m.group.group_id").alias("group_id"), F.col("m.response").alias("response")
    )
    return pivot_counts(d, "group_id", "response", ["yes", "no"], ["yes_count", "no_count"])


def rsvp_flatten_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message leaf as one text column named by its lower-cased path,
    arrays of structs joined with ' | ' without adding rows."""
    d = decode_messages(rsvp_stream(spark, data_dir), keep=("kafka_partition", "kafka_offset"))
    leaves = d.select("kafka_partition", "kafka_offset", *[F.col(f"m.{f}").alias(f) for f in MESSAGE_FIELDS])
    return flatten_to_text(leaves, keep=["kafka_partition", "kafka_offset"])


def rsvp_project_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named JSON paths of each message: scalars as text, subtrees as JSON text."""
    return project_json_paths(
        rsvp_stream(spark, data_dir),
        F.col("value"),
        [("member_name", "$.member.member_name"), ("venue", "$.venue"),
         ("first_topic", "$.group.group_topics[0].topic_name")],
        keep=["kafka_partition", "kafka_offset"],
    )


def offset_range_read(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages between a start (inclusive) and end (exclusive) offset per
    partition; ``ranges`` holds one ``(kafka_partition, start, end)`` row per
    partition, a table bounded by the partition count."""
    r = F.broadcast(ranges.select(F.col("kafka_partition").alias("_p"), "start", "end"))
    j = df.join(r, (df["kafka_partition"] == r["_p"]) & (df["kafka_offset"] >= r["start"]) & (df["kafka_offset"] < r["end"]))
    return j.select("kafka_partition", "kafka_offset", "kafka_ts", "value")


def rsvp_offset_range_read(spark: SparkSession, data_dir: str, skip: int = 100, count: int = 1000) -> DataFrame:
    """Bounded read: per partition, the ``count`` offsets after skipping
    ``skip`` from the partition's earliest offset."""
    msgs = rsvp_stream(spark, data_dir)
    ranges = msgs.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("lo")).select(
        "kafka_partition", (F.col("lo") + skip).alias("start"), (F.col("lo") + skip + count).alias("end")
    )
    return offset_range_read(msgs, ranges)


def infer_json_schema(values: DataFrame, col: str, scratch: str):
    """Infer one schema from a whole JSON text column: the column is staged
    as text lines and read back with JSON inference (one full pass)."""
    text_write(values.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()), scratch)
    return json_read(values.sparkSession, scratch).schema


def rsvp_json_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message with a schema inferred from all messages, flattened."""
    msgs = rsvp_stream(spark, data_dir)
    if msgs.where(F.col("value").isNotNull()).isEmpty():
        return msgs.select("kafka_partition", "kafka_offset").limit(0)
    schema = infer_json_schema(msgs, "value", work_path(spark, "rsvp_json_infer"))
    fields = [f for f in schema.fields if f.name != "_corrupt_record"]
    parsed = msgs.select("kafka_partition", "kafka_offset", parse_json_object(F.col("value"), StructType(fields)).alias("m"))
    parsed = parsed.filter(F.col("m").isNotNull())
    return flatten_structs(parsed.select("kafka_partition", "kafka_offset", *[F.col(f"m.`{f.name}`").alias(f.name) for f in fields]), sep="_")


# ---------------------------------------------------------------------------
# Streaming jobs
# ---------------------------------------------------------------------------


def group_response_counts(decoded: DataFrame) -> DataFrame:
    """Running count of non-null responses per group location and response."""
    located = decoded.select(
        *[F.col(f"m.group.{c}").alias(c) for c in GROUP_LOCATION_KEYS[:-1]], F.col("m.response").alias("response")
    )
    return running_counts(located, GROUP_LOCATION_KEYS, "response", "response_count")


def run_group_response_counts(spark: SparkSession, data_dir: str, out_root: str, trigger=None,
                              echo: bool = False, jdbc_url: str | None = None, jdbc_table: str | None = None) -> str:
    """Stream the topic, keep running counts in update mode and append each
    micro-batch's changed counts with its batch id to a changelog table: a
    database table when ``jdbc_url`` and ``jdbc_table`` are given, otherwise
    a changelog folder under ``out_root``. With ``echo`` the changed
    counts are also printed. The checkpoint under ``out_root`` lets a restart
    continue without losing or double-counting messages. Returns the
    changelog path (or table). For a live topic pass
    ``trigger={"processingTime": "20 seconds"}``."""
    stream = table_stream(spark, data_dir, "rsvp_stream")
    counts = group_response_counts(decode_messages(stream))
    if jdbc_url and jdbc_table:
        writer = jdbc_changelog_writer(jdbc_url, jdbc_table)
        target = jdbc_table
    else:
        target = f"{out_root}/changelog"
        writer = changelog_writer(target, echo=echo)
    fan_out(counts, {"rsvp_counts_changelog": foreach_batch(writer)}, f"{out_root}/checkpoints", output_mode="update",
            trigger=trigger)
    return target


def rsvp_group_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running RSVP counts per group location and response, read back as the
    latest value per key of the published changelog."""
    log = run_group_response_counts(spark, data_dir, work_path(spark, "rsvp_group_response_counts"), echo=True)
    schema = group_response_counts(decode_messages(rsvp_stream(spark, data_dir))).schema
    return latest_per_key(read_changelog(spark, log, schema=schema), GROUP_LOCATION_KEYS).select(
        *GROUP_LOCATION_KEYS, "response_count"
    )


def keyed_count_records(decoded: DataFrame) -> DataFrame:
    """Running counts per (group_id, response) as keyed JSON records."""
    counts = decoded.select(F.col("m.group.group_id").alias("group_id"), F.col("m.response").alias("response")).groupBy(
        "group_id", "response"
    ).agg(F.count("response").alias("response_count"))
    key = F.concat_ws("|", F.coalesce("group_id", F.lit("")), F.coalesce("response", F.lit("")))
    return counts.select(key.alias("key"), F.to_json(F.struct("group_id", "response", "response_count")).alias("value"))


def rsvp_counts_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                         topic: str = "rsvp_counts") -> DataFrame:
    """Publish running per-group response counts as keyed JSON records.

    With ``servers`` the records go to a Kafka topic; otherwise to a topic
    folder of keyed records (one partition per micro-batch). The returned
    rows are the topic's latest record per key, decoded."""
    root = work_path(spark, "rsvp_counts_to_topic")
    stream = table_stream(spark, data_dir, "rsvp_stream")
    records = keyed_count_records(decode_messages(stream))
    if servers:
        fan_out(records, {"rsvp_counts_topic": kafka_sink(servers, topic)}, f"{root}/checkpoints", "update")
        log = kafka_batch_read(spark, servers, topic, "earliest", "latest").select(
            F.col("offset").alias("batch_id"), "value",
            F.get_json_object("value", "$.group_id").alias("_g"), F.get_json_object("value", "$.response").alias("_r"),
        ).select(F.concat_ws("|", F.coalesce("_g", F.lit("")), F.coalesce("_r", F.lit(""))).alias("key"),
                 "value", "batch_id")
        return _decode_counts(latest_per_key(log, ["key"]))
    fan_out(records, {"rsvp_counts_topic": foreach_batch(changelog_writer(f"{root}/topic", fmt="json"))},
            f"{root}/checkpoints", "update")
    schema = keyed_count_records(decode_messages(rsvp_stream(spark, data_dir))).schema
    return _decode_counts(latest_per_key(read_changelog(spark, f"{root}/topic", fmt="json", schema=schema), ["key"]))


def _decode_counts(latest: DataFrame) -> DataFrame:
    v = F.from_json("value", "group_id string, response string, response_count bigint")
    return latest.select("key", v.alias("v")).select("key", "v.group_id", "v.response", "v.response_count")


def run_message_details(spark: SparkSession, data_dir: str, out_root: str, trigger=None) -> str:
    """Stream the topic, decode each message to its detail columns and append
    every micro-batch, with its batch id, to a document collection (JSON
    documents, one partition per batch, replaced if a batch is replayed)."""
    stream = table_stream(spark, data_dir, "rsvp_stream")
    details = message_details(decode_messages(stream))
    docs = f"{out_root}/documents"
    fan_out(details, {"rsvp_details": foreach_batch(changelog_writer(docs, fmt="json"))},
            f"{out_root}/checkpoints", "append", trigger)
    return docs


def rsvp_message_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of every decodable message, as stored in the document collection."""
    docs = run_message_details(spark, data_dir, work_path(spark, "rsvp_message_details"))
    batch_schema = message_details(decode_messages(rsvp_stream(spark, data_dir))).schema
    stored = read_changelog(spark, docs, fmt="json", schema=batch_schema)
    return stored.select(*batch_schema.fieldNames())


RSVP_TOPICS_NORMALIZE_SQL = f"""
WITH m AS (
  SELECT kafka_partition, kafka_offset, {_x('$.rsvp_id')} AS rsvp_id, {_x('$.group.group_id')} AS group_id,
         CASE WHEN json_type(js, '$.group.group_topics') = 'ARRAY'
              THEN json_transform(json_extract(js, '$.group.group_topics'),
                                  '[{{"urlkey": "VARCHAR", "topic_name": "VARCHAR"}}]') END AS topics
  FROM {_MESSAGES}
)
SELECT kafka_partition, kafka_offset, rsvp_id, group_id, t.urlkey, t.topic_name
FROM m, LATERAL (SELECT unnest(CASE WHEN len(topics) > 0 THEN topics ELSE [NULL] END) AS t)
"""


def rsvp_topics_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group topic of each message, with the message keys kept;
    messages without topics keep one row with null topic fields."""
    from tablekit.operators.nested import json_normalize

    d = decode_messages(rsvp_stream(spark, data_dir), keep=("kafka_partition", "kafka_offset"))
    base = d.select("kafka_partition", "kafka_offset", F.col("m.rsvp_id").alias("rsvp_id"),
                    F.col("m.group.group_id").alias("group_id"), F.col("m.group.group_topics").alias("topics"))
    flat = json_normalize(base, "topics", ["kafka_partition", "kafka_offset", "rsvp_id", "group_id"], sep="_")
    return flat.select("kafka_partition", "kafka_offset", "rsvp_id", "group_id",
                       F.col("topics_urlkey").alias("urlkey"), F.col("topics_topic_name").alias("topic_name"))


RSVP_TWO_STORE_STREAM_SQL = f"""
SELECT {_x('$.group.group_id')} AS group_id, {_x('$.response')} AS response,
       CAST(count({_x('$.response')}) AS BIGINT) AS response_count, count(*) AS detail_count,
       max(kafka_ts) AS last_kafka_ts
FROM {_MESSAGES} GROUP BY 1, 2
"""


def details_and_counts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the two stores hold of a stream of messages."""
    decoded = decode_messages(messages)
    details = decoded.select(F.col("m.group.group_id").alias("group_id"), "kafka_partition", "kafka_offset", "kafka_ts", F.col("m").alias("message"))
    answers = decoded.select(F.col("m.group.group_id").alias("group_id"), F.col("m.response").alias("response"))
    return details, running_counts(answers, ["group_id", "response"], "response", "response_count")


def run_two_store_stream(spark: SparkSession, data_dir: str, out_root: str, trigger=None) -> tuple[str, str]:
    """Feed a store of message details and a store of running counts from the
    same stream; returns both folders.

    Each store has its own checkpoint and replaces a batch that is replayed,
    so one may fail or restart without losing or repeating rows in the other.
    """
    details, counts = details_and_counts(table_stream(spark, data_dir, "rsvp_stream"))
    stores = f"{out_root}/details", f"{out_root}/counts"
    started = fan_out(details, {"rsvp_detail_store": foreach_batch(changelog_writer(stores[0]))}, f"{out_root}/checkpoints", "append", trigger, wait=False)
    started += fan_out(counts, {"rsvp_count_store": foreach_batch(changelog_writer(stores[1], echo=True))}, f"{out_root}/checkpoints", "update", trigger, wait=False)
    if not trigger:
        for query in started:
            query.awaitTermination()
    return stores


def rsvp_two_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and response, what the detail store and the count store hold
    after one stream has fed both."""
    details, counts = run_two_store_stream(spark, data_dir, work_path(spark, "rsvp_two_store_stream"))
    keys = ["group_id", "response"]
    kinds = [df.schema for df in details_and_counts(rsvp_stream(spark, data_dir))]
    held = read_changelog(spark, details, schema=kinds[0]).groupBy("group_id", F.col("message.response").alias("response")).agg(
        F.count("*").alias("detail_count"), F.max("kafka_ts").alias("last_kafka_ts")
    )
    both = latest_per_key(read_changelog(spark, counts, schema=kinds[1]), keys).unionByName(held, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ["response_count", "detail_count", "last_kafka_ts"]])


RSVP_MEMBER_INTERESTS_SQL = f"""
WITH m AS (
  SELECT {_x('$.member.member_id')} AS member_id, {_x('$.group.group_id')} AS group_id,
         CASE WHEN json_type(js, '$.group.group_topics') = 'ARRAY'
              THEN json_extract_string(js, '$.group.group_topics[*].topic_name') ELSE [] END AS topics
  FROM {_MESSAGES} WHERE {_x('$.response')} = 'yes'
)
SELECT member_id, coalesce(list_sort(list_distinct(flatten(list(topics)))), []) AS topics, count(DISTINCT group_id) AS n_groups
FROM m WHERE member_id IS NOT NULL GROUP BY member_id
"""


def rsvp_member_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topics of the groups whose events each member said yes to, in one sorted list.

    Repeated topics are removed before a member's values meet in one task."""
    yes = decode_messages(rsvp_stream(spark, data_dir), keep=()).where((F.col("m.response") == "yes") & F.col("m.member.member_id").isNotNull())
    entry = lambda topic, group: F.struct(topic.alias("topic"), group.alias("group_id"))
    none = F.lit(None).cast("string")
    topics = F.transform(F.coalesce("m.group.group_topics", F.array()), lambda t: entry(t["topic_name"], none))
    entries = yes.select(F.col("m.member.member_id").alias("member_id"), F.inline(F.concat(F.array(entry(none, F.col("m.group.group_id"))), topics))).distinct()
    return entries.groupBy("member_id").agg(F.sort_array(F.collect_list("topic")).alias("topics"), F.count("group_id").alias("n_groups"))


RSVP_RESPONSE_HISTORY_SQL = f"""
WITH m AS (
  SELECT {_x('$.rsvp_id')} AS rsvp_id, TRY_CAST({_x('$.mtime')} AS BIGINT) AS mt, {_x('$.event.event_id')} AS event_id,
         {_x('$.response')} AS response, TRY_CAST({_x('$.guests')} AS BIGINT) AS guests
  FROM {_MESSAGES}
), o AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id, mt ORDER BY response DESC NULLS LAST, guests DESC NULLS LAST, event_id DESC NULLS LAST) AS r
  FROM m WHERE rsvp_id IS NOT NULL AND mt IS NOT NULL
), c AS (
  SELECT *, lag(mt) OVER w IS NULL OR lag(response) OVER w IS DISTINCT FROM response OR lag(guests) OVER w IS DISTINCT FROM guests
            OR lag(event_id) OVER w IS DISTINCT FROM event_id AS changed
  FROM o WHERE r = 1 WINDOW w AS (PARTITION BY rsvp_id ORDER BY mt)
)
SELECT rsvp_id, make_timestamptz(mt * 1000) AS valid_from, make_timestamptz(lead(mt) OVER w * 1000) AS valid_to, event_id, response, guests,
       lead(mt) OVER w IS NULL AS is_current
FROM c WHERE changed WINDOW w AS (PARTITION BY rsvp_id ORDER BY mt)
"""


def rsvp_response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each answer to an RSVP was valid; equal states in a row are one.

    States are reduced to one per RSVP and time before they are put in order."""
    messages = decode_messages(rsvp_stream(spark, data_dir), keep=())
    state = F.struct(F.col("m.response").alias("response"), F.col("m.guests").try_cast("bigint").alias("guests"), F.col("m.event.event_id").alias("event_id"))
    states = messages.select(F.col("m.rsvp_id").alias("rsvp_id"), F.col("m.mtime").try_cast("bigint").alias("at"), state.alias("state")).where("rsvp_id IS NOT NULL AND at IS NOT NULL")
    ordered = Window.partitionBy("rsvp_id").orderBy("at")
    known = states.groupBy("rsvp_id", "at").agg(F.max("state").alias("state")).withColumn("before", F.lag("state").over(ordered))
    changes = known.where(~F.col("state").eqNullSafe(F.col("before"))).withColumn("next", F.lead("at").over(ordered))
    return changes.select(
        "rsvp_id", F.timestamp_millis("at").alias("valid_from"), F.timestamp_millis("next").alias("valid_to"), "state.event_id", "state.response", "state.guests", F.col("next").isNull().alias("is_current")
    )

"""Jobs over IoT device readings (``device_feed``: id, json_string).

Firmware versions drift: older devices send ``battery-level`` and
``c02-level``, ``temp`` sometimes arrives as text, fields go missing and a
few records are single-quoted or cut off. JSON is parsed strictly, so those
records count as invalid rather than half-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import compute_once
from tablekit.functions.json import is_json_object, json_object_map, parse_json
from tablekit.operators.aggregates import value_counts
from tablekit.operators.nested import (
    explode_array,
    json_text_columns,
    normalize_to_mapping,
    pack_attributes,
    similar_keys_text,
)
from tablekit.sources.tables import load_table

# Typed layout of a reading; the epoch-seconds time is converted afterwards.
DEVICE_READING_SCHEMA = (
    "battery_level bigint, c02_level bigint, cca3 string, cn string, device_id bigint, "
    "device_type string, signal bigint, ip string, temp bigint, timestamp bigint"
)

# Target layout of a device record: "target | first source, fallback source".
DEVICE_MAPPING_SHEET = """
device | device_id
kind | device_type
country | cca3, cn
battery | battery_level, battery-level
co2 | c02_level, c02-level
temperature | temp
lat | location_lat
"""

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

# The feed with ``js``: the record text when it is valid JSON, else null, so
# that no JSON function ever sees malformed text.
_FEED = "(SELECT *, CASE WHEN json_valid(json_string) THEN json_string END AS js FROM device_feed)"


def _field(path: str) -> str:
    return f"CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '{path}') END"


DEVICE_FIELDS_EXTRACT_SQL = f"""
SELECT id, {_field('$.device_type')} AS device_type, {_field('$.ip')} AS ip, {_field('$.cca3')} AS cca3
FROM {_FEED}
"""

DEVICE_IP_OCTETS_SQL = f"""
WITH d AS (SELECT id, {_field('$.ip')} AS ip FROM {_FEED})
SELECT id, CAST(p.pos - 1 AS INTEGER) AS pos, string_split(ip, '.')[p.pos] AS octet
FROM d, LATERAL (SELECT unnest(generate_series(1, len(string_split(ip, '.')))) AS pos) p
WHERE ip IS NOT NULL
"""

DEVICE_TYPE_VALUE_COUNTS_SQL = f"""
SELECT device_type, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT {_field('$.device_type')} AS device_type FROM {_FEED}
) GROUP BY device_type ORDER BY device_type DESC NULLS LAST
"""


def _int_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(js, '$.{name}') AS BIGINT) END"
    )


DEVICE_READINGS_FILTER_SQL = f"""
SELECT * FROM (
  SELECT id, {_int_field('battery_level')} AS battery_level, {_int_field('c02_level')} AS c02_level,
         {_field('$.cca3')} AS cca3, {_field('$.cn')} AS cn, {_int_field('device_id')} AS device_id,
         {_field('$.device_type')} AS device_type, {_int_field('signal')} AS signal, {_field('$.ip')} AS ip,
         {_int_field('temp')} AS temp, to_timestamp({_int_field('timestamp')}) AS timestamp
  FROM {_FEED}
) WHERE temp > 10 AND signal > 15
"""

DEVICE_MERGE_SIMILAR_COLUMNS_SQL = f"""
SELECT id,
       concat_ws(' | ', {_field('$."battery-level"')}, {_field('$.battery_level')}) AS battery_level,
       concat_ws(' | ', {_field('$."c02-level"')}, {_field('$.c02_level')}) AS c02_level
FROM {_FEED}
"""


def _first(*paths: str) -> str:
    picks = ", ".join(f"CASE WHEN trim({_field(p)}) <> '' THEN {_field(p)} END" for p in paths)
    return f"coalesce({picks})"


DEVICE_NORMALIZE_TO_MAPPING_SQL = f"""
SELECT id, {_first('$.device_id')} AS device, {_first('$.device_type')} AS kind,
       {_first('$.cca3', '$.cn')} AS country, {_first('$.battery_level', '$."battery-level"')} AS battery,
       {_first('$.c02_level', '$."c02-level"')} AS co2, {_first('$.temp')} AS temperature,
       {_first('$.location.lat')} AS lat
FROM {_FEED}
"""

DEVICE_PACK_ATTRIBUTES_SQL = f"""
SELECT id, [{{'name': 'device_type', 'value': coalesce(trim({_field('$.device_type')}), '')}},
            {{'name': 'ip', 'value': coalesce(trim({_field('$.ip')}), '')}},
            {{'name': 'cca3', 'value': coalesce(trim({_field('$.cca3')}), '')}},
            {{'name': 'cn', 'value': coalesce(trim({_field('$.cn')}), '')}}] AS attrs
FROM {_FEED}
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def device_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "device_feed")


def checked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with ``valid``: whether the record is a strict JSON object,
    decided once per record however many fields are read from it."""
    return compute_once(device_feed(spark, data_dir), ["id", "json_string"], valid=is_json_object(F.col("json_string")))


def _field(name: str) -> F.Column:
    return F.when(F.col("valid"), F.get_json_object("json_string", f"$.{name}")).alias(name)


def device_fields_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """device_type, ip and cca3 of every record (null for invalid JSON)."""
    return checked_feed(spark, data_dir).select("id", *[_field(n) for n in ["device_type", "ip", "cca3"]])


def device_ip_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dot-separated part of each device IP, with its position."""
    ips = checked_feed(spark, data_dir).select("id", F.split(_field("ip"), r"\.").alias("parts"))
    return explode_array(ips, "parts", pos="pos", out="octet").select(
        "id", F.col("pos").cast("int"), "octet"
    )


def device_type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of device types, ordered by type descending, null last."""
    return value_counts(checked_feed(spark, data_dir).select(_field("device_type")), "device_type", out="n")


def device_readings_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings (wrong-typed or missing fields null) with temp > 10 and signal > 15."""
    d = compute_once(device_feed(spark, data_dir), ["id"], r=parse_json(F.col("json_string"), DEVICE_READING_SCHEMA))
    flat = d.select("id", "r.*").withColumn("timestamp", F.timestamp_seconds("timestamp"))
    return flat.filter((F.col("temp") > 10) & (F.col("signal") > 15)).select(
        "id", "battery_level", "c02_level", "cca3", "cn", "device_id", "device_type", "signal", "ip", "temp",
        "timestamp",
    )


def device_merge_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge key variants such as battery-level / battery_level into one text column."""
    read = compute_once(device_feed(spark, data_dir), ["id"], m=json_object_map(F.col("json_string")))
    return read.select("id", *[similar_keys_text(F.col("m"), name).alias(name) for name in ["battery_level", "c02_level"]])


def device_normalize_to_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drifting device records mapped to the fixed target layout of the sheet."""
    flat = json_text_columns(device_feed(spark, data_dir), "json_string", keep=["id"], nested=True)
    return normalize_to_mapping(flat, DEVICE_MAPPING_SHEET, keep=["id"])


def device_pack_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """device_type, ip, cca3 and cn folded into a name-value array per record."""
    names = ["device_type", "ip", "cca3", "cn"]
    return pack_attributes(checked_feed(spark, data_dir), "attrs", [(n, _field(n)) for n in names], keep=["id"])


DEVICE_LATEST_READING_SQL = f"""
SELECT device_id, id, to_timestamp(ts) AS reading_time, temp, signal, battery_level, c02_level FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS r FROM (
    SELECT id, {_int_field('device_id')} AS device_id, {_int_field('timestamp')} AS ts, {_int_field('temp')} AS temp,
           {_int_field('signal')} AS signal, {_int_field('battery_level')} AS battery_level,
           {_int_field('c02_level')} AS c02_level
    FROM {_FEED}
  ) WHERE device_id IS NOT NULL AND ts IS NOT NULL
) WHERE r = 1
"""


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest reading (largest time, then largest record id).

    A grouped ``max_by`` rather than a window: a device that sends a large
    share of all records is reduced map-side before the shuffle."""
    d = compute_once(device_feed(spark, data_dir), ["id"], r=parse_json(F.col("json_string"), DEVICE_READING_SCHEMA))
    readings = d.select("id", "r.*").filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    fields = ["id", "timestamp", "temp", "signal", "battery_level", "c02_level"]
    latest = readings.groupBy("device_id").agg(
        F.max_by(F.struct(*fields), F.struct("timestamp", "id")).alias("_r")
    )
    return latest.select(
        "device_id", F.col("_r.id").alias("id"), F.timestamp_seconds("_r.timestamp").alias("reading_time"),
        *[F.col(f"_r.{c}").alias(c) for c in ["temp", "signal", "battery_level", "c02_level"]],
    )


DEVICE_READING_GAPS_SQL = f"""
SELECT device_id, to_timestamp(prev) AS gap_start, to_timestamp(ts) AS gap_end, ts - prev AS gap_seconds FROM (
  SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev FROM (
    SELECT DISTINCT {_int_field('device_id')} AS device_id, {_int_field('timestamp')} AS ts FROM {_FEED}
  ) WHERE device_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799
) WHERE ts - prev > 1800
"""


def reading_gaps(times: DataFrame, limit: int) -> DataFrame:
    """Pairs of neighbouring ``timestamp`` seconds of a ``device_id`` that lie
    more than ``limit`` seconds apart.

    Times are first gathered per device and day. A day has 86,400 seconds, so
    no task holds more than that of one device however often it reports; only
    each day's first and last time and its gaps go on to be ordered by device.
    """
    t, last = F.col("t"), F.element_at("t", -1)
    pairs = F.zip_with(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    days = (
        times.groupBy("device_id", F.floor(F.col("timestamp") / 86400).alias("day"))
        .agg(F.sort_array(F.collect_set("timestamp")).alias("t"))
        .select("device_id", "day", t[0].alias("first"), last.alias("last"), F.filter(pairs, lambda p: p.b - p.a > limit).alias("within"))
    )
    before = F.lag("last").over(Window.partitionBy("device_id").orderBy("day"))
    overnight = F.array(F.struct(F.col("before").alias("a"), F.col("first").alias("b")))
    gaps = days.withColumn("before", before).select("device_id", F.explode(F.concat("within", overnight)).alias("gap"))
    return gaps.filter(F.col("gap.b") - F.col("gap.a") > limit).select("device_id", "gap.a", "gap.b")


def device_reading_gaps(spark: SparkSession, data_dir: str, limit: int = 1800) -> DataFrame:
    """The times at which each device fell silent for more than ``limit`` seconds."""
    d = compute_once(device_feed(spark, data_dir), ["id"], r=parse_json(F.col("json_string"), "device_id bigint, timestamp bigint"))
    times = d.select("r.*").filter(F.col("device_id").isNotNull() & F.col("timestamp").between(0, 253402300799))
    return reading_gaps(times, limit).select(
        "device_id", F.timestamp_seconds("a").alias("gap_start"), F.timestamp_seconds("b").alias("gap_end"), (F.col("b") - F.col("a")).alias("gap_seconds")
    )
